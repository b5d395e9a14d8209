"""Tests for WARC write/read round trips and handling of deliberately corrupted archives."""

import io
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from flightmart.llm import jobs
from flightmart.llm.warc import list_archives, read_archives, write_archives
from flightmart.llm.warc_format import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC,
    encode_dictionary_frame,
    encode_record,
    read_entries,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tests.tables import read_rows

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2015-02-01T12:00:00Z",
    "WARC-Target-URI": "http://example.test/",
}
VALID_RECORD = encode_record(HEADERS, b"first\r\n\r\nsecond")
compress = zstandard.ZstdCompressor(write_checksum=True).compress


def pages(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def parse_archive(archive: bytes, max_record_bytes: int = 2**20):
    return list(read_entries(io.BytesIO(archive), max_record_bytes))


def make_uncompressed_frame(data: bytes) -> bytes:
    """Build a Zstandard frame with a 128 kB window, storing ``data`` verbatim in one raw block."""
    return FRAME_MAGIC + b"\x00\x38" + (len(data) << 3 | 1).to_bytes(3, "little") + data


@pytest.mark.parametrize("compressed", [True, False])
def test_decodes_records_with_leading_dictionary(compressed):
    blocks = [
        *(generate_text(Random(i), 50).encode() for i in range(200)),
        b"",
        b"x" * 500_000,
    ]
    records = [encode_record(HEADERS, block) for block in blocks]
    dictionary = zstandard.train_dictionary(2048, records[:200], k=64, d=8)
    dict_bytes = dictionary.as_bytes()
    uncompressed_frame = (
        DICTIONARY_MAGIC + len(dict_bytes).to_bytes(4, "little") + dict_bytes
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=compressed
    )
    extension_frame = b"\x50\x2a\x4d\x18\x02\0\0\0hi"
    frames = extension_frame.join(map(compressor.compress, records))

    archive = (
        encode_dictionary_frame(dict_bytes) if compressed else uncompressed_frame
    ) + frames
    assert [entry.record.payload for entry in parse_archive(archive)] == blocks
    assert all(entry.problem for entry in parse_archive(frames))


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9")), "unknown version"),
        (
            compress(VALID_RECORD.replace(b"WARC-Date", b"Other")),
            "missing header warc-date",
        ),
        (
            compress(VALID_RECORD.replace(b"WARC-Target-URI", b"Other")),
            "missing header warc-target-uri",
        ),
        (
            compress(VALID_RECORD.replace(b"WARC-Target-URI", b"warc-type")),
            "repeated header",
        ),
        (
            compress(VALID_RECORD.replace(b"WARC-Date:", b"WARC Date")),
            "malformed header",
        ),
        (
            compress(VALID_RECORD.replace(b"2015-02-01", b"February")),
            "malformed warc-date",
        ),
        (
            compress(VALID_RECORD.replace(b"Length: 15", b"Length: -1")),
            "malformed content-length",
        ),
        (
            compress(VALID_RECORD.replace(b"Length: 15", b"Length: 5")),
            "does not end after",
        ),
        (
            compress(VALID_RECORD.replace(b"Length: 15", b"Length: 99")),
            "does not end after",
        ),
        (
            compress(VALID_RECORD.replace(b"first", b"First")),
            "warc-block-digest does not match",
        ),
        (compress(VALID_RECORD + VALID_RECORD), "does not end after"),
        (compress(VALID_RECORD[:30]), "headers do not end"),
        (compress(bytes(2**21)), "exceeds"),
        (compress(VALID_RECORD)[:-4] + b"oops", "checksum"),
        (compress(VALID_RECORD)[:60], ""),
        (b"no frame", "no frame starts here"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    before, corrupt, after = parse_archive(
        compress(VALID_RECORD) + damaged + compress(VALID_RECORD)
    )
    assert (
        before.record == after.record and after.record.payload == b"first\r\n\r\nsecond"
    )
    assert (corrupt.offset, corrupt.length, corrupt.record) == (
        before.length,
        len(damaged),
        None,
    )
    assert problem in corrupt.problem


def test_reports_truncation_at_any_offset():
    frame = compress(VALID_RECORD)
    for length in range(1, len(frame)):
        assert [
            bool(entry.problem) for entry in parse_archive(frame + frame[:length])
        ] == [False, True]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    texts = [generate_text(Random(i), 80) for i in range(300)]
    texts += ["WARC/1.1\r\n\r\n" * 90_000, *EDGE_CASE_TEXTS[2:]]
    rows = [(i, f"http://example.test/{i}", text) for i, text in enumerate(texts)]
    rows += [
        (400, "a b\r\nWARC-Type: é", "copy"),
        (401, None, "copy"),
        (401, None, "copy"),
    ]
    rows += [(None, "", "copy"), (402, "x", None), (403, "y", "")]
    output_dir = f"{tmp_path}/new folder"
    manifest_df = write_archives(
        pages(spark, rows), output_dir, min_revisit_bytes=1, archive_bytes=20_000
    )
    files = [Path(row.path.removeprefix("file:")) for row in manifest_df.collect()]
    assert len(files) > 3 and all(
        file.read_bytes().startswith(DICTIONARY_MAGIC) for file in files
    )
    (files[0].parent / "left by a lost task.warc.zst").write_bytes(
        files[0].read_bytes()
    )

    records = read_archives(list_archives(spark, output_dir)).collect()
    (revisit,) = (row for row in records if row.record_type == "revisit")
    payloads = {row.headers["warc-record-id"]: row.payload for row in records}
    payloads[revisit.headers["warc-record-id"]] = payloads[
        revisit.headers["warc-refers-to"]
    ]
    headers = (row.headers for row in records)
    actual = Counter((h.get("page-id"), payloads[h["warc-record-id"]]) for h in headers)
    assert actual == Counter(
        (i if i is None else str(i), (t or "").encode()) for i, _, t in rows
    )
    assert (revisit.payload, revisit.payload_bytes) == (b"", 4)
    assert (revisit.headers["page-id"], revisit.headers["refers-to-page-id"]) == (
        "400",
        "401",
    )


def test_lists_external_archives_and_strict_mode_raises_on_corruption(spark, tmp_path):
    (tmp_path / "empty.warc.zst").touch()
    (tmp_path / "a b.warc.zst").write_bytes(compress(VALID_RECORD) + b"junk")
    archives_df = list_archives(spark, str(tmp_path))
    errors = [
        row.problem for row in read_archives(archives_df.union(archives_df)).collect()
    ]
    assert errors == [None, "no frame starts here"]
    with pytest.raises(PythonException, match="no frame starts here"):
        read_archives(archives_df, strict=True).collect()


@pytest.mark.parametrize("split_bytes", [2500, 7001])
def test_split_read_matches_sequential_read(spark, tmp_path, split_bytes):
    rng = Random(0)
    records = [
        encode_record(HEADERS, generate_text(rng, 50).encode()) for _ in range(60)
    ]
    dictionary = zstandard.train_dictionary(2048, records, k=64, d=8)
    frames = list(map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records))
    frames[20] = make_uncompressed_frame(
        encode_record(HEADERS, compress(VALID_RECORD) * 40)
    )
    frames[40] = bytes(3000)
    archive = encode_dictionary_frame(dictionary.as_bytes()) + b"".join(frames)[:-5]
    (tmp_path / "large.warc.zst").write_bytes(archive)

    actual = read_archives(list_archives(spark, str(tmp_path)), split_bytes=split_bytes)
    actual = actual.select(
        "offset", "length", "payload", "problem", spark_partition_id()
    ).collect()
    assert sorted(row[:-1] for row in actual) == [
        (
            entry.offset,
            entry.length,
            entry.record and entry.record.payload,
            entry.problem,
        )
        for entry in parse_archive(archive)
    ]
    assert len(actual) == 60 and len({row[-1] for row in actual}) > 1


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_writes_archives_with_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    manifest_df = write_archives(pages(spark, rows), f"{tmp_path}/archives")
    assert read_archives(manifest_df, strict=True).count() == len(rows)


def test_archive_pages_matches_sql(spark, sample, tmp_path):
    pages_df = jobs.read_table(spark, sample, "pages")
    duplicates_df = pages_df.selectExpr(
        "-page_id - 1", "url", "if(page_id % 3 = 0, NULL, html)"
    )
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        jobs.archive_pages(spark, tmp_path), jobs.archive_pages, tmp_path
    )


def test_archive_pages_matches_python_reference(spark, tiny_sample, tmp_path):
    htmls = [page["html"] for page in read_rows(tiny_sample, "pages")]
    htmls += [*EDGE_CASE_TEXTS, None, "", *htmls[:5]]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(html or "").encode() for html in htmls]
    canonical_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    assert sorted(jobs.archive_pages(spark, tmp_path).collect()) == [
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]

"""Read and write web archives (WARC) compressed with Zstandard and a shared dictionary.

Tasks stream the archives through ``pyarrow.fs``, so they can be of any size and on any file system
that both Arrow and Spark can access, such as HDFS, S3 or a mounted folder.
"""

import io
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flightmart.llm.text import BATCH_BYTES, batch_slices
from flightmart.llm.warc_format import (
    CorruptArchiveError,
    Entry,
    encode_dictionary_frame,
    digest,
    encode_record,
    read_entries,
)
from flightmart.operators.bloom import bloom_join
from flightmart.operators.joins import join_skewed
from flightmart.sources.files import Folder
from flightmart.sources.scratch import materialize, supersede
from flightmart.sources.shipping import ship_package

MANIFEST = "manifest.parquet"
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# The dictionary is trained on prefixes of at most this many pages. It affects only file sizes.
DICTIONARY_PAGES = 1000
DICTIONARY_PAGE_BYTES = 2**14
DICTIONARY_BYTES = 2**16
MAX_READ_TASKS = 100_000

# A split with nominal offset ``border`` covers the entries at offsets in [``start``, ``stop``).
SPLIT_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["size", "border", "start", "stop"], pa.int64())
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive ``path`` in the folder's manifest, falling back to all ``.warc.zst``."""
    if Folder(spark, folder).exists(MANIFEST):
        return spark.read.parquet(f"{folder}/{MANIFEST}").select("path")
    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    return reader.format("binaryFile").load(folder).select("path")


def read_archives(
    archives: DataFrame,
    with_payloads: bool = True,
    strict: bool = False,
    max_record_bytes: int = 2**30,
    split_bytes: int = 512 * 2**20,
) -> DataFrame:
    """Read the archives listed in the ``path`` column, returning one row per record.

    Each row has the frame's ``path``, ``offset`` and ``length``, the ``record_type``, ``headers``
    with lowercase keys, the ``payload`` if ``with_payloads`` is set, and ``payload_bytes``, which
    for a revisit record is the size of the original payload.

    Corrupt byte ranges produce a row with only their location and a ``problem``, or raise if
    ``strict``. Empty files produce no rows. Duplicate paths are read once; null paths are skipped.

    An archive larger than ``split_bytes`` is split across tasks and decoded twice, the first time
    to align the split boundaries. The output does not depend on the split size.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    ship_package(archives.sparkSession)
    splits = _plan_splits(
        archives.select("path").dropna().distinct(), split_bytes, max_record_bytes
    )
    read = partial(_read_partition, with_payloads, strict, max_record_bytes)
    return _repartition_splits(splits).mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 * 2**20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisit records. Rows with a null id and duplicates of a response's row are
    also written as responses. Ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers.
    A missing URL defaults to ``urn:page:<id>``. Other columns are ignored, and empty input writes
    no records.

    Returns the manifest, with each archive's ``path``, ``n_records`` and ``n_bytes``. It is written
    last and lists only files from successful tasks, so task retries do not duplicate records.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = pages.withColumn("content", sha2("payload", 256))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    folder = Folder(spark, folder).address
    write = partial(
        _write_partition, folder, _train_dictionary(pages, date), date, archive_bytes
    )
    records = bloom_join(
        pages, _page_key(), _find_revisits(pages, min_revisit_bytes), "left"
    )
    manifest = records.mapInArrow(write, "path string, n_records long, n_bytes long")
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}")


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Materialize a lookup from each duplicate page to its ``original``, shuffling no payloads."""
    candidates = pages.where(octet_length("payload") >= min_revisit_bytes)
    candidates = materialize(candidates.select("content", "page_id", "url"))
    groups = candidates.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates = join_skewed(
        candidates, materialize(groups.where(col("n") > 1)), "content"
    )
    revisits = duplicates.where(col("page_id") < col("original.page_id"))
    revisits = revisits.select("page_id", "content", "original").distinct()
    return materialize(revisits.select(_page_key().alias("page"), "original"))


def _page_key() -> Column:
    return struct("page_id", "content")


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a Zstandard dictionary on sampled pages, or return empty bytes if there are too few."""
    sample = pages.sample(min(DICTIONARY_PAGES / max(pages.count(), 1), 1.0), seed=0)
    sample = sample.withColumn(
        "payload", substring("payload", 1, DICTIONARY_PAGE_BYTES)
    )
    records = [
        _record(page, date)
        for page in sample.limit(DICTIONARY_PAGES).toArrow().to_pylist()
    ]
    with suppress(zstandard.ZstdError):
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    return b""


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_head = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return encode_record(headers, http_head.encode() + (b"" if original else payload))


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=URI_PUNCTUATION)


def _record_id(page: dict, content_hash: str, date: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {content_hash} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _write_partition(
    folder: str,
    dictionary: bytes,
    date: str,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    frames = (
        compressor.compress(_record(page, date))
        for batch in batches
        for batch_slice in batch_slices(batch["payload"])
        for page in batch[batch_slice].to_pylist()
    )
    for first_frame in frames:
        fs, directory = _resolve_filesystem(folder)
        fs.create_dir(directory)
        name, n_records = f"{uuid4().hex}.warc.zst", 0
        with fs.open_output_stream(f"{directory}/{name}", None, BATCH_BYTES) as archive:
            n_bytes = archive.write(encode_dictionary_frame(dictionary))
            for frame in chain([first_frame], frames):
                n_bytes += archive.write(frame)
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [f"{folder}/{name}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _plan_splits(
    paths: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Divide archives into splits that together yield the same entries as a sequential read.

    Each split is assumed to start at the first valid record from its nominal offset. This can be
    wrong, e.g. inside a record that contains a nested archive, so splits are rescanned until each
    starts where the previous one stops. The first split is always correct, and each pass resolves
    at least one more.
    """
    n_tasks = paths.sparkSession.sparkContext.defaultParallelism
    size, border = col("size"), col("border")
    files = paths.repartition(n_tasks).withColumn(
        "size", arrow_udf(_get_file_sizes, "long")("path")
    )
    split_offsets = explode(sequence(lit(0), size - 1, lit(split_bytes))).alias(
        "border"
    )
    splits = materialize(files).where(size > 0).select("path", size, split_offsets)
    splits = splits.withColumns({"start": when(border == 0, border), "stop": size})

    join_keys = ["path", "size", "border"]
    scan = partial(_scan_split_boundaries, split_bytes, max_record_bytes)
    unresolved = splits.where(size > split_bytes)
    while not unresolved.isEmpty():
        scanned = _repartition_splits(unresolved).mapInArrow(
            scan, from_arrow_schema(SPLIT_SCHEMA)
        )
        splits = supersede(
            splits, splits.join(unresolved, join_keys, "left_anti").union(scanned)
        )
        expected_starts = splits.select(
            "path", size, border + split_bytes, "stop"
        ).toDF(*join_keys, "start")
        unresolved = expected_starts.where(border < size).join(
            splits, expected_starts.columns, "left_anti"
        )
    return splits.where(col("start") < col("stop"))


def _get_file_sizes(paths: pa.Array) -> pa.Array:
    sizes = []
    for path in paths.to_pylist():
        with _open(path) as archive:
            sizes.append(archive.seek(0, io.SEEK_END))
    return pa.array(sizes, pa.int64())


def _repartition_splits(splits: DataFrame) -> DataFrame:
    return splits.repartition(min(max(splits.count(), 1), MAX_READ_TASKS))


def _scan_split_boundaries(
    split_bytes: int, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each split from its known or inferred start to the first entry of the next split."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        start, stop = split["start"], split["size"]
        with _open(split["path"]) as archive:
            for entry in read_entries(
                archive, max_record_bytes, start or split["border"]
            ):
                if entry.offset >= split["border"] + split_bytes:
                    stop = entry.offset
                    break
                if start is None and entry.record:
                    start = entry.offset
        scanned = split | {"start": stop if start is None else start, "stop": stop}
        yield pa.RecordBatch.from_pylist([scanned], SPLIT_SCHEMA)


def _read_partition(
    with_payloads: bool,
    strict: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = split["path"]
        with _open(path) as archive:
            for entry in read_entries(
                archive, max_record_bytes, split["start"], split["stop"]
            ):
                if strict and entry.problem:
                    raise CorruptArchiveError(
                        f"{path}, byte {entry.offset}: {entry.problem}"
                    )
                rows.append(_entry_to_row(path, entry, with_payloads))
                n_bytes += entry.length + len(rows[-1].get("payload") or b"")
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _entry_to_row(path: str, entry: Entry, with_payload: bool) -> dict:
    location = {"path": path, "offset": entry.offset, "length": entry.length}
    if not entry.record:
        return location | {"problem": entry.problem}
    return location | {
        "record_type": entry.record.headers["warc-type"],
        "headers": entry.record.headers,
        "payload_bytes": entry.record.full_payload_bytes,
        "payload": entry.record.payload if with_payload else None,
    }


def _open(uri: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), BATCH_BYTES)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, separator, rest = uri.partition(":/")
    if not separator:
        return FileSystem.from_uri(uri)
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:/{quote(rest, safe='/:@')}")

"""Tests that packing preserves token IDs, fills sequences and groups similar documents."""

import os
from collections import Counter
from itertools import groupby, pairwise, product
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flightmart.llm import jobs, tokens
from flightmart.llm.hilbert import hilbert_keys
from flightmart.llm.packing import curve_keys, pack_along_curve
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.tables import read_rows


def get_tokenizer_path(name: str = jobs.PACKING_TOKENIZER) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def get_reference_token_ids(
    texts: list[str | None], name: str = jobs.PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 12_000)
    encoder = tokens.Encoder(Path(get_tokenizer_path(name)).read_text())
    edge_case_texts = [
        *EDGE_CASE_TEXTS[1:],
        "it's <|endoftext|> \N{COMBINING ACUTE ACCENT}a",
    ]
    for seed in range(4):
        texts = [*edge_case_texts, generate_text(Random(seed), 300)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == get_reference_token_ids(texts, name)


def test_packs_each_token_exactly_once_without_gaps(spark):
    rows = [
        *((i, generate_text(Random(i % 20), 40)) for i in range(60)),
        *make_edge_case_rows(),
    ]
    packing = pack_along_curve(
        documents(spark, rows), get_tokenizer_path(), 2, sequence_length=500
    )
    pieces = packing.pieces.orderBy("sequence_id", "offset").collect()

    position, unpacked_docs = 0, []
    for piece in pieces:
        assert divmod(position, 500) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= 500 - piece.offset
        if piece.start == 0:
            unpacked_docs.append((piece.doc_id, []))
        assert len(unpacked_docs[-1][1]) == piece.start
        unpacked_docs[-1][1].extend(np.frombuffer(piece.ids, packing.id_type).tolist())
        position += piece.length
    expected = zip(
        rows, get_reference_token_ids([text for _, text in rows]), strict=True
    )
    expected = Counter((doc_id, *ids, 2) for (doc_id, _), ids in expected)
    assert Counter((doc_id, *ids) for doc_id, ids in unpacked_docs) == expected
    sort_keys = [(piece.curve_key, piece.doc_id or 0) for piece in pieces]
    assert sort_keys == sorted(sort_keys)

    sequences = packing.sequences(pad_id=7).orderBy("sequence_id").collect()
    token_stream = np.frombuffer(
        b"".join(row.ids for row in sequences), packing.id_type
    ).tolist()
    assert token_stream == [i for _, ids in unpacked_docs for i in ids] + [7] * (
        -position % 500
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    packing = pack_along_curve(
        documents(spark, [(1, "a b c")]), get_tokenizer_path(), 2
    )
    (sequence,) = packing.sequences().collect()
    assert len(sequence.ids) == 4 * packing.id_type.itemsize


def test_packing_clusters_documents_by_topic(spark):
    rng = Random(0)
    topics = [generate_text(rng, 30, "bcdfgkmpaeiou").split() for _ in range(8)]
    rows = [(i, " ".join(rng.choices(topics[i % 8], k=300))) for i in range(240)]
    pieces_df = pack_along_curve(documents(spark, rows), get_tokenizer_path(), 2).pieces
    ordered_topic_ids = [
        row.doc_id % 8 for row in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert len(list(groupby(ordered_topic_ids))) < 40


def test_curve_key_is_independent_of_batch(spark):
    texts = [
        generate_text(Random(seed), 30_000 if seed % 4 else 0) for seed in range(12)
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    pieces_df = pack_along_curve(docs_df, get_tokenizer_path(), 2).pieces
    vocab_size = Tokenizer.from_file(get_tokenizer_path()).get_vocab_size()
    unbatched_keys = [
        curve_keys(
            np.array(ids, np.uint16), np.array([0, len(ids)]), vocab_size, 6
        ).item()
        for ids in get_reference_token_ids(texts)
    ]
    assert dict(pieces_df.select("doc_id", "curve_key").collect()) == dict(
        enumerate(unbatched_keys)
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_along_curve(documents(spark, []), get_tokenizer_path(), 2)
        .sequences()
        .isEmpty()
    )


def test_checksums_match_reference_token_ids(spark, tiny_sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_sample, "documents")}
    token_ids_by_doc = dict(
        zip(texts, get_reference_token_ids(list(texts.values())), strict=True)
    )
    pieces = jobs.pack_documents(spark, tiny_sample).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in token_ids_by_doc.values()
    )
    for piece in pieces:
        token_ids = np.array([*token_ids_by_doc[piece.doc_id], 2], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )

"""Tests that spaced-seed overlap detection matches a brute-force comparison of all alignments."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex

from flightmart.llm import decontamination, jobs
from flightmart.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_grouped_overlaps,
    find_overlaps,
    hash_tokens,
)
from tests.compare import collect_row_counts
from tests.llm.corpus import documents, make_df, make_edge_case_rows, generate_text
from tests.tables import read_rows

pytestmark = pytest.mark.side_by_side

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(20))
SEEDS = SpacedSeeds()


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def overlaps(document: str | None, item: str | None) -> bool:
    doc_tokens, item_tokens = (
        regex.findall(r"[\pL\pN]+", (text or "").lower()) for text in (document, item)
    )
    if not item_tokens or not doc_tokens:
        return False
    match_matrix = np.pad(
        np.array(doc_tokens)[:, None] == np.array(item_tokens), 13
    ).astype(np.int8)
    window_matches = sum(
        match_matrix[offset : offset - 13, offset : offset - 13] for offset in range(13)
    )
    return window_matches.max() >= min(10, len(item_tokens))


@pytest.mark.parametrize("filter_bits", [2**28, 64])
def test_overlaps_match_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = Random(0)
    items = [
        *enumerate(generate_text(rng, n) for n in (5, 6, 9, 11, 13, 20, 40)),
        (7, "again " * 15),
    ]
    rows = []
    for doc_id in range(150):
        substitution_rate = rng.choice([0, 0.15, 0.3, 0.45])
        words = [
            "other" if rng.random() < substitution_rate else w
            for w in rng.choice(items)[1].split()
        ]
        padding = (generate_text(rng, rng.choice([0, 30])) for _ in "ab")
        rows.append(
            (doc_id, f" {' '.join(words[rng.choice([0, 0, 2]) :])} ".join(padding))
        )
    rows += make_edge_case_rows()
    items += [
        (8, None),
        (9, ""),
        items[5],
        (None, items[6][1]),
        (10, "ONE!"),
        (11, "two words"),
    ]

    actual = find_overlaps(documents(spark, rows), benchmark(spark, items))
    actual = collect_row_counts(actual, "doc_id", "item_id")
    expected = {(d, i) for d, text in rows for i, item in items if overlaps(text, item)}
    assert actual == dict.fromkeys(expected, 1) and 50 < len(expected) < 140


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    modified_item = (
        BENCHMARK_ITEM.upper()
        .replace("W7 ", "x, ")
        .replace("W12 ", "“y”\n")
        .removeprefix("W0 W1 ")
    )
    docs_df = documents(spark, [(1, f"a b c {modified_item}.")])
    overlaps_df = find_overlaps(docs_df, benchmark(spark, [(5, BENCHMARK_ITEM)]))
    assert overlaps_df.collect() == [(1, 5, 3, 2, 18, 2, 0.8)]


def test_item_shorter_than_all_masks_requires_full_match(spark):
    items_df = benchmark(spark, [(1, "Who wrote Pride and Prejudice?")])
    docs_df = documents(
        spark, enumerate(["Quiz: who wrote pride and prejudice", "Who wrote Pride?"])
    )
    assert find_overlaps(docs_df, items_df).collect() == [(0, 1, 1, 0, 5, 0, 1.0)]
    assert [row.doc_id for row in drop_contaminated(docs_df, items_df).collect()] == [1]


def test_overlap_does_not_cross_document_boundary(spark):
    halves = [
        (1, " ".join(BENCHMARK_ITEM.split()[:8])),
        (2, " ".join(BENCHMARK_ITEM.split()[8:16])),
    ]
    single_partition_df = documents(spark, halves).coalesce(1)
    assert find_overlaps(
        single_partition_df, benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="escape every mask"):
        SpacedSeeds(substitutions=4)


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, "harmless"), (1, "harmless"), (None, "fine"), (2, None)]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (3, f"{'long ' * 50_000}{BENCHMARK_ITEM}"),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_df.columns == docs_df.columns and collect_row_counts(
        clean_df
    ) == collect_row_counts(documents(spark, clean_rows))


def test_verification_around_seed_hits_matches_full_text_verification(spark):
    rng = Random(1)
    items = [generate_text(rng, n) for n in (7, 12, 30, 60)]

    def generate_noisy_quote() -> str:
        words = rng.choice(items).split()[rng.choice([0, 0, 9]) :]
        return " ".join("other" if rng.random() < 0.2 else word for word in words)

    def generate_filler() -> str:
        return generate_text(rng, rng.choice([0, 2, 80]))

    texts = [
        f"{generate_filler()} {generate_noisy_quote()} {generate_filler()} {generate_noisy_quote()} {generate_filler()}"
        for _ in range(80)
    ]
    texts += texts[-3:] * 5
    tokens, offsets = hash_tokens(pa.array(items + texts))
    hashed_texts = np.split(tokens, offsets[1:-1])
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, document in enumerate(hashed_texts[len(items) :])
        for item_id, item in enumerate(hashed_texts[: len(items)])
        if (overlap := SEEDS.verify(document, item))
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert sorted(map(tuple, overlaps_df.collect())) == expected and len(expected) > 50


def test_document_containing_entire_benchmark_overlaps_every_item(spark):
    items = [" ".join(f"i{item}w{word}" for word in range(50)) for item in range(2000)]
    overlaps_df = find_overlaps(
        documents(spark, [(1, " ".join(items))]), benchmark(spark, enumerate(items))
    )
    assert sorted(overlaps_df.collect()) == [
        (1, i, 50 * i, 0, 50, 0, 1.0) for i in range(2000)
    ]


def test_drops_contaminated_documents_when_items_share_seeds(spark):
    words = BENCHMARK_ITEM.split()[:13]
    seed_only_matches = [
        " ".join(
            word if bit == "1" else "x"
            for word, bit in zip(words[offset:], mask, strict=False)
        )
        for mask in SEEDS.masks
        for offset in range(len(words) - len(mask) + 1)
    ]
    seed_only_matches = [f"{text} {'filler ' * 9}" for text in seed_only_matches]
    instruction = generate_text(Random(2), 15)
    items = [
        *seed_only_matches,
        BENCHMARK_ITEM,
        *(f"{instruction} q{i}" for i in range(300)),
    ]
    docs_df = documents(
        spark, [(1, " ".join(words)), (2, instruction), (3, " ".join(words[:8]))]
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, enumerate(items)).coalesce(1)
    )
    assert [row.doc_id for row in clean_df.collect()] == [3]


def get_group_members(rows) -> list[tuple[set, set]]:
    """Return the document and item IDs per group. A row with a null group_id is its own group."""
    groups = defaultdict(lambda: (set(), set()))
    for row in rows:
        doc_ids, item_ids = groups[row if row.group_id is None else row.group_id]
        doc_ids.add(row.doc_id)
        item_ids.add(row.item_id)
    return list(groups.values())


@pytest.mark.parametrize("max_paired_items", [0, 3])
def test_grouped_overlaps_expand_to_brute_force_pairs(spark, max_paired_items):
    rng = Random(4)
    prefixes = [generate_text(rng, n) for n in (3, 6, 8, 11, 20)]

    def generate_question() -> list[str]:
        suffix = rng.choices(["who", "is", "the", "first"], k=rng.choice([1, 2, 8]))
        return [*rng.choice(prefixes).split(), *suffix]

    def generate_noisy_quote() -> str:
        words = generate_question()[rng.choice([0, 0, 2, 12]) :]
        words = ["other" if rng.random() < 0.1 else word for word in words]
        return f"{generate_text(rng, rng.choice([0, 20]))} {' '.join(words)}"

    items = [(item_id, " ".join(generate_question())) for item_id in range(50)]
    items += [items[0], (None, f"{prefixes[-1]} why"), (50, None), (51, "")]
    rows = [
        *((doc_id, generate_noisy_quote()) for doc_id in range(100)),
        (100, None),
        (None, prefixes[-1]),
    ]
    rows += rows[:5]
    expected = {(d, i) for d, text in rows for i, item in items if overlaps(text, item)}
    input_dfs = documents(spark, rows), benchmark(spark, items)

    actual = find_grouped_overlaps(
        *input_dfs, max_paired_items=max_paired_items
    ).collect()
    assert {
        pair for group in get_group_members(actual) for pair in product(*group)
    } == expected
    assert any(row.group_id for row in actual) and len(expected) > 200
    clean_df = drop_contaminated(*input_dfs, max_paired_items=max_paired_items)
    assert {row.doc_id for row in clean_df.collect()} == dict(rows).keys() - dict(
        expected
    ).keys()


def test_grouped_output_size_is_linear_when_all_items_share_a_prefix(spark):
    n = 5000
    short_prefix = " ".join(BENCHMARK_ITEM.split()[:8])
    items = [(i, f"{BENCHMARK_ITEM} q{i} r{i} s{i}") for i in range(n)]
    contaminated_rows = [(i, f"d{i} {BENCHMARK_ITEM} e{i}") for i in range(n - 1)]
    contaminated_rows.append((n - 1, f"{'long ' * (2**15 - 10)}{BENCHMARK_ITEM}"))
    clean_rows = [(n + i, f"d{i} {short_prefix} e{i}") for i in range(n)]
    input_dfs = documents(spark, contaminated_rows + clean_rows), benchmark(
        spark, items
    )
    actual = find_grouped_overlaps(*input_dfs).collect()
    assert (
        get_group_members(actual) == [(set(range(n)), set(range(n)))]
        and len(actual) == 2 * n - 1
    )
    assert {(row.item_start, row.length, row.substitutions) for row in actual} == {
        (0, 20, 0)
    }


def test_empty_inputs_have_no_overlaps(spark):
    assert find_overlaps(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_finds_all_exact_matches_in_sample(spark, sample):
    items = read_rows(sample, "benchmark")
    exact_matches = {
        (document["doc_id"], item["item_id"])
        for document in read_rows(sample, "documents")
        for item in items
        if item["text"] in document["text"]
    }
    actual = collect_row_counts(
        jobs.find_benchmark_overlaps(spark, sample), "doc_id", "item_id"
    )
    assert (
        exact_matches
        and exact_matches <= actual.keys()
        and len(actual) < 1.5 * len(exact_matches)
    )

"""Tests for SimHash fingerprints and groups against per-bit voting and all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from flightmart.llm import jobs
from flightmart.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import collect_row_counts
from tests.llm.corpus import (
    sort_by_id,
    documents,
    make_df,
    make_edge_case_rows,
    split_ascii_words,
    generate_text,
)


def simhash(text: str | None) -> int:
    words = split_ascii_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(values: set[int], edges: list[tuple[int, int]]) -> dict[int, frozenset[int]]:
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(
    values: set[int], radius: int
) -> dict[int, frozenset[int]]:
    pairs = combinations(values, 2)
    return groups(
        values, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(2, 4096), (2, 20), (3, 1), (0, 50), (9, 30)]
)
def test_tiled_search_matches_all_pairs_connected_components(spark, radius, tile_rows):
    rng = Random(radius)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        values.append(rng.choice([*values, *[rng.getrandbits(64)] * 20]) ^ flip_mask)
    signed = [value - 2**64 * (value >> 63) for value in values]
    fingerprints_df = make_df(spark, zip(signed * 2), "fingerprint long")
    edges = find_near_duplicate_edges(fingerprints_df, radius, tile_rows).collect()
    assert groups(set(signed), edges) == group_by_hamming_distance(set(signed), radius)


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rng, rows = Random(0), make_edge_case_rows()
    for cluster in range(6):
        words = generate_text(rng, 400).split()
        for variant in range(15):
            rows.append((100 - cluster - 6 * variant, " ".join(words)))
            words[rng.randrange(400)] = rng.choice(["changed", words[0]])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = group_by_hamming_distance({value for _, value in fingerprints}, 2)
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (i for i, v in fingerprints if v in components[fp] and i), default=None
            ),
        )
        for doc_id, fp in fingerprints
    ]
    assert sort_by_id(
        jobs.group_near_duplicates(spark, tmp_path).collect()
    ) == sort_by_id(expected)
    assert max(map(len, components.values())) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, "the same three"),
        (5, None),
        (7, "only once"),
        (None, "without an id"),
    ]
    duplicates = [(i, "The  SAME\nthree") for i in range(10, 3000)]
    edge_cases = [
        expected[0],
        (None, "the same three"),
        (6, " "),
        (7, "the same three"),
        expected[3],
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*duplicates, *edge_cases, *expected])
    )
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        documents(spark, expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

"""Tests that top-k search over sorted lists exactly matches brute-force scoring."""

from math import floor

import numpy as np
import pytest

from flightmart.llm import jobs, top_k
from flightmart.llm.top_k import Shard, build_lists, sort_components
from tests.compare import assert_matches_sql
from tests.llm.corpus import make_df

pytestmark = pytest.mark.side_by_side


def embeddings(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_top_k(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    quantized = {i: [floor(1024 * x) for x in vector] for i, vector in vectors.items()}
    rows = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(map(int.__mul__, quantized[query_id], quantized[i])), i)
            for i in quantized
            if i != query_id
        ]
        for rank, (neg_score, i) in enumerate(sorted(scores)[:k], 1):
            rows.append(
                (query_id, rank, i, -neg_score if abs(neg_score) < 2**63 else None)
            )
    return rows


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "kind", ["normal", "few values", "a third alike", "uneven lengths"]
)
def test_top_k_matches_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(top_k, "LANE_ROWS", 25)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 6))
    if kind == "few values":
        matrix = matrix.round()[:, :3]
    elif kind == "a third alike":
        matrix[::3] = 2 * matrix[0]
    elif kind == "uneven lengths":
        matrix *= rng.lognormal(0, 3, (3000, 1))
    vectors = dict(enumerate(matrix.tolist(), -100))
    df = embeddings(spark, vectors.items())
    result_df = build_lists(df, shard_rows=100).top_k(df.filter("vec_id % 50 = 0"), 5)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(-100, 2900, 50), 5
    )


def measure_scan_fractions(dimension: int) -> list[float]:
    """Run the same queries on eight shards in order and return each one's mean scan fraction."""
    rng = np.random.default_rng(1)
    queries = np.floor(1024 * rng.normal(size=(50, dimension)))
    top_results = [[] for _ in queries]
    scan_fractions = []
    for first_id in range(0, 32_000, 4000):
        vectors = np.floor(1024 * rng.normal(size=(4000, dimension)))
        shard = Shard(first_id + np.arange(4000), *sort_components(vectors))
        scan_fractions.append(
            shard.search(np.full(50, -1), queries, top_results, 10).mean() / 4000
        )
    return scan_fractions


def test_search_terminates_early_and_scans_less_of_later_shards():
    first, *_, last = measure_scan_fractions(32)
    assert last < 0.85 * first and measure_scan_fractions(2)[-1] < 0.1


def test_excludes_invalid_vectors_but_keeps_zero_and_short_vectors(spark):
    valid = {
        4: [1.0, 0.0],
        -2: [1.0, 0.0],
        5: [-3.0, 1e-9],
        6: [-1e-9],
        7: [],
        8: [0.0, -0.0],
    }
    invalid = [None, [1.0, None], [np.nan, 1.0], [1.0, np.inf], [-np.inf, 1.0], [1e308]]
    rows = [
        *valid.items(),
        (4, [1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 20),
    ]
    df = embeddings(spark, rows)
    assert collect_sorted_rows(build_lists(df).top_k(df)) == brute_force_top_k(
        valid, valid, 10
    )


def test_scores_are_exact_beyond_double_precision_and_null_on_long_overflow(spark):
    vectors = {i: [2.0**20, i / 1024] for i in range(1, 40)} | {
        50: [1e30, 1.0],
        51: [-1e200, 0.0],
    }
    df = embeddings(spark, vectors.items())
    actual = collect_sorted_rows(build_lists(df).top_k(df.filter("vec_id < 4"), 3))
    assert actual == brute_force_top_k(vectors, (1, 2, 3), 3)
    assert actual[:2] == [(1, 1, 50, None), (1, 2, 39, 2**60 + 39)]


def test_empty_or_single_vector_input_returns_no_scores(spark):
    single_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    index = build_lists(single_df)
    assert index.top_k(single_df).isEmpty() and index.top_k(empty_df).isEmpty()
    assert build_lists(empty_df).top_k(single_df).isEmpty()


def test_find_top_scores_matches_sql(spark, large_sample):
    job = jobs.find_top_scores
    assert_matches_sql(job(spark, large_sample), job, large_sample)

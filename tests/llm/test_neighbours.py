"""Tests the permutation index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from flightmart.llm import jobs
from flightmart.llm.neighbours import Pivots, build_index, recall
from tests.llm.corpus import make_df
from tests.tables import read_rows

pytestmark = pytest.mark.side_by_side


def embeddings(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(spark, neighbours_df, expected: list[tuple]) -> float:
    return recall(
        neighbours_df,
        make_df(spark, expected, "query_id long, rank int, vec_id long, s double"),
    )


def test_footrule_sums_absolute_pivot_rank_differences():
    vectors = np.random.default_rng(0).normal(size=(200, 4))
    pivots = Pivots(vectors[:40], prefix=8)
    pivot_rankings = np.argsort(-vectors @ pivots.directions.T).tolist()
    query_ranking = pivot_rankings[0][:16]
    expected = [
        sum(
            abs([*query_ranking, pivot].index(pivot) - rank)
            for rank, pivot in enumerate(ranking[:8])
        )
        for ranking in pivot_rankings
    ]
    assert (
        pivots.footrule(pivots.nearest(vectors, 8), np.array(query_ranking)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "kind", ["unit", "uneven lengths", "off centre", "a third alike"]
)
def test_recall_is_high_and_scores_are_exact(spark, kind):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if kind == "uneven lengths":
        matrix *= rng.lognormal(0, 0.7, (6000, 1))
    elif kind == "off centre":
        matrix += 0.2
    elif kind == "a third alike":
        matrix[::3] = matrix[0] + 0.05 * matrix[::3]
        matrix[::6] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = embeddings(spark, vectors.items())
    neighbours_df = (
        build_index(vectors_df, shard_rows=3000)
        .search(vectors_df.filter("vec_id % 50 = 0"), k=10)
        .cache()
    )
    assert (
        compute_recall(
            spark, neighbours_df, brute_force_knn(vectors, list(range(0, 6000, 50)), 10)
        )
        >= 0.93
    )
    rows = neighbours_df.collect()
    neighbours_df.unpersist()
    assert len(rows) == 1200
    assert [r.score for r in rows] == pytest.approx(
        [matrix[r[0]] @ matrix[r[2]] for r in rows]
    )


def test_postings_scanned_grow_sublinearly_with_index_size(spark):
    rng = np.random.default_rng(3)
    vectors_df = embeddings(spark, enumerate(rng.normal(size=(32_000, 12)).tolist()))
    posting_counts = []
    for n_rows in (2000, 32_000):
        index = build_index(vectors_df.filter(f"vec_id < {n_rows}"), shard_rows=64)
        routes = index.routes(vectors_df.filter("vec_id < 100"), 10, 40, 0.95).collect()
        assert max(len(route.shards) for route in routes) < index.n_shards / 2
        posting_counts.append(sum(route.n_postings for route in routes))
    assert posting_counts[1] < 8 * posting_counts[0]


def test_exhaustive_search_is_exact_across_shards(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(1, 4, (600, 5)).tolist())
    )
    vectors_df = embeddings(spark, vectors.items())
    neighbours_df = build_index(vectors_df, shard_rows=100).search(
        vectors_df.filter("vec_id < 100"), 5, 600
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_knn(
        vectors, list(range(100)), 5
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        4: [1.0, 0.0],
        -2: [1.0, 0.0],
        9: [1.0, 0.0],
        5: [-3.0, 1.0],
        6: [2.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    rows = [*(valid_vectors | {6: [2.0]}).items(), (4, [1.0, 0.0]), (None, [9.0, 9.0])]
    vectors_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 20)])
    actual = build_index(vectors_df).search(vectors_df, k=20).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(
        valid_vectors, sorted(valid_vectors), 20
    )


def test_empty_or_single_vector_input_has_no_neighbours(spark):
    single_vector_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    index = build_index(single_vector_df)
    assert index.search(single_vector_df).isEmpty() and index.search(empty_df).isEmpty()
    assert build_index(empty_df).search(single_vector_df).isEmpty()


def test_recall_on_sample(spark, large_sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(large_sample, "embeddings")
    }
    expected = brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert (
        compute_recall(spark, jobs.find_neighbours(spark, large_sample), expected)
        >= 0.97
    )

"""Exact top-k inner product search using No Random Access (NRA; Fagin, Lotem and Naor, 2003).

Vectors are quantized to integers and hash-partitioned into shards of bounded size. A shard is
stored only as one sorted list per component. A query scans each list from the end that maximizes
its score. Any unseen component lies between the last value read and the far end of its list, which
gives every score a lower and an upper bound. The scan stops once all but ``k`` candidates are
pruned, and the rest of the lists is then only used to fill in those candidates.

Queries are processed in lockstep, so the bounds for a whole block take two matrix products. Each
task searches one lane (a group of queries) against one band (a group of shards), using the scores
from one shard to prune earlier in the next. Exact results require searching every shard for every
query.
"""

import sys
from dataclasses import dataclass
from functools import partial
from heapq import nsmallest
from math import ceil
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from flightmart.llm.vectors import (
    hash_bucket_by_id,
    explode_range,
    get_matrix_shape,
    filter_finite_vectors,
    max_abs_component,
    deduplicate_by_id,
    to_matrix,
    to_list_array,
)
from flightmart.sources.scratch import materialize
from flightmart.sources.shipping import ship_package

# Scan depths, as fractions of the list length, at which the score bounds are updated.
DEPTHS = (1 / 16, 1 / 2, 3 / 4, 7 / 8, 31 / 32, 1)
# Approximate cap on the total components in a shard or a lane, regardless of the dimension.
SHARD_COMPONENTS = LANE_COMPONENTS = 2**19
LANE_ROWS, BLOCK_ROWS = 8192, 128
# A band has up to MAX_BAND_SHARDS shards, provided that leaves enough tasks for every core.
MAX_BAND_SHARDS = 8
TASKS_PER_CORE = 2
MAX_TASKS = 100_000
# Doubles represent every integer below this exactly.
MAX_EXACT_DOUBLE_INT = 2.0**53

SHARD_DDL = "shard int, ids array<long>, members array<int>, values array<double>"
RESULT_DDL = "query_id long, vec_id long, score long, rounded double"
RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "rounded": pa.float64(),
    }
)

# A query's running top k, as sorted (negated score, vector id) pairs.
TopKResults = list[tuple[int, int]]


class Shard:
    """A shard's sorted lists: descending ``values``, with their vector indices in ``members``.

    Scanning a list backwards is equivalent to scanning its negation forwards. Holding both lets
    all query weights be non-negative.
    """

    def __init__(self, ids: np.ndarray, members: np.ndarray, values: np.ndarray):
        self._ids = ids
        self._members = np.concatenate([members, members[:, ::-1]])
        self._values = np.concatenate([values, -values[:, ::-1]])

    @np.errstate(over="ignore", invalid="ignore")
    def search(
        self, ids: np.ndarray, queries: np.ndarray, results: list[TopKResults], k: int
    ) -> np.ndarray:
        """Update each query's top k in ``results`` in place and return its scan depth."""
        weights = np.maximum(np.concatenate([queries, -queries], axis=1), 0)
        max_abs_score = weights @ np.abs(self._values[:, [0, -1]]).max(axis=1)
        tolerance = np.where(
            max_abs_score < MAX_EXACT_DOUBLE_INT,
            0,
            4 * weights.shape[1] * max_abs_score / MAX_EXACT_DOUBLE_INT,
        )
        kth_scores = np.array(
            [_clamp_to_float(-r[-1][0]) if len(r) == k else -np.inf for r in results]
        )

        min_components = np.repeat(self._values[:, -1:], len(self._ids), axis=1)
        is_candidate = ids[:, None] != self._ids
        active = np.arange(len(queries))
        depths = np.zeros(len(queries), int)
        depth = 0
        for fraction in DEPTHS:
            active = active[is_candidate[active].sum(axis=1) > k]
            if not len(active):
                break
            prev_depth = depth
            depth = ceil(fraction * len(self._ids))
            self._read(min_components, slice(prev_depth, depth))
            candidates = np.flatnonzero(is_candidate[active].any(axis=0))
            cells = np.ix_(active, candidates)
            candidate_mins = min_components[:, candidates]
            lower = np.where(
                is_candidate[cells], weights[active] @ candidate_mins, -np.inf
            )
            upper = weights[active] @ np.maximum(
                candidate_mins, self._values[:, depth - 1 : depth]
            )
            threshold = (
                np.maximum(np.partition(lower, -k)[:, -k], kth_scores[active])
                - tolerance[active]
            )
            is_candidate[cells] &= ~(upper < threshold[:, None])
            depths[active] = depth

        vectors = self._completed(min_components, depth, is_candidate.any(axis=0))
        for query, mask, top_k in zip(queries, is_candidate, results, strict=True):
            neg_scores = _exact_inner_products(vectors[mask], -query)
            top_k[:] = nsmallest(
                k, [*top_k, *zip(neg_scores, self._ids[mask].tolist())]
            )
        return depths

    def _read(self, components: np.ndarray, entries: slice) -> None:
        np.put_along_axis(
            components, self._members[:, entries], self._values[:, entries], 1
        )

    def _completed(
        self, components: np.ndarray, depth: int, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return all vectors, filling in unscanned components for the candidates only."""
        dimension = len(components) // 2
        members = self._members[:dimension, depth:]
        values = self._values[:dimension, depth:]
        entries = np.nonzero(is_candidate[members])
        components[entries[0], members[entries]] = values[entries]
        return components[:dimension].T


@dataclass(frozen=True)
class SortedLists:
    """A materialized sorted-list index with one row for each of ``n_shards`` shards."""

    shards: DataFrame
    n_shards: int
    dimension: int
    scale: int

    def top_k(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find the top ``k`` vectors per query (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the integer inner
        product. Ties go to the smaller id. A score that overflows a long is null, and is ranked by
        its nearest double. Queries are preprocessed like the vectors in ``build_lists``. Empty
        input returns no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = _filter_scalable_vectors(queries, self.scale)
        n_queries, dimension = get_matrix_shape(queries)
        n_lanes = _n_groups(
            n_queries, LANE_ROWS, LANE_COMPONENTS / max(dimension, self.dimension)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        target_bands = max(
            self.n_shards / MAX_BAND_SHARDS, TASKS_PER_CORE * cores / n_lanes
        )
        n_bands = min(ceil(target_bands), self.n_shards)

        def group_by_lane_and_band(rows: DataFrame):
            repartitioned = rows.repartition(
                min(2 * n_lanes * n_bands, MAX_TASKS), "lane", "band"
            )
            return repartitioned.groupBy("lane", "band")

        lanes = deduplicate_by_id(queries).withColumn(
            "lane", hash_bucket_by_id(n_lanes)
        )
        bands = self.shards.withColumn("band", col("shard") % n_bands)
        candidates = (
            group_by_lane_and_band(lanes.withColumn("band", explode_range(n_bands)))
            .cogroup(
                group_by_lane_and_band(bands.withColumn("lane", explode_range(n_lanes)))
            )
            .applyInArrow(
                partial(_search_block, self.dimension, self.scale, k), RESULT_DDL
            )
        )
        window = Window.partitionBy("query_id").orderBy(
            desc("rounded"), desc("score"), "vec_id"
        )
        rank = row_number().over(window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            col("rank") <= k
        )


def build_lists(
    vectors: DataFrame, scale: int = 1024, shard_rows: int = 4096
) -> SortedLists:
    """Index every ``embedding`` by ``vec_id``, quantizing each component x to floor(scale * x).

    Rows are dropped if the id, the vector or any component is null, or if a scaled component is
    not finite. Zero vectors are kept, and short vectors are zero-padded. Duplicate ids keep the
    lexicographically largest vector. Other columns are ignored. Empty input gives an index that
    returns no matches.
    """
    ship_package(vectors.sparkSession)
    vectors = _filter_scalable_vectors(vectors, scale)
    n_rows, dimension = get_matrix_shape(vectors)
    n_shards = _n_groups(n_rows, shard_rows, SHARD_COMPONENTS / dimension)

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        lists = sort_components(_quantize(rows, dimension, scale))
        flat = (
            to_list_array(array.reshape(1, -1))
            for array in (rows["vec_id"].to_numpy(), *lists)
        )
        return pa.table(
            [pa.array([key[0]]), *flat], ["shard", "ids", "members", "values"]
        )

    shards = (
        deduplicate_by_id(vectors)
        .groupBy(hash_bucket_by_id(n_shards))
        .applyInArrow(build_shard, SHARD_DDL)
    )
    return SortedLists(materialize(shards), n_shards, dimension, scale)


def sort_components(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each component in descending order and return the vector indices and sorted values."""
    members = np.argsort(-vectors.T)
    return members.astype(np.int32), np.take_along_axis(vectors.T, members, 1)


def _filter_scalable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    return filter_finite_vectors(vectors).filter(
        max_abs_component() * scale < float("inf")
    )


def _n_groups(n_rows: int, *row_limits: float) -> int:
    return max(ceil(n_rows / ceil(min(row_limits))), 1)


def _quantize(rows: pa.Table, dimension: int, scale: int) -> np.ndarray:
    return np.floor(scale * to_matrix(rows["embedding"], dimension))


def _search_block(
    dimension: int, scale: int, k: int, lane: pa.Table, band: pa.Table
) -> pa.Table:
    ids = lane["vec_id"].to_numpy()
    queries = _quantize(lane, dimension, scale)
    results = [[] for _ in ids]
    for row in zip(band["ids"], band["members"], band["values"], strict=True):
        vec_ids, *lists = (column.values.to_numpy() for column in row)
        shard = Shard(vec_ids, *(flat.reshape(dimension, -1) for flat in lists))
        for start in range(0, len(ids), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            shard.search(ids[block], queries[block], results[block], k)
    rows = [
        (
            query_id,
            vec_id,
            -neg_score if -(2**63) < neg_score <= 2**63 else None,
            _clamp_to_float(-neg_score),
        )
        for query_id, top_k in zip(ids.tolist(), results, strict=True)
        for neg_score, vec_id in top_k
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(RESULT_SCHEMA)))


def _exact_inner_products(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Return exact inner products as Python integers, using doubles where no rounding can occur."""
    is_exact = np.abs(vectors) @ np.abs(query) < MAX_EXACT_DOUBLE_INT
    products = np.where(is_exact, vectors @ query, 0).astype(np.int64).tolist()
    for row in np.flatnonzero(~is_exact):
        products[row] = sum(map(mul, map(int, vectors[row]), map(int, query)))
    return products


def _clamp_to_float(score: int) -> float:
    return float(max(-sys.float_info.max, min(score, sys.float_info.max)))

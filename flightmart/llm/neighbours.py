"""Approximate nearest neighbour search by inner product on a permutation index.

Follows Amato and Savino (2008). Each vector is represented by its permutation prefix (its nearest
pivots, in order) and added to the inverted files of the first few. The files are concatenated and
split into shards, so small files share a shard and a large file spans many. A query probes only the
files of its own nearest pivots. Candidates are ranked using the Spearman footrule distance between
their permutation and the query's, then reranked by exact score, best estimate first. The number of
reranked candidates doubles until the shard's contribution to the result stops changing.

The pivot count grows with the square root of the vector count. The number of files to probe is
calibrated by a brute-force search on a sample of the queries, which shows how many files it takes
to find their true neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, pairwise
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    avg,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from flightmart.llm.arrays import lengths_to_bounds, ranges
from flightmart.llm.vectors import (
    get_matrix_shape,
    filter_finite_vectors,
    max_abs_component,
    deduplicate_by_id,
    to_matrix,
    to_list_array,
)
from flightmart.operators.joins import union_all
from flightmart.sources.scratch import materialize
from flightmart.sources.shipping import ship_package

PIVOTS_PER_ROOT, MAX_PIVOTS = 16, 2**15
# Approximate element limits for the pivot matrix, one shard and one chunk of inner products.
PIVOT_COMPONENTS = 2**23
SHARD_COMPONENTS = 2**20
STEP_PRODUCTS = 2**21
SAMPLED_QUERIES = 128
# For early stopping, a shard tracks this multiple of the results it is expected to contribute.
WATCH_MARGIN = 4
MAX_TASKS = 100_000
COSINES = np.linspace(-0.25, 1.0, 26)

RESULT_DDL = "query_id long, vec_id long, score double"
ROUTE_DDL = (
    "struct<order array<short>, n_files int, n_postings long, shards array<int>>"
)
ROUTE_TYPE = pa.struct(
    {
        "order": pa.list_(pa.int16()),
        "n_files": pa.int32(),
        "n_postings": pa.int64(),
        "shards": pa.list_(pa.int32()),
    }
)


class Pivots:
    """The distinct directions of a sample, used as pivots so that dense regions get more of them.

    Indexed vectors are centred on the sample's ``centre``. This shifts all of a query's inner
    products by the same amount, and lets the pivots separate vectors that lie in a narrow cone.
    """

    def __init__(self, sample: np.ndarray, prefix: int):
        distinct = (
            np.unique(sample, axis=0) if len(sample) else np.ones((1, sample.shape[1]))
        )
        self.centre = np.median(distinct, axis=0)
        self.directions = np.unique(
            _l2_normalize(distinct - self.centre), axis=0
        ).astype(np.float32)
        self.prefix = min(prefix, len(self))

    def __len__(self) -> int:
        return len(self.directions)

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        return to_matrix(embeddings, len(self.centre))

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return each vector's ``n`` nearest pivots by cosine similarity, nearest first."""
        permutations = []
        for chunk in np.array_split(
            _l2_normalize(vectors), len(vectors) * len(self) // STEP_PRODUCTS + 1
        ):
            distances = -chunk.astype(np.float32) @ self.directions.T
            top = np.argpartition(distances, n - 1)[:, :n]
            sort_order = np.argsort(np.take_along_axis(distances, top, 1))
            permutations.append(np.take_along_axis(top, sort_order, 1).astype(np.int16))
        return np.concatenate(permutations)

    def footrule(
        self, permutations: np.ndarray, query_permutation: np.ndarray
    ) -> np.ndarray:
        """Compute the Spearman footrule distance from each permutation to the query's.

        Pivots missing from the query's permutation are ranked just past its end.
        """
        ranks = np.full(len(self), len(query_permutation), np.float32)
        ranks[query_permutation] = np.arange(len(query_permutation))
        rank_diffs = ranks.take(permutations, mode="clip")
        rank_diffs -= np.arange(self.prefix, dtype=np.float32)
        return np.abs(rank_diffs, out=rank_diffs) @ np.ones(self.prefix, np.float32)

    def usual_footrules(self, n_ranked: int) -> np.ndarray:
        """Estimate the mean footrule distance at each of ``COSINES``, as a non-increasing array.

        ``n_ranked`` is the length of the query's permutation.
        """
        probes = self.directions[:: ceil(len(self) / 64)]
        noise = np.random.default_rng(0).normal(size=probes.shape)
        normals = _l2_normalize(
            noise - probes * (noise * probes).sum(axis=1, keepdims=True)
        )
        total = np.zeros(len(COSINES))
        for probe, normal, permutation in zip(
            probes, normals, self.nearest(probes, n_ranked), strict=True
        ):
            rotated = np.outer(COSINES, probe) + np.outer(
                np.sqrt(1 - COSINES**2), normal
            )
            total += self.footrule(self.nearest(rotated, self.prefix), permutation)
        return np.minimum.accumulate(total / len(probes))


class Shard:
    """In-memory postings sorted by ``pivot``, with their vectors and permutation prefixes."""

    def __init__(self, postings: pa.Table, pivots: Pivots):
        self._pivots = pivots
        self._file_bounds = lengths_to_bounds(
            np.bincount(postings["pivot"], minlength=len(pivots))
        )
        self._ids, first_rows, self._members, _ = np.unique_all(
            postings["vec_id"].to_numpy()
        )
        self._vectors = pivots.matrix(postings["embedding"].take(first_rows))
        self._norms = np.hypot.reduce(
            self._vectors - pivots.centre, axis=1, initial=0.0
        )
        self._orders = to_matrix(
            postings["order"].take(first_rows), pivots.prefix
        ).astype(np.int16)

    def promises(
        self,
        permutation: np.ndarray,
        postings: np.ndarray,
        mean_footrules: np.ndarray,
        query_id: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates in ``postings`` and their scores estimated from footrule distance.

        The vector with id ``query_id`` is excluded.
        """
        is_candidate = np.zeros(len(self._ids), bool)
        is_candidate[self._members.take(postings)] = True
        is_candidate[
            slice(*(self._ids.searchsorted(query_id, s) for s in ("left", "right")))
        ] = False
        candidates = np.flatnonzero(is_candidate)
        footrules = self._pivots.footrule(self._orders.take(candidates, 0), permutation)
        return candidates, np.interp(
            -footrules, -mean_footrules, COSINES
        ) * self._norms.take(candidates)

    def postings_in(self, files: np.ndarray) -> np.ndarray:
        """Return the indices of this shard's postings that belong to the given inverted files."""
        starts = self._file_bounds.take(files)
        return ranges(starts, self._file_bounds[1:].take(files) - starts)

    def rerank(
        self,
        candidates: np.ndarray,
        estimates: np.ndarray,
        query: np.ndarray,
        n_initial: int,
        n_tracked: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates exactly in rounds, best estimates first, and return ids and scores.

        Stops early once a round has no score that reaches the current top ``n_tracked``.
        """
        ends = n_initial << np.arange((len(candidates) // n_initial).bit_length() + 1)
        by_round = candidates[np.argpartition(-estimates, ends[ends < len(candidates)])]
        scores, threshold = np.empty(0), -np.inf
        for end in ends:
            vectors = self._vectors.take(by_round[len(scores) : end], 0)
            # Unlike a matrix product, a row-wise sum gives duplicate vectors identical scores.
            round_scores = np.multiply(vectors, query, out=vectors).sum(axis=1)
            scores = np.concatenate([scores, round_scores])
            if not (round_scores >= threshold).any():
                break
            threshold = np.sort(scores)[-n_tracked:][0]
        return self._ids[by_round[: len(scores)]], scores


@dataclass(frozen=True)
class PermutationIndex:
    """Broadcast ``Pivots`` and materialized ``vectors``, with permutation prefixes in ``order``.

    Each vector appears in ``n_posted`` inverted files. In the concatenated postings, pivot ``p``
    occupies the offsets from ``file_bounds[p]`` to ``file_bounds[p + 1]``.
    """

    pivots: Broadcast
    vectors: DataFrame
    n_posted: int
    file_bounds: np.ndarray
    shard_rows: int

    @property
    def n_shards(self) -> int:
        return max(ceil(self.file_bounds[-1] / self.shard_rows), 1)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        first_round: int | None = None,
        target_recall: float = 0.985,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in
        double precision. A query never matches its own id, and ties go to the smaller id. Queries
        are filtered and deduplicated as in ``build_index``. The result is empty if there are no
        queries or no vectors.

        Each shard starts by reranking ``first_round`` candidates (default ``4 * k``), and a query
        probes enough files to retrieve that many. Setting it to the index size makes the search
        exact. See ``routes`` for ``target_recall``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        first_round = max(first_round or 4 * k, k)
        routes = self.routes(queries, k, first_round, target_recall)
        shard_queries = routes.withColumn("shard", explode("shards")).drop("shards")
        candidates = (
            union_all([self._postings(), shard_queries])
            .repartitionById(min(self.n_shards, MAX_TASKS), "shard")
            .sortWithinPartitions("shard", asc_nulls_last("pivot"))
            .mapInArrow(
                partial(_search_shards, self.pivots, k, first_round), RESULT_DDL
            )
        )
        return (
            _rank_neighbours(candidates, k)
            .select("query_id", "rank", "vec_id", "score")
            .distinct()
        )

    def routes(
        self, queries: DataFrame, k: int, min_candidates: int, target_recall: float
    ) -> DataFrame:
        """Add each query's pivot ``order``, ``n_files``, ``n_postings`` and target ``shards``.

        The number of files to probe is calibrated on ``SAMPLED_QUERIES`` queries to cover the
        fraction ``target_recall`` of their true ``k`` nearest neighbours. A query probes more files
        if needed to retrieve ``min_candidates`` other vectors.
        """
        queries = materialize(deduplicate_by_id(_filter_valid_vectors(queries)))
        minimums = self._files_to_reach(queries, k, target_recall), self.n_posted * (
            min_candidates + 1
        )
        router = partial(
            _route_queries, self.pivots, self.file_bounds, self.shard_rows, *minimums
        )

        @arrow_udf(ROUTE_DDL)
        def route(embeddings: pa.Array) -> pa.Array:
            return pa.array(list(router(embeddings)), ROUTE_TYPE)

        return queries.withColumn("route", route("embedding")).select(
            *queries.columns, "route.*"
        )

    def _files_to_reach(self, queries: DataFrame, k: int, target_recall: float) -> int:
        sample = _sample(queries, queries.count(), SAMPLED_QUERIES)
        pivots = self.pivots.value
        ids = sample["vec_id"].to_numpy()
        matrix = pivots.matrix(sample["embedding"])
        schema = f"{RESULT_DDL}, order array<short>"
        exact = _rank_neighbours(
            self.vectors.mapInArrow(
                partial(_brute_force_search, ids, matrix, k), schema
            ),
            k,
        )
        ranks = dict(
            zip(ids, np.argsort(pivots.nearest(matrix, len(pivots))), strict=True)
        )
        first_hit_ranks = [
            ranks[row.query_id][row.order[: self.n_posted]].min()
            for row in exact.collect()
        ]
        return (
            int(np.quantile(first_hit_ranks or [0], target_recall, method="higher")) + 1
        )

    def _postings(self) -> DataFrame:
        starts = self.file_bounds[:-1]
        sizes = np.diff(self.file_bounds)
        files = pa.table(
            {"pivot": np.arange(len(sizes)), "start": starts, "size": sizes}
        )
        offset = col("start") + pmod(xxhash64("vec_id"), "size")
        return (
            self.vectors.withColumn(
                "pivot", explode(F.slice("order", 1, self.n_posted))
            )
            .join(
                F.broadcast(self.vectors.sparkSession.createDataFrame(files)), "pivot"
            )
            .withColumn("shard", floor(offset / self.shard_rows).cast("int"))
            .drop("start", "size")
        )


def build_index(
    vectors: DataFrame,
    n_pivots: int | None = None,
    prefix: int = 32,
    n_posted: int = 4,
    shard_rows: int = 16_384,
) -> PermutationIndex:
    """Index each (``vec_id``, ``embedding``) row by the ``prefix`` nearest of ``n_pivots`` pivots.

    The pivots are a sample of at most ``MAX_PIVOTS`` rows. Rows are dropped if the id is null, or
    if the vector is null, empty, zero or has a null or non-finite component. Short vectors are
    zero-padded. For duplicate ids, the largest vector is kept. Other columns are ignored.
    An empty table gives an index that returns no results.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    ship_package(spark)
    n_rows, dimension = get_matrix_shape(vectors)
    if n_pivots is None:
        n_pivots = ceil(
            min(PIVOTS_PER_ROOT * sqrt(n_rows + 1), PIVOT_COMPONENTS / dimension)
        )
    sample = _sample(vectors, n_rows, min(n_pivots, MAX_PIVOTS))
    pivots = spark.sparkContext.broadcast(
        Pivots(to_matrix(sample["embedding"], dimension), prefix)
    )

    @arrow_udf("array<short>")
    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        centred = pivots.value.matrix(embeddings) - pivots.value.centre
        return to_list_array(pivots.value.nearest(centred, pivots.value.prefix))

    indexed = materialize(
        deduplicate_by_id(vectors).withColumn("order", rank_pivots("embedding"))
    )
    postings = indexed.select(explode(F.slice("order", 1, n_posted)).alias("pivot"))
    sizes = dict(postings.groupBy("pivot").count().collect())
    file_bounds = lengths_to_bounds(
        [sizes.get(pivot, 0) for pivot in range(len(pivots.value))]
    )
    shard_rows = min(shard_rows, ceil(SHARD_COMPONENTS / dimension))
    return PermutationIndex(pivots, indexed, n_posted, file_bounds, shard_rows)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``results``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        results.select(*join_keys, lit(1.0).alias("is_found")), join_keys, "left"
    )
    (fraction,) = joined.agg(avg(zeroifnull("is_found"))).first()
    return 1.0 if fraction is None else fraction


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).filter(max_abs_component() > 0)


def _sample(vectors: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample at most ``size`` rows deterministically by id hash."""
    id_hash = xxhash64("vec_id")
    downsampled = vectors.filter(pmod(id_hash, lit(max(n_rows // (2 * size), 1))) == 0)
    return downsampled.orderBy(id_hash, "embedding").limit(size).toArrow()


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` neighbours per query. Duplicates from different shards share a rank."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", dense_rank().over(nearest_first)).filter(
        col("rank") <= k
    )


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = queries @ to_matrix(batch["embedding"], queries.shape[1]).T
        top = np.argpartition(-scores, min(k, len(batch) - 1))[:, : k + 1]
        query_idx, top_idx = np.nonzero(batch["vec_id"].to_numpy()[top] != ids[:, None])
        rows = batch.take(top[query_idx, top_idx])
        top_scores = scores[query_idx, top[query_idx, top_idx]]
        columns = [ids[query_idx], rows["vec_id"], top_scores, rows["order"]]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score", "order"])


def _route_queries(
    broadcast: Broadcast,
    file_bounds: np.ndarray,
    shard_rows: int,
    n_files: int,
    n_postings: int,
    embeddings: pa.Array,
) -> Iterator[tuple]:
    pivots = broadcast.value
    sizes = np.diff(file_bounds)
    for query in pivots.matrix(embeddings):
        (permutation,) = pivots.nearest(query[None], len(pivots))
        files = permutation[
            : max(n_files, np.cumsum(sizes[permutation]).searchsorted(n_postings) + 1)
        ]
        non_empty = files[sizes[files] > 0].astype(np.intp)
        first = file_bounds[non_empty] // shard_rows
        last = (file_bounds[non_empty + 1] - 1) // shard_rows
        shards = np.unique(ranges(first, last - first + 1)).astype(np.int32)
        # Round the length up to a power of two to limit the number of cached mean footrule tables.
        query_prefix = permutation[
            : 2 ** (max(len(files), pivots.prefix) - 1).bit_length()
        ]
        yield query_prefix.copy(), len(files), sizes[files].sum(), shards


def _search_shards(
    broadcast: Broadcast, k: int, first_round: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one shard into memory at a time and search it for each batch of its queries."""
    pivots, loaded_shards = broadcast.value, {}
    get_mean_footrules = cache(pivots.usual_footrules)

    def search_shard(
        shard: Shard, query_batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, ...]]:
        names = "vec_id", "order", "n_files", "n_postings"
        columns = pivots.matrix(query_batch["embedding"]), *(
            query_batch[n].to_numpy(False) for n in names
        )
        for query, query_id, permutation, n_files, n_postings in zip(
            *columns, strict=True
        ):
            postings = shard.postings_in(permutation[:n_files])
            candidates = shard.promises(
                permutation, postings, get_mean_footrules(len(permutation)), query_id
            )
            n_tracked = min(ceil(WATCH_MARGIN * k * len(postings) / n_postings), k)
            ids, scores = shard.rerank(*candidates, query, first_round, n_tracked)
            top_k = np.lexsort((ids, -scores))[:k]
            yield np.full(len(top_k), query_id), ids[top_k], scores[top_k]

    for (shard_id, is_query), group in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        if not is_query:
            loaded_shards = {
                shard_id: Shard(
                    pa.Table.from_batches(rows for _, rows in group), pivots
                )
            }
        elif shard_id in loaded_shards:
            for _, query_batch in group:
                results = map(
                    np.concatenate,
                    zip(
                        *search_shard(loaded_shards[shard_id], query_batch), strict=True
                    ),
                )
                yield pa.record_batch(list(results), ["query_id", "vec_id", "score"])


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches at shard boundaries and between each shard's postings and its queries."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["pivot"].is_null().to_numpy(False)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(int(keys[start]), 2), batch[start:stop]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length without overflow. Zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)

"""All-pairs shortest paths and earliest arrivals.

Each iteration extends only the paths improved by the previous one and keeps one value per node
pair, so paths are never enumerated. Iteration stops when no path improves.

Spark first aggregates the edges to a count that depends only on the nodes. The source nodes are
then sharded across tasks, and each task searches from its own shard. For graphs with more than
``edges_per_task`` edges, the fewest-hops search falls back to one join per iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    nullif,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from flightmart.functions.times import MICROSECOND, MINUTE, elapsed, timestamp
from flightmart.operators.joins import union_all
from flightmart.sources.scratch import materialize, release
from flightmart.sources.shipping import ship_package

EDGES_PER_TASK = 1_000_000
UNREACHED = np.iinfo(np.int64).max

# Time slots start at this width, which doubles every SLOTS_PER_DOUBLING slots.
FIRST_SLOT_WIDTH = 30 * MINUTE
SLOTS_PER_DOUBLING = 16


def find_shortest_paths(
    edges: DataFrame, by: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the fewest ``hops`` from ``src`` to every other reachable ``dst``, per ``by`` group.

    ``length`` is the minimum total edge ``length`` among the paths with that many hops.
    """
    pair_keys = [*by, "src", "dst"]

    def keep_shortest(paths: DataFrame) -> DataFrame:
        min_length = F.min(col("length").cast("bigint")).alias("length")
        return paths.where(col("src") != col("dst")).groupBy(pair_keys).agg(min_length)

    frontier = materialize(keep_shortest(edges))
    if frontier.groupBy(*by).count().where(col("count") > edges_per_task).isEmpty():
        schema = frontier.select(*pair_keys, lit(1).alias("hops"), "length").schema
        return _search_from_each_source(frontier, by, _search_hops, schema)

    next_edges = frontier.toDF(*by, "via", "dst", "onward_length")
    levels = [frontier]
    while not frontier.isEmpty():
        extended = (
            frontier.withColumnRenamed("dst", "via")
            .join(next_edges, [*by, "via"])
            .withColumn("length", col("length") + col("onward_length"))
        )
        frontier = materialize(
            keep_shortest(extended).join(union_all(levels), pair_keys, "left_anti")
        )
        levels.append(frontier)
    return union_all(
        level.select(*pair_keys, lit(hops).alias("hops"), "length")
        for hops, level in enumerate(levels, start=1)
    )


def find_earliest_arrivals(
    trips: DataFrame, start: str, min_transfer: timedelta
) -> DataFrame:
    """Return the earliest arrival, ``arrives``, from ``src`` at every other reachable ``dst``.

    ``trips`` has ``src``, ``dst``, ``departs`` and a later ``arrives``. Trips departing before
    ``start`` are ignored. ``direct`` is the earliest arrival by a single trip, if there is one.

    Tasks search only the earliest-arriving trip per edge and time slot, regardless of trip count.
    This is inexact only when a traveler becomes ready mid-slot, after that trip has departed. A
    join against all trips finds those that would improve such arrivals, and the search is rerun
    with them added until none remain.
    """
    start_ts = timestamp(start)
    transfer = min_transfer // MICROSECOND
    offsets = {
        name: elapsed(start_ts, col(name), MICROSECOND)
        for name in ("departs", "arrives")
    }
    trips = materialize(
        trips.where((col("departs") >= start_ts) & (col("src") != col("dst")))
        .withColumns(offsets)
        .groupBy("src", "dst", "departs")
        .agg(F.min("arrives").alias("arrives"))
        .withColumn("slot", _time_slot(col("departs")))
    )
    best_trip = F.min(struct("arrives", "departs")).alias("best")
    best_per_slot = trips.groupBy("src", "dst", "slot").agg(best_trip)
    timetable = [materialize(best_per_slot.select("src", "dst", "best.*"))]
    schema = trips.select(
        "src", "dst", "arrives", col("arrives").alias("direct")
    ).schema
    search = partial(_search_trips, transfer)
    while True:
        arrivals = materialize(
            _search_from_each_source(union_all(timetable), [], search, schema)
        )
        timetable.append(materialize(_find_improving_trips(arrivals, trips, transfer)))
        if timetable[-1].isEmpty():
            break
        release(arrivals)
    release(trips, *timetable)
    return arrivals.withColumns(
        {
            name: start_ts + nullif(name, lit(UNREACHED)) * lit(MICROSECOND)
            for name in ("arrives", "direct")
        }
    )


def _search_from_each_source(
    edges: DataFrame,
    by: Sequence[str],
    search: Callable[..., Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Run ``search`` per shard of source nodes, each on a full graph with integer-encoded nodes."""
    ship_package(edges.sparkSession)
    n_shards = edges.sparkSession.sparkContext.defaultParallelism

    def search_shard(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(
            np.concatenate([graph["src"], graph["dst"]]), sort=True
        )
        graph["src"], graph["dst"] = np.split(codes, 2)
        results = list(
            search(graph, len(nodes), np.unique(graph["src"])[key[-1] :: n_shards])
        )
        if not results:
            return pd.DataFrame()
        paths = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        decoded = {endpoint: nodes[paths[endpoint]] for endpoint in ("src", "dst")}
        return pd.DataFrame(paths | decoded | dict(zip(by, key, strict=False)))

    replicated = edges.withColumn("share", explode(sequence(lit(0), lit(n_shards - 1))))
    partitioned = replicated.repartition(2 * n_shards, *by, "share")
    return partitioned.groupBy(*by, "share").applyInPandas(search_shard, schema)


def _search_hops(
    graph: pd.DataFrame, n_nodes: int, sources: np.ndarray
) -> Iterator[dict]:
    """Run a breadth-first search from each source, yielding one level at a time."""
    src, dst, edge_length = (
        graph[name].to_numpy() for name in ("src", "dst", "length")
    )
    for source in sources:
        length = np.where(np.arange(n_nodes) == source, 0, UNREACHED)
        for hops in count(1):
            is_reached = length != UNREACHED
            out_edges = np.flatnonzero(is_reached[src] & ~is_reached[dst])
            if not len(out_edges):
                break
            np.minimum.at(
                length, dst[out_edges], length[src[out_edges]] + edge_length[out_edges]
            )
            level = np.unique(dst[out_edges])
            constants = {
                "src": np.full(len(level), source),
                "hops": np.full(len(level), hops),
            }
            yield constants | {"dst": level, "length": length[level]}


def _search_trips(
    transfer: int, trips: pd.DataFrame, n_nodes: int, sources: np.ndarray
) -> Iterator[dict]:
    """Yield earliest arrivals per source, relaxing edges out of improved nodes to convergence."""
    trips = trips.sort_values(["src", "dst", "departs"])
    by_edge = trips.groupby(["src", "dst"])
    edge_ids = by_edge.ngroup().to_numpy()
    end_offsets = np.cumsum(by_edge.size().to_numpy())
    src, dst = (
        trips[endpoint].to_numpy()[end_offsets - 1] for endpoint in ("src", "dst")
    )
    suffix_min_arrival = (
        trips["arrives"][::-1].groupby(edge_ids[::-1]).cummin().to_numpy()[::-1]
    )
    departures, departure_idx = np.unique(trips["departs"], return_inverse=True)
    trip_keys = edge_ids * len(departures) + departure_idx
    for source in sources:
        arrivals = np.full(n_nodes, UNREACHED)
        direct = None
        arrivals[source], improved = -transfer, np.arange(n_nodes) == source
        while improved.any():
            edges = np.flatnonzero(improved[src])
            ready_idx = np.searchsorted(departures, arrivals[src[edges]] + transfer)
            trip_idx = np.searchsorted(trip_keys, edges * len(departures) + ready_idx)
            valid = (trip_idx < end_offsets[edges]) & (dst[edges] != source)
            prev = arrivals.copy()
            np.minimum.at(
                arrivals, dst[edges[valid]], suffix_min_arrival[trip_idx[valid]]
            )
            improved = arrivals < prev
            direct = arrivals.copy() if direct is None else direct
        arrivals[source] = UNREACHED
        reached = np.flatnonzero(arrivals != UNREACHED)
        pairs = {"src": np.full(len(reached), source), "dst": reached}
        yield pairs | {"arrives": arrivals[reached], "direct": direct[reached]}


def _find_improving_trips(
    arrivals: DataFrame, trips: DataFrame, transfer: int
) -> DataFrame:
    """Return the best trip that improves each pair's arrival, from the slot of its ready time."""
    ready_at = col("arrives") + transfer
    layovers = arrivals.select("src", "dst", ready_at, _time_slot(ready_at)).toDF(
        "home", "src", "ready", "slot"
    )
    can_board = (col("departs") >= col("ready")) & (col("dst") != col("home"))
    trip = struct("arrives", "departs", "src").alias("trip")
    candidates = (
        trips.join(layovers, ["src", "slot"])
        .where(can_board)
        .select("home", "dst", trip)
    )
    current_best = arrivals.select("src", "dst", "arrives").toDF("home", "dst", "known")
    per_pair = union_all([candidates, current_best]).groupBy("home", "dst")
    per_pair = per_pair.agg(*(F.min(name).alias(name) for name in ("trip", "known")))
    is_better = col("known").isNull() | (col("trip.arrives") < col("known"))
    return per_pair.where(is_better).select("dst", "trip.*")


def _time_slot(micros: Column) -> Column:
    """Map microseconds since the start to a log-scale time slot; a year spans 226 slots.

    Journeys in a dense timetable finish within the narrow early slots, and a sparse timetable has
    few trips even in the wide later ones. Either way, each layover joins to few trips.
    """
    return floor(
        log2(1 + micros / (FIRST_SLOT_WIDTH // MICROSECOND)) * SLOTS_PER_DOUBLING
    )

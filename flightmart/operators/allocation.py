"""First-come, first-served allocation of capacity that is available for a limited time window.

Each allocation depends on all earlier ones in its group, so a group is processed in one sorted
pass. To spread a large group across tasks, its timeline is split into blocks that are processed in
parallel. A block depends on the previous one only through the capacity that block used from their
shared supplies. Blocks are recomputed until that usage converges. The first block is correct after
one pass and each pass finalizes at least one more, so the result equals the sequential one.

Consecutive demands with the same timestamp are shuffled and allocated as a run: one row with two
arrays. A large group's demands are sorted and packed in parallel, so the number of steps needed to
allocate a block scales with its supplies and distinct timestamps rather than its demands.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import accumulate, pairwise, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from flightmart.functions.times import MICROSECOND, elapsed, timestamp
from flightmart.operators.joins import aggregate_isolated, union_all
from flightmart.operators.ordered import OrderedGroups, running_min, total
from flightmart.sources.scratch import materialize, release, supersede
from flightmart.sources.shipping import ship_package

# One task can process a group of up to this many demands and supplies in a few seconds.
MAX_UNSPLIT_ROWS = 500_000
# Each allocation step scans a whole run, so longer runs mean fewer rows but slower steps.
MAX_RUN_LENGTH = 1024

_QUEUE_KEYS = ["group", "block"]
_SORT_COLUMNS = [*_QUEUE_KEYS, "opens", "is_demand", "priority", "id"]
_EVENT_COLUMNS = [*_SORT_COLUMNS, "time", "quantity"]
_RUN_DDL = "ids array<long>, quantities array<long>"
_PLACEMENT_DDL = (
    "`group` long, block long, supply_id long, supply_time long, quantity long,"
    " demand_ids array<long>"
)


def allocate_first_fit(
    demands: DataFrame,
    supplies: DataFrame,
    by: Sequence[str],
    reach: timedelta,
    max_uncut_rows: int = MAX_UNSPLIT_ROWS,
) -> DataFrame:
    """Return the ``supply_id`` assigned to each ``demand_id`` that can be allocated.

    Both inputs have the columns ``by``, a bigint ``id``, a ``time`` and a positive ``quantity``.
    Demands are processed in order of ``time``, ``priority`` and ``id``. Each takes its full
    quantity from the first supply in its group, ordered by ``time`` and ``id``, that has enough
    remaining capacity and is later than the demand by at most ``reach``.
    """
    ship_package(demands.sparkSession)
    reach_us = reach // MICROSECOND
    time = col("time")
    events = materialize(
        union_all([demands.withColumn("is_demand", lit(True)), supplies])
        .fillna(False, ["is_demand"])
        .withColumn("time", elapsed(timestamp(datetime.min), time, MICROSECOND))
    )
    groups = materialize(
        events.groupBy(*by)
        .agg(
            (count("*") > max_uncut_rows).alias("is_cut"),
            F.max("is_demand").alias("wanted"),
        )
        .filter("wanted")
        .select(*by, "is_cut", monotonically_increasing_id().alias("group"))
    )
    # A supply's window opens as soon as a demand could use it. Copy it to each overlapping block.
    window_start = when(col("is_demand"), time).otherwise(time - reach_us)
    window_end = when(col("is_demand"), time).otherwise(time - 1)
    blocks = [
        when(col("is_cut"), _block(bound, reach_us))
        for bound in (window_start, window_end)
    ]
    queues = (
        events.join(groups, list(by))
        .withColumn("opens", window_start)
        .withColumn("block", explode(array_distinct(array(*blocks))))
    )
    placements = _allocate_queues(
        queues.filter("NOT is_cut").select(_EVENT_COLUMNS), is_packed=False
    )
    if not groups.filter("is_cut").isEmpty():
        split_queues = materialize(_drop_unreachable_supplies(queues.filter("is_cut")))
        split_queues = supersede(
            split_queues, _drop_unsatisfiable_demands(split_queues)
        )
        split_queues = supersede(split_queues, _pack_queues(split_queues))
        placements = placements.unionByName(
            _allocate_until_converged(split_queues, reach_us), allowMissingColumns=True
        )
        release(split_queues)
    return placements.select(explode("demand_ids").alias("demand_id"), "supply_id")


def _block(time: Column, reach_us: int) -> Column:
    """Return the block index. Blocks are longer than the reach, so a supply spans at most two."""
    return call_function("div", time, lit(3 * reach_us))


def _drop_unreachable_supplies(queues: DataFrame) -> DataFrame:
    """Drop supplies whose availability window contains no demand from the same block."""
    next_demand = running_min(when(col("is_demand"), col("time")))
    return (
        OrderedGroups(queues, _QUEUE_KEYS, ["opens", "is_demand", "id"])
        .after(queues, next_demand=next_demand)
        .filter(col("is_demand") | (col("next_demand") < col("time")))
        .select(queues.columns)
    )


def _drop_unsatisfiable_demands(queues: DataFrame) -> DataFrame:
    """Drop provably unsatisfiable demands, so that a spike at one timestamp fits in a task.

    Demands with the same time and quantity have the same candidate supplies: once one fails, so do
    the rest. A demand can therefore succeed only if its block's capacity covers it and all such
    demands ahead of it.
    """
    demands = queues.filter("is_demand")
    supplies = queues.filter(~col("is_demand"))
    capacity = aggregate_isolated(
        supplies, _QUEUE_KEYS, F.sum("quantity").alias("capacity")
    )
    candidate_demands = (
        OrderedGroups(demands, ["group", "time", "quantity"], ["priority", "id"])
        .before(demands, ahead=total(col("quantity")))
        .join(capacity, _QUEUE_KEYS)
        .filter(col("ahead") + col("quantity") <= col("capacity"))
    )
    return supplies.union(candidate_demands.select(supplies.columns))


def _allocate_until_converged(queues: DataFrame, reach_us: int) -> DataFrame:
    """Reallocate blocks until each starts from the capacity actually left by the previous block.

    Each pass materializes placements only for the blocks that it recomputes.
    """
    passes = [materialize(_allocate_queues(queues).withColumn("pass", lit(0)))]
    usage = materialize(_get_previous_block_usage(passes[0], reach_us))
    stale_blocks = materialize(usage.select(_QUEUE_KEYS).distinct())
    recomputed_blocks = []
    while not stale_blocks.isEmpty():
        adjusted_queues = (
            queues.join(stale_blocks, _QUEUE_KEYS, "left_semi")
            .join(
                usage.withColumn("is_demand", lit(False)),
                [*_QUEUE_KEYS, "is_demand", "id"],
                "left",
            )
            .withColumn("quantity", col("quantity") - zeroifnull("used"))
        )
        recomputed_blocks.append(stale_blocks.withColumn("pass", lit(len(passes))))
        passes.append(
            materialize(
                _allocate_queues(adjusted_queues).withColumn("pass", lit(len(passes)))
            )
        )
        next_blocks = stale_blocks.withColumn("block", col("block") + 1)
        old_usage = usage.join(next_blocks, _QUEUE_KEYS, "left_semi")
        new_usage = _get_previous_block_usage(passes[-1], reach_us)
        usage_diff = new_usage.exceptAll(old_usage).union(
            old_usage.exceptAll(new_usage)
        )
        stale_blocks = materialize(usage_diff.select(_QUEUE_KEYS).distinct())
        usage = supersede(
            usage, usage.join(next_blocks, _QUEUE_KEYS, "left_anti").union(new_usage)
        )
    release(usage)
    if not recomputed_blocks:
        return passes[0]
    last_passes = (
        union_all(recomputed_blocks)
        .groupBy(_QUEUE_KEYS)
        .agg(F.max("pass").alias("last_pass"))
    )
    placements = union_all(passes).join(last_passes, _QUEUE_KEYS, "left")
    return placements.filter(col("pass") == zeroifnull("last_pass"))


def _get_previous_block_usage(placements: DataFrame, reach_us: int) -> DataFrame:
    """Return the quantity ``used`` by the previous block, per block and supply ``id``."""
    last_block = _block(col("supply_time") - 1, reach_us)
    cross_block_placements = placements.filter(last_block > col("block")).withColumns(
        {"block": last_block, "id": col("supply_id")}
    )
    return cross_block_placements.groupBy(*_QUEUE_KEYS, "id").agg(
        F.sum("quantity").alias("used")
    )


def _pack_queues(queues: DataFrame) -> DataFrame:
    """Pack the queues into runs, using range partitioning to spread large groups across tasks."""
    sorted_events = (
        queues.select(_EVENT_COLUMNS)
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    return sorted_events.mapInArrow(
        _pack_runs, f"{sorted_events.schema.toDDL()}, {_RUN_DDL}"
    )


def _allocate_queues(queues: DataFrame, is_packed: bool = True) -> DataFrame:
    def allocate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _allocate_partition(batches if is_packed else _pack_runs(batches))

    sorted_queues = queues.repartition(*_QUEUE_KEYS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    return sorted_queues.mapInArrow(allocate_batches, _PLACEMENT_DDL)


class Placement(NamedTuple):
    """Demands allocated to one supply, with their total ``quantity``."""

    supply_id: int
    supply_time: int
    quantity: int
    demand_ids: np.ndarray


class OpenSupplies:
    """The available supplies of one queue, ordered by time.

    A supply that is expired or too small for one demand is also unusable for all later demands of
    that quantity, so the search resumes from a saved offset per quantity.
    """

    def __init__(self):
        self._supplies = []
        self._resume_at = {}
        self._n_after_eviction = 0

    def __len__(self) -> int:
        return len(self._supplies)

    def add(self, key: int, time: int, quantity: int, now: int) -> None:
        """Add a supply, evicting expired or exhausted ones whenever the list has doubled."""
        if len(self._supplies) > 2 * self._n_after_eviction:
            active_indices = [
                i
                for i, (t, _, remaining) in enumerate(self._supplies)
                if t > now and remaining > 0
            ]
            self._supplies = [self._supplies[i] for i in active_indices]
            self._resume_at = {
                q: bisect_left(active_indices, i) for q, i in self._resume_at.items()
            }
            self._n_after_eviction = len(active_indices)
        self._supplies.append([time, key, quantity])

    def serve(
        self, time: int, ids: np.ndarray, quantities: np.ndarray
    ) -> Iterator[Placement]:
        """Allocate a run of demands at ``time``, filling supplies in order.

        Each step finds the first supply that fits the smallest pending demand, as no earlier one
        can fit any. Demands that individually fit are assigned to it in order until one exceeds its
        remaining capacity. A supply therefore takes at most one step per distinct quantity,
        regardless of how many demands it receives.
        """
        while len(ids) and (supply := self._first_with(time, int(quantities.min()))):
            supply_time, supply_id, remaining = supply
            fits = quantities <= remaining
            is_allocated = fits & (np.cumsum(quantities * fits) <= remaining)
            supply[2] -= int(quantities @ is_allocated)
            yield Placement(
                supply_id, supply_time, remaining - supply[2], ids[is_allocated]
            )
            ids = ids[~is_allocated]
            quantities = quantities[~is_allocated]

    def _first_with(self, time: int, quantity: int) -> list[int] | None:
        supplies = self._supplies
        index = bisect_right(
            supplies, time, self._resume_at.get(quantity, 0), key=itemgetter(0)
        )
        while index < len(supplies) and supplies[index][2] < quantity:
            index += 1
        self._resume_at[quantity] = index
        return supplies[index] if index < len(supplies) else None


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each run of sorted events to its first row plus ``ids`` and ``quantities`` arrays."""
    for batch in filter(len, batches):
        is_run_start = ~batch["is_demand"].to_numpy(zero_copy_only=False)
        is_run_start[1:] |= is_run_start[:-1]
        is_run_start[::MAX_RUN_LENGTH] = True
        for name in (*_QUEUE_KEYS, "time"):
            is_run_start[1:] |= np.diff(batch[name].fill_null(0)) != 0
        run_starts = np.flatnonzero(is_run_start)
        offsets = np.append(run_starts, len(batch))
        runs = batch.take(run_starts)
        for name, source_column in (("ids", "id"), ("quantities", "quantity")):
            run_values = pa.ListArray.from_arrays(
                offsets, batch[source_column].cast(pa.int64())
            )
            runs = runs.append_column(name, run_values)
        yield runs


def _allocate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate demands to supplies for each queue in one sorted partition."""
    queue_key = None
    for batch in batches:
        placements = []
        ids, quantities = (
            batch[name].flatten().to_numpy() for name in ("ids", "quantities")
        )
        offsets = accumulate(batch["ids"].value_lengths().to_pylist(), initial=0)
        columns = (
            batch[name].to_pylist() for name in _EVENT_COLUMNS if name != "priority"
        )
        runs = zip(starmap(slice, pairwise(offsets)), *columns, strict=True)
        for (
            run_slice,
            group,
            block,
            window_start,
            is_demand,
            event_id,
            time,
            quantity,
        ) in runs:
            if (group, block) != queue_key:
                queue_key, supplies = (group, block), OpenSupplies()
            if is_demand:
                run_placements = supplies.serve(
                    time, ids[run_slice], quantities[run_slice]
                )
                placements.extend(
                    (*queue_key, *placement) for placement in run_placements
                )
            else:
                supplies.add(event_id, time, quantity, now=window_start)
        if placements:
            *scalar_columns, demand_ids = zip(*placements, strict=True)
            arrays = [
                *(pa.array(values, pa.int64()) for values in scalar_columns),
                pa.array(demand_ids),
            ]
            yield pa.record_batch(arrays, names=[*_QUEUE_KEYS, *Placement._fields])

"""Helpers for writing large tables to their key ranges without an extra shuffle.

Data distribution is measured rather than assumed, and only affects which tasks write which rows.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from flightmart.model.table import Table
from flightmart.operators.joins import fits_broadcast, join_skewed
from flightmart.session import defaults
from flightmart.sources.ranges import (
    N_FOLDERS,
    PLACEMENT_COLUMN,
    folder_number,
    assign_placement,
    union_preserving_placement,
)

# Without a shuffle, each task sorts its input split in memory, using about eight times this size.
SORTABLE_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}
# Above this average number of small files per folder, repartitioning is worth the shuffle.
FILES_PER_FOLDER = 16
# Each folder's keys are assigned to tasks in 2 ** SLOT_BITS slots, for at most 65,536 slots.
SLOT_BITS = 6
# Rows a task can comfortably sort in memory, and the size above which a slot is considered skewed.
ROWS_PER_TASK, MAX_SLOT_ROWS = 2**20, 2**21


def can_skip_shuffle(table: Table, stored: DataFrame) -> bool:
    """Check whether ``stored`` can be written without a shuffle and not produce too many files.

    Scans the key column once. Returns False for small inputs, where shuffling is cheaper than
    checking.
    """
    if not table.ranges or fits_broadcast(stored):
        return False
    partition_columns = [name for name in table.partition_by if name in stored.columns]
    folder_hash = xxhash64(*partition_columns, folder_number(table.ranges)).alias(
        "folder"
    )
    output_files = stored.select(
        spark_partition_id().alias("task"), folder_hash
    ).distinct()
    counts = output_files.agg(
        count("*"), count_distinct("task"), count_distinct("folder")
    )
    with defaults(stored.sparkSession, SORTABLE_SCAN_SETTINGS):
        n_files, n_tasks, n_folders = counts.first()
    return n_files <= n_tasks + FILES_PER_FOLDER * n_folders


def preserve_partitioning(table: Table, stored: DataFrame) -> DataFrame:
    """Mark ``stored`` to be written with its current partitioning if ``can_skip_shuffle``."""
    return (
        assign_placement(table, stored, gathered=False)
        if can_skip_shuffle(table, stored)
        else stored
    )


def join_by_range(table: Table, rows: DataFrame, parents: DataFrame) -> DataFrame:
    """Inner join materialized ``rows`` and ``parents`` on the range partition key of ``table``.

    Both sides are co-partitioned by contiguous key slots, so the join and the write share one
    shuffle and one sort. Skewed slots too large for one task are joined and rebalanced separately.
    """
    key = table.ranges.column
    spark = rows.sparkSession
    if fits_broadcast(parents) or fits_broadcast(rows):
        return rows.join(parents, key)
    slot = pmod(
        shiftright(key, max(table.ranges.bits - SLOT_BITS, 0)), N_FOLDERS << SLOT_BITS
    )
    left, right = (df.withColumn("_slot", slot) for df in (rows, parents))
    slots = left.select("_slot").union(right.select("_slot")).dropna()
    slot_sizes = dict(slots.groupBy("_slot").count().collect())
    task_by_slot = _assign_slots_to_tasks(
        slot_sizes, spark.sparkContext.defaultParallelism
    )
    if not task_by_slot:
        return join_skewed(rows, parents, key)

    lookup_data = {
        "_slot": list(task_by_slot),
        "_task": pa.array(task_by_slot.values(), pa.int32()),
    }
    task_lookup = broadcast(spark.createDataFrame(pa.table(lookup_data)))

    def repartition_by_task(df: DataFrame) -> DataFrame:
        shuffled = df.join(task_lookup, "_slot").repartitionById(
            max(task_by_slot.values()) + 1, "_task"
        )
        return shuffled.drop("_slot").withColumn(
            PLACEMENT_COLUMN, folder_number(table.ranges)
        )

    joined = (
        repartition_by_task(left)
        .join(
            repartition_by_task(right).hint("merge"), [PLACEMENT_COLUMN, key, "_task"]
        )
        .drop("_task")
    )
    if len(task_by_slot) == len(slot_sizes):
        return joined
    skewed = (
        df.join(task_lookup, "_slot", "left_anti").drop("_slot") for df in (left, right)
    )
    return union_preserving_placement(table, joined, join_skewed(*skewed, key))


def _assign_slots_to_tasks(
    slot_sizes: Mapping[int, int], n_cores: int
) -> dict[int, int]:
    """Map each non-skewed slot to a task, balancing tasks by row count."""
    slot_sizes = {
        slot: size for slot, size in slot_sizes.items() if size <= MAX_SLOT_ROWS
    }
    target_rows = min(
        ROWS_PER_TASK, sum(slot_sizes.values()) / min(n_cores, FILES_PER_FOLDER)
    )
    task_by_slot, task_id, n_rows = {}, 0, 0
    for slot in sorted(slot_sizes):
        if n_rows >= target_rows:
            task_id, n_rows = task_id + 1, 0
        task_by_slot[slot] = task_id
        n_rows += slot_sizes[slot]
    return task_by_slot

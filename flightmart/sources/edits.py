"""Copy-on-write table edits that rewrite only the parts containing affected rows.

Operations return unpublished ``Changes``, so a job can publish several atomically. Input keys and
values should be materialized, since they are read more than once.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    pmod,
    struct,
    when,
    xxhash64,
)

from flightmart.model.table import Table
from flightmart.operators.bloom import BloomFilter
from flightmart.operators.joins import join_skewed, prefilter_by_keys
from flightmart.sources.placement import can_skip_shuffle
from flightmart.sources.ranges import (
    partition_and_sort,
    assign_placement,
    parse_range_number,
    union_preserving_placement,
)
from flightmart.sources.scratch import materialize
from flightmart.sources.store import SMALL_FILE_COUNT, Changes, Store, get_parent_dir

TARGET_FILE_BYTES = 128 * 2**20


def find_changed_rows(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return ``rows`` that are new or differ from ``target``, flagging new keys with ``is_new``.

    Only the columns of ``target`` are compared and returned. The comparison is null-safe.
    """
    existing = prefilter_by_keys(target, rows, key).select(
        key, struct("*").alias("before")
    )
    joined = rows.join(existing, key, "left")
    changed = joined.filter(~col("before").eqNullSafe(struct(target.columns)))
    return materialize(
        changed.select(*target.columns, col("before").isNull().alias("is_new"))
    )


def with_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Overwrite columns of ``rows`` with the ``values`` that match on ``key``, including nulls."""
    columns = [name for name in values.columns if name != key]
    joined = join_skewed(
        rows, values.select(key, struct(columns).alias("_new")), key, "left"
    )
    resolved = coalesce("_new", struct(columns))
    return joined.withColumns({name: resolved[name] for name in columns}).select(
        rows.columns
    )


def apply_edit(
    table: Table,
    target: DataFrame,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``target``. It must change only rows that match ``keys``.

    For large tables, rows ruled out by a Bloom filter on the keys are written without a shuffle.
    """
    if not can_skip_shuffle(table, target):
        return transform(target)
    (key,) = keys.columns
    bloom_filter = BloomFilter.of(
        keys.select(col(key).cast(target.schema[key].dataType))
    )
    candidates, unaffected = bloom_filter.split(target, col(key))
    return union_preserving_placement(
        table,
        assign_placement(table, unaffected, gathered=False),
        transform(candidates),
    )


def update(store: Store, table: Table, values: DataFrame, key: str) -> Changes:
    """Plan an update that applies ``values`` to all rows with a matching ``key``."""

    def apply_updates(target: DataFrame) -> DataFrame:
        overwrite_values = partial(with_values, values=values, key=key)
        return apply_edit(table, target, values.select(key), overwrite_values)

    return plan_rewrite(store, table, values, key, apply_updates)


def plan_delete(
    store: Store, table: Table, rows: DataFrame, key: str | None = None
) -> Changes:
    """Plan a delete of records matching ``rows`` on ``key``, which defaults to the table's key."""
    key = key or table.key_column
    return plan_rewrite(
        store, table, rows, key, lambda target: target.join(rows, key, "left_anti")
    )


def plan_upsert(store: Store, table: Table, rows: DataFrame) -> Changes:
    """Plan an upsert of ``rows``, replacing any existing rows with the same keys."""
    if rows.isEmpty():
        return Changes()
    return plan_delete(store, table, rows.select(*table.key)) + Changes(
        append={table: rows}
    )


def plan_rewrite(
    store: Store,
    table: Table,
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Changes:
    """Plan a rewrite that applies ``transform`` to the parts containing any ``key`` in ``rows``."""
    return _plan_part_replacement(
        store, table, store.parts_holding(table, rows, key), transform
    )


def plan_range_merge(
    store: Store, table: Table, merge: Callable[[DataFrame], DataFrame]
) -> Changes:
    """Plan a rewrite that applies ``merge`` to the key ranges written by more than one load."""
    loads = defaultdict(set)
    for part in store.parts(table):
        loads[parse_range_number(part)].add(part.partition("/")[0])
    parts = {
        part for part in store.parts(table) if len(loads[parse_range_number(part)]) > 1
    }
    return _plan_part_replacement(store, table, parts, merge)


def plan_compaction(
    store: Store, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> Changes:
    """Plan a compaction that packs each key range's small files into bins of ``file_bytes``.

    Only bins with multiple files are rewritten. The table must have no partition columns of its
    own. A directory with many files is compacted as a unit if that at least halves its file count.
    """
    if store.n_files(table) < 2:
        return Changes()
    assignments, n_output_files = [], 0
    for group in _bin_pack(_list_small_files(store, table, file_bytes), file_bytes):
        if sum(candidate.n_files for candidate in group) > 1:
            n_files = ceil(sum(candidate.length for candidate in group) / file_bytes)
            assignments += [
                {"_piece": c.piece, "_first": n_output_files, "_n": n_files}
                for c in group
            ]
            n_output_files += n_files
    if not assignments:
        return Changes()
    parts = {assignment["_piece"] for assignment in assignments}
    assignments = broadcast(
        store.spark.createDataFrame(pa.Table.from_pylist(assignments))
    )
    rows = store.read_by_file(table, parts)
    rows = rows.withColumn("_piece", explode(array("_file", get_parent_dir("_file"))))
    file_id = col("_first") + pmod(xxhash64(*table.columns), col("_n"))
    compacted = rows.join(assignments, "_piece").repartitionById(
        n_output_files, file_id.cast("int")
    )
    compacted = (
        partition_and_sort(table, compacted, gathered=False)
        if table.ranges
        else compacted
    )
    return Changes(append={table: compacted}, supersede={table: parts})


def _plan_part_replacement(
    store: Store,
    table: Table,
    parts: set[str],
    transform: Callable[[DataFrame], DataFrame],
) -> Changes:
    if not parts:
        return Changes()
    return Changes(
        append={table: transform(store.read(table, parts))}, supersede={table: parts}
    )


def _list_small_files(store: Store, table: Table, file_bytes: int) -> list[Row]:
    """List compaction candidates, largest first. A directory of many files is one candidate."""
    parent_dir = get_parent_dir("file")
    n_files = col("n_files")
    length = col("length")
    has_many_files = count("*").over(Window.partitionBy(parent_dir)) > SMALL_FILE_COUNT
    entries = (
        store.listing(table)
        .withColumn("piece", when(has_many_files, parent_dir).otherwise(col("file")))
        .groupBy("piece")
        .agg(count("*").alias("n_files"), F.sum("length").alias("length"))
    )
    candidates = entries.filter(
        (length < file_bytes) | (2 * length <= n_files * file_bytes)
    )
    return sorted(candidates.collect(), key=lambda row: (-row.length, row.piece))


def _bin_pack(candidates: list[Row], capacity: int) -> Iterator[list[Row]]:
    """Group the candidates within each key range using first-fit bin packing."""
    by_range = defaultdict(list)
    for candidate in candidates:
        by_range[parse_range_number(candidate.piece)].append(candidate)
    for pending in by_range.values():
        while pending:
            first, *rest = pending
            current_bin = [first]
            free_bytes = capacity - first.length
            pending = []
            for candidate in rest:
                fits = candidate.length <= free_bytes
                (current_bin if fits else pending).append(candidate)
                free_bytes -= fits * candidate.length
            yield current_bin

"""Range partitioning on an integer key, so that key lookups avoid a full scan.

Each range maps to a partition folder, in which rows are sorted by key. Folder numbers wrap around
at ``N_FOLDERS``, which bounds the partition count even for sparse keys. Within a folder, Parquet
statistics are used to skip files and pages with no matching keys.
"""

from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from flightmart.model.table import KeyRanges, Table

KEY_RANGE = "key_range"
# Holds the folder number of rows that are already partitioned for writing but not yet sorted.
PLACEMENT_COLUMN = "_place"
N_FOLDERS = 1024
# Folder number for rows with a null key.
NULL_KEY_RANGE = -1
# Maximum number of intervals in a key summary and in a filter predicate, respectively.
MAX_INTERVALS, MAX_TESTED = 2048, 48
# Intervals start this many bits narrower than a range, and widen by the same step until there are
# at most MAX_INTERVALS.
STEP_BITS = 8


def parse_range_number(path: str) -> int | None:
    """Extract the key range folder number from ``path``, or return None if it has none."""
    _, found, rest = path.partition(f"/{KEY_RANGE}=")
    return int(rest.partition("/")[0]) if found else None


def folder_number(ranges: KeyRanges) -> Column:
    folder_sql = (
        f"pmod(shiftright(bigint({ranges.column}), {ranges.bits}), {N_FOLDERS})"
    )
    return expr(f"int(coalesce({folder_sql}, {NULL_KEY_RANGE}))")


def assign_placement(table: Table, rows: DataFrame, gathered: bool = True) -> DataFrame:
    """Add ``PLACEMENT_COLUMN`` to ``rows``. Rows that already have it are not repartitioned.

    If ``gathered``, rebalance so that each folder goes to one task, or several if it is large.
    Otherwise keep the current partitioning.
    """
    if PLACEMENT_COLUMN in rows.columns:
        return table.conform(rows, PLACEMENT_COLUMN)
    rows = table.conform(rows).withColumn(PLACEMENT_COLUMN, folder_number(table.ranges))
    return (
        rows.hint("rebalance", *table.partition_by, PLACEMENT_COLUMN)
        if gathered
        else rows
    )


def partition_and_sort(
    table: Table, rows: DataFrame, *order_by: str, gathered: bool = True
) -> DataFrame:
    """Apply ``assign_placement``, then sort within partitions by folder, ``order_by`` and key."""
    rows = assign_placement(table, rows, gathered).withColumnRenamed(
        PLACEMENT_COLUMN, KEY_RANGE
    )
    return rows.sortWithinPartitions(
        *table.partition_by, KEY_RANGE, *order_by, table.ranges.column
    )


def union_preserving_placement(
    table: Table, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Union two DataFrames for writing to ``table``, preserving any existing placement."""
    if PLACEMENT_COLUMN in (*left.columns, *right.columns):
        return assign_placement(table, left).union(assign_placement(table, right))
    return table.conform(left).union(table.conform(right))


@dataclass(frozen=True)
class KeySpans:
    """Sorted, closed ``intervals`` covering a set of keys in a table partitioned by ``ranges``."""

    ranges: KeyRanges
    intervals: list[tuple[int, int]]
    has_null: bool = False

    @classmethod
    def of(cls, rows: DataFrame, ranges: KeyRanges) -> "KeySpans":
        """Compute spans covering the keys in ``rows``. More scattered keys produce wider spans."""
        key = col(ranges.column).cast("bigint")
        for bits in count(max(ranges.bits - STEP_BITS, 0), STEP_BITS):
            block = shiftright(key, min(bits, 63)).alias("block")
            blocks = rows.groupBy(block).agg(F.min(key), F.max(key))
            # An ordered take() runs as a single job with one task per partition.
            bounds = blocks.orderBy("block").take(MAX_INTERVALS + 1)
            if len(bounds) <= MAX_INTERVALS:
                break
        intervals = sorted((low, high) for _, low, high in bounds if low is not None)
        return cls(ranges, intervals, len(intervals) < len(bounds))

    @property
    def n_passing(self) -> int:
        """The number of possible key values that satisfy ``condition``."""
        return sum(high - low + 1 for low, high in self._tested())

    def folders(self) -> set[int]:
        """Return the numbers of all folders that may contain any of the keys."""
        folder_numbers = {NULL_KEY_RANGE} if self.has_null else set()
        for low, high in self.intervals:
            range_ids = range(low >> self.ranges.bits, (high >> self.ranges.bits) + 1)
            folder_numbers.update(
                range_id % N_FOLDERS for range_id in range_ids[:N_FOLDERS]
            )
        return folder_numbers

    def condition(self) -> Column:
        """Build a predicate that matches all non-null keys and is pushed down to Parquet."""
        key = self.ranges.column
        predicates = (
            f"{key} >= {low}L AND {key} <= {high}L" for low, high in self._tested()
        )
        return expr(" OR ".join(predicates) or "false")

    def _tested(self) -> list[tuple[int, int]]:
        """Merge the intervals into at most ``MAX_TESTED``, keeping only the widest gaps."""
        if not self.intervals:
            return []
        gaps = (
            (high, low)
            for (_, high), (low, _) in pairwise(self.intervals)
            if low > high + 1
        )
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_TESTED - 1]
        bounds = sorted(
            [self.intervals[0][0], *sum(widest_gaps, ()), self.intervals[-1][1]]
        )
        return list(zip(bounds[::2], bounds[1::2], strict=True))

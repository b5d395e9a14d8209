"""Running aggregates over ordered groups of any size.

A window sends a whole group to one task. Here the order of all groups is cut into blocks of about
equal size, so a large group spans many. Each block is windowed on its own, and then combined with
the aggregate of the group's other blocks, which takes one small row per block.

The cuts come from a sample. They decide only how the work is spread, never the result.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from flightmart.sources.scratch import materialize

ROWS_PER_BLOCK = 500_000
BLOCKS_PER_CORE = 4
SAMPLES_PER_BLOCK = 16
# Bounds the sample and both broadcasts below, whatever the size of the input.
MAX_BLOCKS = 2**16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose results over two runs of rows can be put together."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """The sum of ``value``; 0 over no rows."""
    return RunningAggregate(
        value, F.sum, lambda one, other: zeroifnull(one) + zeroifnull(other)
    )


def running_max(value: Column) -> RunningAggregate:
    """The largest ``value``. A struct that starts with the order columns gives the last row."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """The smallest ``value``. A struct that starts with the order columns gives the first row."""
    return RunningAggregate(value, F.min, least)


class OrderedGroups:
    """Rows grouped ``by`` some columns and sorted by ``order``: ascending, with nulls first.

    Rows that tie in ``order`` stay in one block, so it should end in a unique column. The cuts are
    fitted to ``like`` and then serve any frame that has these columns.
    """

    def __init__(self, like: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._by, self._order = list(by), list(order)
        self._position = struct(*by, *order)
        n_rows = like.count()
        cores = like.sparkSession.sparkContext.defaultParallelism
        wanted = min(max(n_rows / ROWS_PER_BLOCK, BLOCKS_PER_CORE * cores), MAX_BLOCKS)
        self._n_blocks = 2 ** ceil(log2(wanted))
        fraction = min(1.0, self._n_blocks * SAMPLES_PER_BLOCK / max(n_rows, 1))
        sample = sort_array(collect_list(self._position)).alias("sample")
        evenly_spaced = transform(
            sequence(lit(1), lit(self._n_blocks - 1)),
            lambda cut: get(
                "sample", (cut / self._n_blocks * size("sample")).cast("int")
            ),
        )
        self._cuts = materialize(
            like.sample(fraction, seed=0)
            .agg(sample)
            .select(evenly_spaced.alias("cuts"))
        )

    def before(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add each aggregate over the rows of the same group that come before this one."""
        return self._accumulate(rows, columns, asc)

    def after(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add each aggregate over the rows of the same group that come after this one."""
        return self._accumulate(rows, columns, desc)

    def _accumulate(
        self,
        rows: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        # The block column stays, so that a second call needs no second shuffle or sort.
        rows = rows if "_block" in rows.columns else self._with_block(rows)
        piece = struct(*self._by, "_block")
        in_block = _preceding_rows_window(
            [*self._by, "_block"], map(direction, self._order)
        )
        carried = self._carried(rows, columns, direction)
        return (
            rows.withColumns(
                {
                    name: run.aggregate(run.value).over(in_block)
                    for name, run in columns.items()
                }
            )
            .join(broadcast(carried), piece == col("_piece"), "left")
            .withColumns(
                {
                    name: run.combine(col(name), col(f"_carried_{name}"))
                    for name, run in columns.items()
                }
            )
            .drop(*carried.columns)
        )

    def _with_block(self, rows: DataFrame) -> DataFrame:
        """Add the number of cuts at or before each row, by a binary search in generated code."""
        cuts, block = self._cuts.scalar(), col("_block")
        rows = rows.withColumns({"_block": lit(0), "_position": self._position})
        step = self._n_blocks // 2
        while step:
            passed = get(cuts, block + (step - 1)) <= col("_position")
            rows = rows.withColumn("_block", block + when(passed, step).otherwise(0))
            step //= 2
        return rows.drop("_position")

    def _carried(
        self,
        rows: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """What earlier blocks add to each piece of a cut group: at most two rows per cut."""
        if self._by:
            group = struct(*self._by)
            cut_groups = self._cuts.select(inline("cuts")).select(
                group.alias("_cut_group")
            )
            rows = rows.join(
                broadcast(cut_groups), group == col("_cut_group"), "left_semi"
            )
        pieces = rows.groupBy(*self._by, "_block").agg(
            *(run.aggregate(run.value).alias(name) for name, run in columns.items())
        )
        in_group = _preceding_rows_window(self._by, [direction("_block")])
        return pieces.select(
            struct(*self._by, "_block").alias("_piece"),
            *(
                run.aggregate(col(name)).over(in_group).alias(f"_carried_{name}")
                for name, run in columns.items()
            ),
        )


def _preceding_rows_window(by: Sequence[str], order: Iterable[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

"""Per-group ranking and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from flightmart.operators.joins import fits_broadcast, aggregate_isolated, join_skewed
from flightmart.sources.scratch import materialize


def first_per_key(
    rows: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per task.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``, plus all rows with a null key."""
    has_key = col(key).isNotNull()
    return rows.filter(has_key).dropDuplicates([key]).union(rows.filter(~has_key))


def flag_later_duplicates(
    rows: DataFrame,
    key: str,
    seq_col: str,
    eligible: Column,
    flag_col: str,
    measured: bool = False,
) -> DataFrame:
    """Add ``flag_col``, true if an ``eligible`` row with the same key has a lower ``seq_col``.

    If ``measured``, the duplicate keys are materialized first, so that a small set is known to be
    broadcastable before any row is shuffled. This is worthwhile for wide rows.
    """
    first_eligible = F.min(when(eligible, col(seq_col))).alias("_first")
    seq_ranges = aggregate_isolated(
        rows, [key], first_eligible, F.max(seq_col).alias("_last")
    )
    dup_keys = seq_ranges.filter(col("_first") < col("_last")).drop("_last")
    if measured and not fits_broadcast(rows):
        dup_keys = materialize(dup_keys)
    is_later = coalesce(col("_first") < col(seq_col), lit(False))
    return (
        join_skewed(rows, dup_keys, key, "left")
        .withColumn(flag_col, is_later)
        .drop("_first")
    )


def top_with_ties(totals: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return the rows with the maximum ``value`` in each group, including ties.

    Each group is processed by one task, so ``totals`` must be pre-aggregated to few rows per group.
    """
    group_max = F.max(value).over(Window.partitionBy(*by))
    return (
        totals.withColumn("_top", group_max)
        .filter(col(value) == col("_top"))
        .drop("_top")
    )

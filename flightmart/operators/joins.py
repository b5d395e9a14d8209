"""Skew-aware joins that choose their strategy from input sizes.

A side is broadcast only if its files are small enough. Otherwise both sides are shuffled, and hot
keys either bypass the shuffle or are split by adaptive query execution (AQE).
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, least, lit, struct, when

# A key is hot if it accounts for more than this fraction of rows, so fewer than 100 keys can be hot.
HOT_KEY_THRESHOLD = 0.01


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on the underlying file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``rows`` is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the ``key`` values, including null, whose share of rows exceeds ``HOT_KEY_THRESHOLD``.

    Scans the column twice without shuffling the input rows: a frequent-items sketch finds all
    candidates, and an exact count removes the false positives.
    """
    (candidates,) = rows.select(key).freqItems([key], HOT_KEY_THRESHOLD).first()
    if not candidates:
        return []
    candidate_key = when(isin_null_safe(key, candidates), struct(key))
    counts = rows.groupBy(candidate_key).count().collect()
    n_rows = sum(count for _, count in counts)
    return [
        value[0]
        for value, count in counts
        if value and count > max(1, HOT_KEY_THRESHOLD * n_rows)
    ]


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join ``rows`` to a ``table`` in which ``key`` is unique.

    Rows with a hot key are broadcast-joined to their few matches. Only the remaining rows are
    shuffled. The result does not depend on which keys are hot.

    Hot key detection scans ``rows``. If they are expensive to compute, pass the materialized table
    that their keys come from as ``key_source`` to scan that instead.
    """
    key_source = rows if key_source is None else key_source
    if (
        fits_broadcast(table)
        or fits_broadcast(key_source)
        or not (hot_keys := find_hot_keys(key_source, key))
    ):
        return rows.join(table, key, how)
    is_hot = isin_null_safe(key, hot_keys)
    broadcast_joined = rows.filter(is_hot).join(
        broadcast(table.filter(is_hot)), key, how
    )
    return rows.filter(~is_hot).join(table, key, how).union(broadcast_joined)


def flag_matches(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    flag_column: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_column``, true where ``column`` is in ``keys``, a single column of unique values."""
    flagged_keys = keys.toDF(column).withColumn(flag_column, lit(True))
    joined = join_skewed(rows, flagged_keys, column, "left", key_source)
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def join_dimension_role(
    rows: DataFrame, column: str, dimension: DataFrame, prefix: str, how: str = "inner"
) -> DataFrame:
    """Join a role-playing ``dimension`` on its first column, adding ``prefix`` to its attributes."""
    _, *attributes = dimension.columns
    return rows.join(
        dimension.toDF(column, *(prefix + name for name in attributes)), column, how
    )


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` for a join to ``batch``. Rows with no matching key may be dropped.

    An outer or anti join cannot broadcast its preserved side, so even a small batch would make
    Spark shuffle the whole table. Filtering the table by the batch's keys only needs a scan. If the
    batch is too large to broadcast, the shuffle is unavoidable and the table is returned unchanged.
    """
    if fits_broadcast(table) or not fits_broadcast(batch.select(key)):
        return table
    return semi_join(table, batch, key)


def semi_join(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``batch``, broadcasting the keys if they fit."""
    keys = batch.select(key).distinct()
    keys = (
        broadcast(keys)
        if fits_broadcast(batch.select(key))
        else hide_partitioning(keys, key)
    )
    return table.join(keys, key, "left_semi").select(table.columns)


def anti_join(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``table``, which can be of any size."""
    return batch.join(
        prefilter_by_keys(table.select(key), batch, key), key, "left_anti"
    )


def hide_partitioning(rows: DataFrame, *keys: str) -> DataFrame:
    """Hide any existing partitioning by ``keys`` from the planner, leaving the data unchanged.

    AQE splits a skewed partition only if the join does not share its shuffles. Use this between a
    join and an aggregation on the same key to give each a separate shuffle.
    """
    return rows.withColumns({key: least(key, key) for key in keys})


def aggregate_isolated(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` without sharing a shuffle with upstream or downstream joins."""
    return hide_partitioning(
        hide_partitioning(rows, *keys).groupBy(*keys).agg(*aggregates), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def isin_null_safe(column: str, values: Sequence) -> Column:
    """Like ``isin``, but never returns null: a null matches if ``values`` contains ``None``."""
    non_null_values = [value for value in values if value is not None]
    return when(col(column).isNull(), None in values).otherwise(
        col(column).isin(non_null_values)
    )

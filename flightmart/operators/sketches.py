"""Estimates from mergeable sketches of bounded size. Only sketches are shuffled, never rows.

Each task builds one sketch per group. With few groups and many tasks, the merge would bottleneck
on a few reducers, so sketches from adjacent partitions are merged first.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

TASKS_PER_MERGE = 500
# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_BITS = 14
# A KLL sketch of this size has a normalized rank error under 0.1%, at 99% confidence.
QUANTILE_SIZE = 4000


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch does not support timestamps and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), DISTINCT_BITS)


def estimate_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``approx_distinct`` and the exact ``n_rows`` and ``n_nulls`` per ``column_name``."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_nulls"),
            distinct_sketch(col(name)).alias("sketch"),
        )
        for name in columns
    ]
    column_names_df = rows.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return (
        _group_by_adjacent_partitions(rows)
        .agg(array(*column_stats).alias("parts"))
        .select(inline("parts"))
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_nulls").alias("n_nulls"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_distinct"),
        )
        .fillna(0)
    )


def estimate_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate quantiles of the bigint ``column`` per group."""
    sketch = kll_sketch_agg_bigint(column, QUANTILE_SIZE)
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(probability)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        _group_by_adjacent_partitions(rows, *by)
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy(*by)
        .agg(F.sum("n").alias("n_rows"), kll_merge_agg_bigint("sketch").alias("sketch"))
        .select(*by, "n_rows", *quantiles)
    )


def find_frequent_values(
    rows: DataFrame, column: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return values that make up at least ``min_share`` of the ``n_total`` non-null rows.

    ``approx_rows`` is accurate to within ``tolerance`` of the total, so values below the threshold
    by less than that may also be returned.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must be positive and below the share")
    # The sketch's error is at most 3.5 / n_counters of the total, under half the tolerance.
    n_counters = lit(ceil(8 / tolerance))
    threshold = min_share - tolerance / 2
    sketch = call_function("approx_top_k_accumulate", col(column), n_counters)
    merged = call_function("approx_top_k_combine", col("sketch"), n_counters)
    top_k = call_function("approx_top_k_estimate", merged, n_counters)
    return (
        _group_by_adjacent_partitions(rows.filter(col(column).isNotNull()))
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        # Group by a constant so that empty input yields no group; the merge would otherwise fail.
        .groupBy(lit(True))
        .agg(top_k.alias("heaviest"), F.sum("n").alias("n_total"))
        .select(inline("heaviest").alias(column, "approx_rows"), "n_total")
        .filter(col("approx_rows") >= col("n_total") * threshold)
    )


def _group_by_adjacent_partitions(rows: DataFrame, *keys: str) -> GroupedData:
    partition_group = floor(spark_partition_id() / TASKS_PER_MERGE)
    return rows.withColumn("_tasks", partition_group).groupBy(*keys, "_tasks")

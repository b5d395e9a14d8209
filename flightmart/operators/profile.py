"""Exact column statistics."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, element_at, inline, lit, struct, when
from pyspark.sql.types import DataType, IntegralType

from flightmart.functions.times import format_microseconds


def profile(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact statistics per group and column in a single pass over ``rows``.

    Returns ``column_name``, ``position`` (1-based), ``n_rows``, ``n_nulls``, ``n_distinct``, and
    ``min_value`` and ``max_value`` as strings. Rows are pre-aggregated by value, so the work is
    distributed by value rather than by group. Without ``by``, empty input yields zero counts.
    """
    value_counts, value_cols = _count_values(rows, columns, by)
    is_null = reduce(and_, (F.col(col).isNull() for col in value_cols.values()))
    counts = {
        "n_rows": F.col("_n"),
        "n_nulls": when(is_null, F.col("_n")).otherwise(0),
        "n_distinct": (~is_null).cast("int"),
    }
    # String min/max requires a sort, so group by strings until all other values are aggregated.
    string_cols = [col for dtype, col in value_cols.items() if dtype == "string"]
    agg_fns = {"min": F.min, "max": F.max}
    partial_stats = value_counts.groupBy(*by, "position", *string_cols).agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        *(
            (F.col(col) if col in string_cols else agg_fn(col)).alias(stat + col)
            for stat, agg_fn in agg_fns.items()
            for col in value_cols.values()
        ),
    )
    column_name = element_at(lit(list(columns)), F.col("position")).alias("column_name")
    min_max_exprs = {
        f"{stat}_value": [
            _format_as_string(agg_fn(stat + col), dtype)
            for dtype, col in value_cols.items()
        ]
        for stat, agg_fn in agg_fns.items()
    }
    return partial_stats.groupBy(*by, column_name, "position").agg(
        *(F.sum(name).alias(name) for name in counts),
        *(coalesce(*exprs).alias(name) for name, exprs in min_max_exprs.items()),
    )


def _count_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return value counts (``_n``) per column ``position``, and the value column for each type.

    Values are unpivoted into one column per type to preserve their ordering and equality semantics.
    """
    dtypes = {name: _normalize_type(rows.schema[name].dataType) for name in columns}
    value_cols = {
        dtype: f"_value_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    structs = [
        struct(
            lit(position).alias("position"),
            *(
                (F.col(name) if dtype == dtypes[name] else lit(None))
                .cast(dtype)
                .alias(col)
                for dtype, col in value_cols.items()
            ),
        )
        for position, name in enumerate(columns, start=1)
    ]
    weighted = rows.select(*by, *columns, lit(1).alias("_n"))
    if not by:
        zero_weight_row = rows.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("_n")
        )
        weighted = weighted.unionByName(zero_weight_row, allowMissingColumns=True)
    values = weighted.select(*by, "_n", inline(array(*structs)))
    return (
        values.groupBy(*by, "position", *value_cols.values()).agg(
            F.sum("_n").alias("_n")
        ),
        value_cols,
    )


def _normalize_type(data_type: DataType) -> str:
    return "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()


def _format_as_string(value: Column, dtype: str) -> Column:
    return (
        format_microseconds(value) if dtype == "timestamp_ntz" else value.cast("string")
    )

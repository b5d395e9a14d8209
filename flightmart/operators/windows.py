"""Window functions for pre-aggregated rows, where every window partition is small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from flightmart.functions.numbers import rounded_quotient


def sliding_sum(
    value: Column, by: Sequence[str], order_col: str, start: int, end: int
) -> Column:
    """Sum ``value`` over the range frame from ``start`` to ``end`` on the integer ``order_col``.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums takes one pass
    regardless of frame width. An empty frame returns 0.
    """
    window = Window.partitionBy(*by).orderBy(order_col)
    through_end = F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end))
    before_start = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, start - 1)
    )
    return zeroifnull(through_end) - zeroifnull(before_start)


def with_share(
    rows: DataFrame, by: Sequence[str], value_col: str, total_col: str, places: int = 6
) -> DataFrame:
    """Add the group sum of ``value_col`` as ``total_col``, and each row's rounded ``share``."""
    return rows.withColumn(
        total_col, F.sum(value_col).over(Window.partitionBy(*by))
    ).withColumn("share", rounded_quotient(col(value_col), col(total_col), places))

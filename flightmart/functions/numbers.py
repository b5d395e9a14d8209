"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, length, lit, nullif, when


def rounded_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the exact quotient rounded half away from zero as a double; null if ``divisor`` is 0.

    Dividing first, as doubles or decimals, would round twice and can change the last digit.
    """
    scale = 10**places
    numer, denom = (F.abs(col.cast("decimal(20, 0)")) for col in (dividend, divisor))
    scaled = call_function(
        "div", numer * (2 * scale) + denom, nullif(denom * 2, lit(0))
    )
    return when((dividend < 0) == (divisor < 0), scaled).otherwise(-scaled) / scale


def digit_count(number: Column) -> Column:
    """Return the number of decimal digits, excluding the sign."""
    return length(number.cast("string")) - (number < 0).cast("int")


def sum_or_zero(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))

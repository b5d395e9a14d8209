"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the
session time zone, which shifts times that fall in a DST transition. These helpers avoid that.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    extract,
    hour,
    lit,
    make_dt_interval,
    minute,
    right,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

# Days of the week are numbered from 1 (Sunday) to 7 (Saturday).
WEEKEND_DAYS = (1, 7)


def timestamp(value: str | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def within(ts: Column, start: str | datetime, end: str | datetime) -> Column:
    """Check whether ``ts`` is between the timestamps ``start`` and ``end``, inclusive."""
    return ts.between(timestamp(start), timestamp(end))


def in_month(ts: Column, year: int, month: int) -> Column:
    """Check whether ``ts`` is in the month, using a range to allow Parquet predicate pushdown."""
    next_month = datetime(year + month // 12, month % 12 + 1, 1)
    return (ts >= timestamp(datetime(year, month, 1))) & (ts < timestamp(next_month))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", end - start, lit(unit))


def is_whole_minute(ts: Column) -> Column:
    return _seconds(ts) == 0


def truncate_to_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def truncate_to_minute(ts: Column) -> Column:
    return ts - make_dt_interval(secs=_seconds(ts))


def truncate_to_second(ts: Column) -> Column:
    return ts - make_dt_interval(secs=_seconds(ts) % 1)


def calendar_parts(
    ts: Column, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> dict[str, Column]:
    """Return the eight calendar attributes of ``ts``, keyed by column name."""
    return {
        "day_of_year": dayofyear(ts),
        "day_of_month": dayofmonth(ts),
        "day_of_week": dayofweek(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "is_weekend": dayofweek(ts).isin(*weekend_days).cast("int"),
        "hour": hour(ts),
        "minute": minute(ts),
    }


def format_day(ts: Column) -> Column:
    """Format the date as a string, e.g. ``28-02-2015``."""
    return date_format(ts.cast("date"), "dd-MM-yyyy")


def format_microseconds(ts: Column) -> Column:
    """Format the timestamp with microseconds, e.g. ``2015-01-31 08:05:00.000000``."""
    fraction = right(_seconds(ts).cast("string"), lit(7))
    return concat(truncate_to_second(ts).cast("string"), fraction)


def _seconds(ts: Column) -> Column:
    """Extract the seconds field as a decimal with six decimal places."""
    return extract(lit("SECOND"), ts)

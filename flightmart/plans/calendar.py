"""Generate the minute-grain calendar dimension and find its missing minutes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, dayofmonth, lit, month, window

from flightmart.functions.times import (
    MINUTE,
    WEEKEND_DAYS,
    calendar_parts,
    truncate_to_minute,
    truncate_to_second,
    is_whole_minute,
    timestamp,
)
from flightmart.model.source import CALENDAR_EXTRAS
from flightmart.model.star import DIM_TIME, TIME_ROLES
from flightmart.sources.source import Source

# The year for which a full load generates the calendar.
CALENDAR_YEAR = 2015

# The stored columns that identify a calendar row's minute.
MINUTE_COLUMNS = ["year", "month", "day_of_month", "hour", "minute"]


def generate_minute_calendar(
    spark: SparkSession,
    year: int = CALENDAR_YEAR,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Generate one calendar row for every minute of ``year``."""
    start = datetime(year, 1, 1)
    minutes = spark.range((datetime(year + 1, 1, 1) - start) // MINUTE)
    timestamps = minutes.select(
        (timestamp(start) + col("id") * lit(MINUTE)).alias("time_id")
    )
    return timestamps.withColumns(calendar_parts(col("time_id"), weekend_days))


def get_full_calendar(source: Source) -> DataFrame:
    """Return the published calendar, or else the generated year plus ``CALENDAR_EXTRAS``."""
    if source.published.has(DIM_TIME):
        return source.read(DIM_TIME)
    return generate_minute_calendar(source.spark).unionByName(
        source.read(CALENDAR_EXTRAS)
    )


def in_calendar_year(ts: Column) -> Column:
    start = datetime(CALENDAR_YEAR, 1, 1)
    end = datetime(CALENDAR_YEAR + 1, 1, 1)
    return (ts >= timestamp(start)) & (ts < timestamp(end))


def is_generated_minute(ts: Column) -> Column:
    """Return whether a full load generates a calendar row for exactly this timestamp."""
    return in_calendar_year(ts) & is_whole_minute(ts)


def truncate_times_to_minute(facts: DataFrame) -> DataFrame:
    """Truncate the booking, departure and arrival timestamps, where present, to the minute."""
    time_cols = [name for name in TIME_ROLES if name in facts.columns]
    return facts.withColumns(
        {name: truncate_to_minute(col(name)) for name in time_cols}
    )


def unpivot_timestamps(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the timestamp ``columns`` into a single ``ts`` column."""
    return rows.unpivot([], list(columns), "role", "ts").select("ts")


def prune_calendar_to_days(calendar: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Filter the calendar to a superset of the days in ``timestamps.ts``, to prune the scan."""
    date_parts = {
        "year": F.year("ts"),
        "month": month("ts"),
        "day_of_month": dayofmonth("ts"),
    }
    distinct_values = timestamps.agg(*map(collect_set, date_parts.values())).first()
    for name, values in zip(date_parts, distinct_values, strict=True):
        calendar = calendar.filter(col(name).isin(values))
    return calendar


def build_missing_minutes(
    calendar: DataFrame,
    timestamps: DataFrame,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Build a calendar row for each minute in ``timestamps.ts`` missing from ``calendar``.

    Each row is keyed by the earliest timestamp in its minute, truncated to the second.
    """
    earliest = timestamps.groupBy(window("ts", "1 minute")).agg(F.min("ts").alias("ts"))
    return (
        earliest.select(truncate_to_second(col("ts")).alias("time_id"))
        .withColumns(calendar_parts(col("time_id"), weekend_days))
        .join(calendar.select(MINUTE_COLUMNS), MINUTE_COLUMNS, "left_anti")
        .select(DIM_TIME.columns)
    )

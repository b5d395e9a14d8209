"""Calendar validation. Reports rely on the calendar's primary key, but it is not enforced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, count_if, lit

from flightmart.model.star import DIM_TIME
from flightmart.model.table import Field, Table
from flightmart.operators.dependencies import (
    find_dependency_violations,
    find_hierarchy_violations,
    has_multiple_values,
)
from flightmart.operators.joins import aggregate_isolated
from flightmart.operators.rules import set_flag_names
from flightmart.plans.calendar import get_full_calendar
from flightmart.sources.source import Source
from flightmart.sources.store import Store

# Ordered from child to root. Months are 1 to 12, so a multi-year calendar violates month -> year.
LEVELS = ("time_id", "month", "year")
DAY_ATTRIBUTES = ("day_of_week", "day_of_month", "day_of_year")

CALENDAR_EXCEPTIONS = Table(
    "calendar_exceptions",
    (Field("run_id", "string"), Field("reasons", "array<string>"), *DIM_TIME.fields),
)


def calendar_hierarchy_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Find timestamps that are null or map to multiple months, and months in multiple years."""
    return find_hierarchy_violations(get_full_calendar(Source(spark, source)), LEVELS)


def calendar_attribute_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find timestamps with conflicting day-of-week, day-of-month or day-of-year values."""
    return find_dependency_violations(
        get_full_calendar(Source(spark, source)), "time_id", DAY_ATTRIBUTES
    )


def validate_calendar(
    spark: SparkSession, source: str, target: str | None = None, run_id: str = "st_id2"
) -> DataFrame:
    """Store calendar rows that violate the hierarchy or a functional dependency under ``run_id``.

    Replaces existing exceptions with the same ``run_id`` and preserves those from other runs.
    Returns one summary row with the calendar row count and this run's exception counts by reason.
    """
    calendar = get_full_calendar(Source(spark, source))
    store = Store(spark, target)
    exceptions = find_exceptions(calendar).withColumn("run_id", lit(run_id))
    existing = store.read(CALENDAR_EXCEPTIONS)
    is_current_run = col("run_id") == run_id
    if existing.filter(is_current_run).isEmpty():
        store.publish(append={CALENDAR_EXCEPTIONS: exceptions})
    else:
        store.publish(
            replace={
                CALENDAR_EXCEPTIONS: existing.filter(~is_current_run).unionByName(
                    exceptions
                )
            }
        )
    return (
        store.read(CALENDAR_EXCEPTIONS)
        .filter(is_current_run)
        .agg(
            *(
                count_if(array_contains("reasons", reason)).alias(f"n_{reason}")
                for reason in ("null_key", "hierarchy", "attribute")
            ),
            count("*").alias("n_flagged"),
        )
        .select(
            lit(run_id).alias("run_id"),
            calendar.agg(count("*")).scalar().alias("n_rows"),
            "*",
        )
    )


def find_exceptions(calendar: DataFrame) -> DataFrame:
    """Return the invalid rows of ``calendar``, including duplicates, with all their ``reasons``."""
    timestamp_conflicts = aggregate_isolated(
        calendar,
        ["time_id"],
        has_multiple_values("month").alias("several_months"),
        has_multiple_values(*DAY_ATTRIBUTES).alias("several_days"),
    ).filter(col("several_months") | col("several_days"))
    month_flags = aggregate_isolated(
        calendar, ["month"], has_multiple_values("year").alias("several_years")
    )
    reasons = {
        "null_key": col("time_id").isNull(),
        "hierarchy": col("several_months") | col("several_years"),
        "attribute": col("several_days"),
    }
    return (
        calendar.join(timestamp_conflicts, "time_id", "left")
        .join(month_flags, "month", "left")
        .fillna(False, ["several_months", "several_days", "several_years"])
        .select(*calendar.columns, set_flag_names(reasons).alias("reasons"))
        .filter(col("reasons").isNotNull())
    )

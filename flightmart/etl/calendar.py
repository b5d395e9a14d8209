"""Populate and extend the calendar dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions.times import WEEKEND_DAYS
from flightmart.model.source import BOOKINGS, CALENDAR_EXTRAS, FLIGHTS
from flightmart.model.star import CALENDAR_PARTS, DIM_TIME
from flightmart.operators.joins import union_all
from flightmart.plans.calendar import (
    CALENDAR_YEAR,
    build_missing_minutes,
    unpivot_timestamps,
    get_full_calendar,
    generate_minute_calendar,
)
from flightmart.sources.source import Source
from flightmart.sources.store import Store

# The calendar part for legacy rows from earlier writers. All other parts are identified by year.
INHERITED = "inherited"


def build_calendar(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = CALENDAR_YEAR,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Append every minute of ``year`` and the legacy rows, and return the full calendar.

    The load is append-only and idempotent: each year and the legacy rows are loaded only once.

    The calendar's key is not enforced, so legacy rows are kept as is even if they duplicate or
    conflict with a generated minute. The ``quality`` jobs detect such rows.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    minutes = generate_minute_calendar(spark, year, weekend_days)
    parts = {year: minutes, INHERITED: inputs.read(CALENDAR_EXTRAS)}
    loaded_parts = store.properties.get(CALENDAR_PARTS, [])
    if new_parts := [part for part in parts if part not in loaded_parts]:
        df = union_all(parts[part] for part in new_parts)
        store.publish(
            append={DIM_TIME: df}, properties={CALENDAR_PARTS: loaded_parts + new_parts}
        )
    return store.read(DIM_TIME)


def extend_calendar(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Append any booking, departure or arrival minutes missing from the calendar.

    Returns the appended rows. Rerunning the job appends nothing.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    ensure_calendar(inputs, store)
    timestamps = unpivot_timestamps(inputs.read(BOOKINGS), ["booking_ts"]).unionByName(
        unpivot_timestamps(inputs.read(FLIGHTS), ["departure_ts", "arrival_ts"])
    )
    missing_minutes = build_missing_minutes(
        store.read(DIM_TIME), timestamps, weekend_days
    )
    return store.publish(append={DIM_TIME: missing_minutes})[DIM_TIME]


def ensure_calendar(inputs: Source, store: Store) -> None:
    """Initialize the store's calendar from the source if it does not exist."""
    if not store.has(DIM_TIME):
        parts = [CALENDAR_YEAR, INHERITED]
        if inputs.published.has(DIM_TIME):
            parts = inputs.published.properties.get(CALENDAR_PARTS, [])
        store.publish(
            {DIM_TIME: get_full_calendar(inputs)}, properties={CALENDAR_PARTS: parts}
        )

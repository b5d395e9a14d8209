"""Build fact rows from bookings and identify rejected or unmatched bookings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from flightmart.model.source import BOOKING_FEED, BOOKINGS
from flightmart.model.star import FACT_BOOKING, LOOKUP_DIMENSIONS, SCHEDULE_COLUMNS
from flightmart.model.table import Table
from flightmart.operators.bloom import bloom_prefilter
from flightmart.operators.joins import fits_broadcast, prefilter_by_keys
from flightmart.operators.ranking import first_per_key
from flightmart.operators.rules import (
    Flags,
    any_flag_set,
    merge_flags,
    failed_checks,
    find_orphans,
    oversized_values,
    set_flag_names,
)
from flightmart.plans.flights import with_flight
from flightmart.sources.placement import join_by_range
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source

LOOKUP_KEYS = [
    key for key in FACT_BOOKING.foreign_keys if key.parent in LOOKUP_DIMENSIONS
]


def filter_valid_bookings(bookings: DataFrame) -> DataFrame:
    """Keep bookings that pass the fact table's checks. The filter is pushed down to Parquet."""
    return bookings.filter(~any_flag_set(failed_checks(FACT_BOOKING)))


def build_facts(
    bookings: DataFrame, flights: DataFrame, to_store: bool = False
) -> DataFrame:
    """Build the fact rows for a bulk load, retaining all booking and flight columns.

    Bookings without a flight are dropped. Foreign keys apply only to new rows and are not checked.
    With ``to_store``, the join runs in the write tasks and may return only the fact columns.
    """
    if to_store:
        return join_by_range(FACT_BOOKING, filter_valid_bookings(bookings), flights)
    return with_flight(filter_valid_bookings(bookings), flights)


def build_unmatched(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Return bookings with no matching flight, shuffling only distinct flight ids to find them."""
    key = "flight_id"
    keyed = bookings.filter(col(key).isNotNull())
    if fits_broadcast(flights.select(key)):
        orphans = keyed.join(flights, key, "left_anti")
    else:
        orphan_keys = materialize(
            keyed.select(key).distinct().join(flights, key, "left_anti")
        )
        orphans = with_flight(keyed, orphan_keys, "left_semi")
    unmatched = bookings.filter(col(key).isNull()).unionByName(orphans)
    null_schedule = dict.fromkeys(SCHEDULE_COLUMNS, lit(None))
    return unmatched.withColumns({**null_schedule, "failed_rules": array(lit(key))})


def build_rejects(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Return bookings that have a flight but violate a check constraint, with ``failed_rules``."""
    flags = failed_checks(FACT_BOOKING)
    invalid = bookings.filter(any_flag_set(flags))
    if not fits_broadcast(flights):
        invalid = materialize(invalid)
        flights = bloom_prefilter(flights, invalid, "flight_id")
    return with_flight(invalid, flights).withColumn(
        "failed_rules", set_flag_names(flags)
    )


def validate_new_bookings(
    bookings: DataFrame,
    flights: DataFrame,
    dimension: Callable[[Table], DataFrame],
    extra_rules: Flags | None = None,
    batch: DataFrame | None = None,
) -> DataFrame:
    """Add the flight schedule and ``failed_rules`` (null for valid rows) to each booking.

    New rows must satisfy the check constraints and all foreign keys except those to the calendar.
    If ``bookings`` is not materialized, pass the materialized ``batch`` it was selected from.
    """
    batch = bookings if batch is None else batch
    schedule = bloom_prefilter(
        flights.select("flight_id", *SCHEDULE_COLUMNS), batch, "flight_id"
    )
    enriched = with_flight(
        bookings, schedule.withColumn("_scheduled", lit(True)), "left", batch
    )
    enriched, orphan_flags = find_orphans(enriched, LOOKUP_KEYS, dimension)
    has_flight = col("_scheduled").isNotNull()
    flags = merge_flags(
        {"flight_id": ~has_flight},
        failed_checks(FACT_BOOKING),
        orphan_flags,
        extra_rules or {},
    )
    return enriched.select(
        *bookings.columns,
        *SCHEDULE_COLUMNS,
        has_flight.alias("has_flight"),
        set_flag_names(flags).alias("failed_rules"),
    )


def split_accepted_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into accepted and rejected DataFrames based on ``failed_rules``."""
    is_accepted = col("failed_rules").isNull()
    return validated.filter(is_accepted), validated.filter(~is_accepted)


def feed_amount_rule() -> Flags:
    """Flag amounts exceeding their precision. Unlike the booking table, the feed is unvalidated."""
    return {"amount": oversized_values(FACT_BOOKING)["amount"]}


def get_new_bookings(
    source: Source, filter_pending: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the first feed message kept by ``filter_pending`` for each booking not yet stored."""
    key = "booking_id"
    messages = source.read(BOOKING_FEED).filter(col(key).isNotNull())
    existing_keys = prefilter_by_keys(source.read(BOOKINGS).select(key), messages, key)
    earliest = first_per_key(filter_pending(messages), key, ["message_id"])
    return materialize(
        earliest.join(existing_keys, key, "left_anti").select(BOOKINGS.columns)
    )

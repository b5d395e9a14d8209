"""Nightly incremental refresh of the whole star schema from the flight and booking feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flightmart.etl.full_load import ensure_star
from flightmart.etl.incremental import (
    get_latest_flights,
    drop_stale_messages,
    quarantine_invalid_messages,
)
from flightmart.etl.star_writer import StarWriter
from flightmart.layouts.copies import COMPOSITE_COPY, PartitionedCopy, open_copy
from flightmart.model.source import FLIGHTS
from flightmart.model.star import (
    DIM_FLIGHT,
    FACT_BOOKING,
    FLIGHT_SCHEDULE,
    REJECTED_BOOKINGS,
    TIME_ROLES,
)
from flightmart.operators.joins import union_all
from flightmart.operators.rules import merge_flags, failed_checks, missing_values
from flightmart.plans.calendar import unpivot_timestamps
from flightmart.plans.facts import feed_amount_rule, get_new_bookings
from flightmart.plans.star import open_star
from flightmart.sources.edits import find_changed_rows, plan_upsert
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store


def refresh_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the feeds' flight changes and new bookings to the star schema and its composite copy.

    Each flight's latest valid message is upserted as a full row and propagated to its existing
    facts. New bookings, and quarantined ones whose flight now exists, are then validated against
    the updated flights. Bookings that the full load dropped as unmatched are not retried. The
    dimension, fact table, calendar, copy and quarantine tables are updated atomically, and only
    affected parts are rewritten. Returns every flight that has facts, with its fact count and total
    amount, as read from the copy.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    ensure_star(inputs, store)
    writer = StarWriter(store)
    writer.adopt_flights(inputs)
    copy = open_copy(store, COMPOSITE_COPY, open_star(spark, store.root))
    if store.apply(_build_refresh_changes(inputs, writer, copy)):
        copy.mark_as_current(open_star(spark, store.root))

    flight_columns = [
        "flight_id",
        "carrier_id",
        "departure_ts",
        "arrival_ts",
        "origin_id",
        "dest_id",
    ]
    aggregates = count("*").alias("n_facts"), F.sum("amount").alias("amount_total")
    totals = (
        copy.read()
        .groupBy(flight_columns)
        .agg(*aggregates)
        .join(store.read(DIM_FLIGHT), "flight_id")
    )
    return totals.select(
        *flight_columns, "seats", "cancelled", "n_facts", "amount_total"
    )


def _build_refresh_changes(
    inputs: Source, writer: StarWriter, copy: PartitionedCopy
) -> Changes:
    store = writer.store
    violations = merge_flags(missing_values(FLIGHTS), failed_checks(FLIGHTS))
    latest = get_latest_flights(inputs, violations)
    changes = quarantine_invalid_messages(inputs, store, violations)
    changed_rows = {}
    for table in (DIM_FLIGHT, FLIGHT_SCHEDULE):
        current, log_changes = drop_stale_messages(latest, store, table)
        changed_rows[table] = find_changed_rows(
            store.near(table, current), current, "flight_id"
        )
        changes += log_changes
    changes += plan_upsert(store, DIM_FLIGHT, changed_rows[DIM_FLIGHT])

    schedule_updates = changed_rows[FLIGHT_SCHEDULE].drop("is_new")
    schedule = (
        store.read(FLIGHT_SCHEDULE)
        .join(schedule_updates, "flight_id", "left_anti")
        .union(schedule_updates)
    )
    bookings = get_new_bookings(inputs, writer.unhandled)
    if schedule_updates.isEmpty() and bookings.isEmpty():
        return changes
    retry_changes, _ = writer.retry(schedule, REJECTED_BOOKINGS)
    booking_changes = retry_changes + writer.admission(
        writer.judge(bookings, feed_amount_rule(), schedule)
    )
    new_facts = booking_changes.append[FACT_BOOKING]
    fact_updates = writer.as_on_facts(schedule_updates)
    timestamps = union_all(
        [
            unpivot_timestamps(new_facts, TIME_ROLES),
            unpivot_timestamps(fact_updates, TIME_ROLES[1:]),
        ]
    )
    changes += (
        booking_changes
        + writer.rescheduling(schedule_updates)
        + writer.minutes(timestamps)
    )
    return changes + copy.following(fact_updates, new_facts)

"""Incremental loads of feed batches into an existing star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from flightmart.etl.full_load import FullLoad
from flightmart.etl.star_writer import StarWriter
from flightmart.functions.numbers import sum_or_zero
from flightmart.model.source import FLIGHT_FEED, FLIGHTS
from flightmart.model.star import (
    APPLIED_MESSAGES,
    DIM_FLIGHT,
    FACT_BOOKING,
    FAILED_RULES,
    FLIGHT_SCHEDULE,
    REJECTED_BOOKINGS,
    UNMATCHED_BOOKINGS,
)
from flightmart.model.table import Table
from flightmart.operators.joins import prefilter_by_keys, union_all
from flightmart.operators.rules import (
    Flags,
    any_flag_set,
    merge_flags,
    failed_checks,
    missing_values,
    set_flag_names,
)
from flightmart.plans.facts import feed_amount_rule, get_new_bookings
from flightmart.plans.flights import last_messages, message_order_key, with_flight
from flightmart.plans.intake import get_unseen_messages
from flightmart.plans.star import DerivedStar
from flightmart.sources.edits import find_changed_rows, plan_upsert
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store

INVALID_FLIGHT_CHANGES = Table(
    "unusable_flight_changes", (*FLIGHT_FEED.fields, FAILED_RULES)
)


def append_bookings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the feed's new bookings to the fact table, enforcing foreign keys on new rows only.

    Bookings with no matching flight are dropped, and those that violate a rule are quarantined.
    Existing rows are neither revalidated nor rewritten, and no booking is processed twice. Returns
    the existing, appended and rejected row counts and the resulting total amount per carrier.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    writer = _open_fact_writer(inputs, store)
    existing = store.read(FACT_BOOKING)
    batch = get_new_bookings(inputs, writer.unhandled)
    validated = writer.judge(batch, feed_amount_rule()).filter("has_flight")
    if not validated.isEmpty():
        store.apply(writer.admission(validated))

    is_new = col("has_flight").isNotNull()
    is_rejected = col("failed_rules").isNotNull()
    return (
        union_all([existing, validated])
        .groupBy("carrier_id")
        .agg(
            count_if(~is_new).alias("n_stored"),
            count_if(is_new & ~is_rejected).alias("n_appended"),
            count_if(is_rejected).alias("n_rejected"),
            sum_or_zero(when(~is_rejected, col("amount"))).alias("amount_after"),
        )
    )


def merge_flight_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's flights into the flight dimension, so that it reflects cancellations.

    A flight's latest valid message, from this batch or an earlier one, overwrites all its
    attributes; invalid messages are quarantined. New flights are also added to the schedule so they
    can be booked. Only parts containing a changed flight are rewritten. Returns the dimension with
    each flight's ``action``: inserted, updated or unchanged.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    writer = StarWriter(store)
    store.initialize({DIM_FLIGHT: inputs.read(FLIGHTS)})
    writer.adopt_flights(inputs)
    violations = merge_flags(missing_values(DIM_FLIGHT), failed_checks(DIM_FLIGHT))
    latest, log_changes = drop_stale_messages(
        get_latest_flights(inputs, violations), store, DIM_FLIGHT
    )
    changed = find_changed_rows(store.near(DIM_FLIGHT, latest), latest, "flight_id")
    if changes := plan_upsert(store, DIM_FLIGHT, changed):
        changes += writer.new_flights(latest, to_dimension=False)
        with_times = changes.append[FLIGHT_SCHEDULE].dropna(
            subset=["departure_ts", "arrival_ts"]
        )
        changes += Changes(append={APPLIED_MESSAGES[FLIGHT_SCHEDULE]: with_times})
    store.apply(
        changes + log_changes + quarantine_invalid_messages(inputs, store, violations)
    )

    action = when(col("is_new"), "inserted").otherwise("updated").alias("action")
    merged = store.read(DIM_FLIGHT).join(
        changed.select("flight_id", action), "flight_id", "left"
    )
    return merged.fillna("unchanged", ["action"])


def restate_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update fact rows whose flight has since changed its times, route or carrier.

    Uses each flight's latest message with both departure and arrival times, from this batch or an
    earlier one. The schedule and the fact table parts containing a changed flight are replaced
    atomically. Returns the affected bookings, from full or incremental loads, with the new values.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    writer = _open_fact_writer(inputs, store)
    missing_times = {
        name: col(name).isNull() for name in ("departure_ts", "arrival_ts")
    }
    latest = get_latest_flights(inputs, missing_times)
    schedule = prefilter_by_keys(
        store.near(FLIGHT_SCHEDULE, latest), latest, "flight_id"
    )
    scheduled = latest.join(schedule, "flight_id", "left_semi")
    latest, log_changes = drop_stale_messages(scheduled, store, FLIGHT_SCHEDULE)
    schedule_updates = find_changed_rows(schedule, latest, "flight_id")
    store.apply(writer.rescheduling(schedule_updates) + log_changes)

    quarantined = store.read(REJECTED_BOOKINGS).union(store.read(UNMATCHED_BOOKINGS))
    restated_columns = (
        "carrier_id",
        "departure_ts",
        "arrival_ts",
        "origin_id",
        "dest_id",
    )
    return (
        with_flight(writer.handled_bookings(), schedule_updates)
        .join(quarantined, "booking_id", "left_anti")
        .select("booking_id", "flight_id", *restated_columns)
    )


def get_latest_flights(inputs: Source, violations: Flags) -> DataFrame:
    """Return each flight's latest message that has none of the given ``violations``."""
    valid = inputs.read(FLIGHT_FEED).filter(
        col("flight_id").isNotNull() & ~any_flag_set(violations)
    )
    return materialize(last_messages(valid))


def drop_stale_messages(
    latest: DataFrame, store: Store, table: Table
) -> tuple[DataFrame, Changes]:
    """Drop messages older than the last one applied to ``table`` for the same flight.

    Returns the remaining messages and the changes that log them as applied.
    """
    log_table = APPLIED_MESSAGES[table]
    last_applied = col("applied")
    applied_messages = prefilter_by_keys(
        store.near(log_table, latest), latest, "flight_id"
    )
    high_watermarks = applied_messages.groupBy("flight_id").agg(
        F.max(message_order_key()).alias("applied")
    )
    joined = latest.join(high_watermarks, "flight_id", "left")
    current = materialize(
        joined.filter(last_applied.isNull() | (last_applied <= message_order_key()))
    )
    unapplied = current.filter(~last_applied.eqNullSafe(message_order_key()))
    return current.drop("applied"), (
        Changes() if unapplied.isEmpty() else Changes(append={log_table: unapplied})
    )


def quarantine_invalid_messages(
    inputs: Source, store: Store, violations: Flags
) -> Changes:
    """Return the changes that quarantine flight messages with ``violations``, each only once."""
    invalid = inputs.read(FLIGHT_FEED).filter(any_flag_set(violations))
    unseen = get_unseen_messages(invalid, store.read(INVALID_FLIGHT_CHANGES))
    unseen = materialize(unseen.withColumn("failed_rules", set_flag_names(violations)))
    return (
        Changes()
        if unseen.isEmpty()
        else Changes(append={INVALID_FLIGHT_CHANGES: unseen})
    )


def _open_fact_writer(inputs: Source, store: Store) -> StarWriter:
    """Return a writer for the fact table, loading the table first if it does not exist."""
    if not store.has(FACT_BOOKING):
        FullLoad(inputs, store, keeps_members=True).publish()
    writer = StarWriter(store, DerivedStar(inputs).dimension)
    writer.adopt_flights(inputs)
    return writer

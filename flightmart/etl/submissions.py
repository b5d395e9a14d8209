"""Preparation and ingestion of submitted flight and booking batches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightmart.functions.text import normalize_code
from flightmart.model.source import BOOKING_FEED, BOOKINGS, FLIGHT_FEED, FLIGHTS
from flightmart.model.star import FAILED_RULES
from flightmart.model.table import Table, make_fields
from flightmart.operators.keys import assign_keys
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.operators.rules import (
    any_flag_set,
    count_set_flags,
    find_orphans,
    set_flag_names,
)
from flightmart.plans.intake import screen, get_unseen_messages
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store

VALIDATION_FLAGS = ("missing", "invalid", "orphan", "duplicate")

FLIGHT_VERDICTS = Table(
    "flight_verdicts",
    FLIGHT_FEED.pick("message_id", "flight_id")
    + make_fields("boolean", *VALIDATION_FLAGS, "accepted"),
)
REJECTED_FLIGHTS = Table("rejected_flights", (*FLIGHT_FEED.fields, FAILED_RULES))
ASSIGNED_IDS = Table(
    "assigned_booking_ids",
    make_fields("bigint", "message_id", "submitted_id", "new_booking_id"),
)

# The store property that holds the last allocated booking id.
BOOKING_SEQUENCE = "bookings.last_id"


def take_in_flights(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert submitted flights that satisfy the source constraints, and quarantine the rest.

    The first valid message for a new flight is accepted, and later ones are flagged as duplicates.
    Each message is validated once, even if reloaded. Returns every message's validation result.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    store.initialize({FLIGHTS: inputs.read(FLIGHTS)})
    store.apply(ingest_flights(inputs, store))
    return store.read(FLIGHT_VERDICTS)


def ingest_flights(inputs: Source, store: Store) -> Changes:
    """Validate unseen flight messages and plan appends of accepted rows, rejects and results."""
    batch = materialize(
        get_unseen_messages(inputs.read(FLIGHT_FEED), store.read(FLIGHT_VERDICTS))
    )
    if batch.isEmpty():
        return Changes()
    flagged = materialize(
        screen(batch, FLIGHTS, partial(inputs.read, updated_in=store))
    )
    is_valid = ~(col("missing") | col("invalid") | col("orphan"))
    violations = {name: col(name) for name in VALIDATION_FLAGS}
    validated = materialize(
        flag_later_duplicates(
            flagged, "flight_id", "message_id", is_valid, "late", measured=True
        )
        .withColumn("duplicate", col("known") | col("late"))
        .withColumns(
            {
                "accepted": ~any_flag_set(violations),
                "failed_rules": set_flag_names(violations),
            }
        )
    )
    accepted = validated.filter(col("accepted"))
    rejected = validated.filter(~col("accepted"))
    return Changes(
        append={
            FLIGHTS: accepted,
            REJECTED_FLIGHTS: rejected,
            FLIGHT_VERDICTS: validated,
        }
    )


def normalize_flight_codes(spark: SparkSession, source: str) -> DataFrame:
    """Normalize the case and padding of the carrier and airport codes in submitted flights.

    Returns each message's codes, how many of them changed and how many are still unknown.
    """
    inputs = Source(spark, source)
    code_columns = [key.column for key in FLIGHTS.foreign_keys]
    normalized = {column: normalize_code(col(column)) for column in code_columns}
    changed_flags = {
        column: ~col(column).eqNullSafe(value) for column, value in normalized.items()
    }
    messages = inputs.messages(FLIGHT_FEED, *code_columns).withColumns(
        {**normalized, "n_changed": count_set_flags(changed_flags)}
    )
    messages, orphan_flags = find_orphans(messages, FLIGHTS.foreign_keys, inputs.read)
    n_unknown = count_set_flags(orphan_flags).alias("n_unknown")
    return messages.select("message_id", *code_columns, "n_changed", n_unknown)


def assign_booking_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign each submitted booking a new id, continuing the existing sequence without gaps.

    Messages are ordered by booking time (nulls last), then by message id. Assigned ids are stable
    across runs and never reused by later batches. Returns the ids of all messages.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    submitted_id = col("booking_id").alias("submitted_id")
    is_undated = col("booking_ts").isNull().alias("undated")
    messages = inputs.read(BOOKING_FEED).select(
        "message_id", submitted_id, "booking_ts", is_undated
    )
    with_ids, sequence_changes = allocate_booking_ids(
        materialize(get_unseen_messages(messages, store.read(ASSIGNED_IDS))),
        "new_booking_id",
        ["undated", "booking_ts", "message_id"],
        inputs.read(BOOKINGS, updated_in=store),
        store,
    )
    if sequence_changes:
        store.apply(sequence_changes + Changes(append={ASSIGNED_IDS: with_ids}))
    return store.read(ASSIGNED_IDS)


def allocate_booking_ids(
    rows: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    existing: DataFrame,
    store: Store,
) -> tuple[DataFrame, Changes]:
    """Assign sequential ids to materialized ``rows``.

    Ids start after the highest ``existing.booking_id`` or previously allocated id. Returns the rows
    with their ids and the changes that advance the sequence, which are empty if there are no rows.
    """
    (max_existing_id,) = existing.agg(F.max("booking_id")).first()
    last_id = max(
        {max_existing_id, store.properties.get(BOOKING_SEQUENCE)} - {None}, default=0
    )
    n_rows = rows.count()
    properties = {BOOKING_SEQUENCE: last_id + n_rows} if n_rows else {}
    return assign_keys(rows, id_column, order_by, lit(last_id)), Changes(
        properties=properties
    )

"""Ingest submitted flights and bookings into the source tables and the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from flightmart.etl.full_load import ensure_star
from flightmart.etl.star_writer import StarWriter
from flightmart.etl.submissions import allocate_booking_ids, ingest_flights
from flightmart.model.source import BOOKING_FEED, BOOKINGS, FLIGHTS, SOURCE_TABLES
from flightmart.model.star import FACT_BOOKING, FAILED_RULES
from flightmart.model.table import Table
from flightmart.operators.bloom import bloom_prefilter
from flightmart.operators.joins import flag_matches
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.operators.rules import (
    merge_flags,
    failed_checks,
    find_orphans,
    missing_values,
    oversized_values,
)
from flightmart.plans.facts import split_accepted_rejected
from flightmart.plans.intake import get_unseen_messages
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store

ADMITTED_BOOKINGS = Table(
    "admitted_bookings",
    BOOKING_FEED.pick("message_id", "booking_id") + FACT_BOOKING.fields,
)
DECLINED_BOOKINGS = Table("declined_bookings", (*BOOKING_FEED.fields, FAILED_RULES))


def admit_submissions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load valid flight and booking submissions into the source tables and the star schema.

    Both are stored in the target and initialized from the source on the first run. Accepted rows
    are committed to both atomically. Rejected messages are quarantined with their failed rules. If
    several valid messages share a new id, the first is accepted. Bookings without an id get the
    next value of the stored sequence. Returns the message id, booking id and fact columns of every
    accepted booking.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    writer = open_star_writer(inputs, store)
    if flight_changes := ingest_flights(inputs, store):
        store.apply(flight_changes + writer.new_flights(flight_changes.append[FLIGHTS]))

    processed = store.read(ADMITTED_BOOKINGS).unionByName(
        store.read(DECLINED_BOOKINGS), True
    )
    messages = materialize(get_unseen_messages(inputs.read(BOOKING_FEED), processed))
    if not messages.isEmpty():
        store.apply(_build_booking_changes(messages, writer))
    return store.read(ADMITTED_BOOKINGS)


def open_star_writer(inputs: Source, store: Store) -> StarWriter:
    """Return a writer for ``store``, first loading any missing source or star schema tables."""
    store.initialize(
        {table: inputs.read(table, updated_in=store) for table in SOURCE_TABLES}
    )
    writer = StarWriter(store)
    stored_source = Source(store.spark, store.root)
    ensure_star(stored_source, store)
    writer.adopt_flights(stored_source)
    return writer


def _build_booking_changes(messages: DataFrame, writer: StarWriter) -> Changes:
    key, store = "booking_id", writer.store
    existing_ids = (
        store.read(BOOKINGS).select(key).union(writer.handled_bookings().select(key))
    )
    valid, rejected = split_accepted_rejected(
        _validate_messages(messages, writer, existing_ids)
    )
    with_new_ids, sequence_changes = allocate_booking_ids(
        valid.filter(col(key).isNull()).drop(key),
        key,
        ["booking_ts", "message_id"],
        existing_ids.union(messages.select(key)).union(
            store.read(DECLINED_BOOKINGS).select(key)
        ),
        store,
    )
    accepted = materialize(valid.filter(col(key).isNotNull()).unionByName(with_new_ids))
    appends = {
        BOOKINGS: accepted,
        ADMITTED_BOOKINGS: accepted,
        DECLINED_BOOKINGS: rejected,
    }
    star_changes = writer.admission(accepted) + writer.minutes_of(accepted)
    return Changes(append=appends) + star_changes + sequence_changes


def _validate_messages(
    messages: DataFrame, writer: StarWriter, existing_ids: DataFrame
) -> DataFrame:
    """Return each message with its flight and any failed source or star schema rules."""
    key = "booking_id"
    failed_rules = col("failed_rules")
    df, orphan_flags = find_orphans(messages, BOOKINGS.foreign_keys, writer.store.read)
    missing_flags = {
        name: flag for name, flag in missing_values(BOOKINGS).items() if name != key
    }
    source_rules = merge_flags(
        missing_flags, failed_checks(BOOKINGS), oversized_values(BOOKINGS), orphan_flags
    )
    df = flag_matches(
        df,
        key,
        bloom_prefilter(existing_ids, messages, key).distinct(),
        "known",
        messages,
    )
    violations = struct(
        *(flag.alias(name) for name, flag in source_rules.items())
    ).alias("breaks")
    flagged = materialize(df.select(*messages.columns, "known", violations))
    validated = writer.judge(
        flagged, {name: col("breaks")[name] for name in source_rules}
    )
    ranked = flag_later_duplicates(
        validated, key, "message_id", failed_rules.isNull(), "late", measured=True
    )
    key_violation = when(col("known") | col("late"), array(lit(key)))
    return materialize(
        ranked.withColumn("failed_rules", coalesce(failed_rules, key_violation))
    )

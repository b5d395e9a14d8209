"""Stream flight and booking submissions into the source tables and the star schema."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from flightmart.etl.admissions import open_star_writer
from flightmart.etl.star_writer import StarWriter
from flightmart.model.source import BOOKING_FEED, BOOKINGS, FLIGHT_FEED, FLIGHTS
from flightmart.model.star import (
    BOOKING_LEDGER,
    DIM_FLIGHT,
    FAILED_RULES,
    FLIGHT_SCHEDULE,
    TIME_ROLES,
)
from flightmart.model.table import Table, ledger_table
from flightmart.operators.bloom import bloom_prefilter
from flightmart.operators.joins import flag_matches, union_all, semi_join
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.operators.rules import (
    Flags,
    merge_flags,
    failed_checks,
    find_orphans,
    missing_values,
    oversized_values,
    set_flag_names,
)
from flightmart.plans.calendar import unpivot_timestamps
from flightmart.plans.facts import split_accepted_rejected
from flightmart.plans.flights import with_flight
from flightmart.sources.edits import plan_delete
from flightmart.sources.ledger import flag_in_ledger, consume_new_messages
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.runner import run_available_now


@dataclass(frozen=True)
class Submissions:
    """Validates and applies ``feed`` messages that submit rows to a source ``table``.

    Each message is stored in ``accepted`` or ``refused``; ``seen`` tracks all processed IDs.
    """

    feed: Table
    table: Table

    @property
    def seen(self) -> Table:
        return ledger_table(f"{self.feed.name}_seen")

    @property
    def accepted(self) -> Table:
        name = f"{self.feed.name}_accepted"
        return Table(name, self.feed.fields, self.table.key, ranges=self.table.ranges)

    @property
    def refused(self) -> Table:
        fields = *self.feed.fields, FAILED_RULES
        return Table(
            f"{self.feed.name}_refused", fields, ("message_id",), ranges=FLIGHTS.ranges
        )

    def screen(
        self, store: Store, messages: DataFrame, *other_tables: Table
    ) -> tuple[DataFrame, Flags]:
        """Check source constraints and return the materialized messages and their violation flags.

        ``is_taken`` marks messages whose key already exists in the table or in ``other_tables``.
        """
        table = self.table
        key = self.table.key_column
        read_pruned = partial(store.near, rows=messages)
        df, orphans = find_orphans(messages, table.foreign_keys, read_pruned)
        existing_keys = union_all(
            read_pruned(t).select(key) for t in (table, *other_tables)
        )
        existing_keys = bloom_prefilter(existing_keys, messages, key).distinct()
        df = flag_matches(df, key, existing_keys, "is_taken", messages)
        size_flags = oversized_values(table, foreign_keys=False)
        rules = merge_flags(
            missing_values(table), failed_checks(table), size_flags, orphans
        )
        violations = struct(*(flag.alias(name) for name, flag in rules.items())).alias(
            "breaks"
        )
        flagged = materialize(df.select(*messages.columns, "is_taken", violations))
        return flagged, {name: col("breaks")[name] for name in rules}

    def settle(
        self, store: Store, validated: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Resolve key conflicts by accepting the valid message with the lowest ID per key.

        The key must be unused or belong to a message with a higher ID. Updates the source table
        and returns the newly accepted messages and those they superseded (None if there are none).
        """
        key = self.table.key_column
        failed_rules = col("failed_rules")
        existing = semi_join(store.near(self.accepted, validated), validated, key)
        existing = materialize(existing.withColumn("was_accepted", lit(True)))
        incoming = flag_matches(validated, key, existing.select(key), "is_open")
        candidates = materialize(union_all([incoming, existing]))
        is_valid = failed_rules.isNull()
        ranked = flag_later_duplicates(
            candidates, key, "message_id", is_valid, "is_late", measured=True
        )
        is_duplicate = col("is_late") | (col("is_taken") & ~col("is_open"))
        violations = coalesce(failed_rules, when(is_duplicate, array(lit(key))))
        valid, rejected = split_accepted_rejected(
            materialize(ranked.withColumn("failed_rules", violations))
        )
        accepted = valid.filter("was_accepted IS NULL")
        superseded = rejected.filter("was_accepted")
        keyed_tables = self.table, self.accepted
        changes = Changes(
            append=dict.fromkeys(keyed_tables, accepted) | {self.refused: rejected}
        )
        if superseded.isEmpty():
            store.apply(changes)
            return accepted, None
        store.apply(
            sum((plan_delete(store, t, superseded) for t in keyed_tables), changes)
        )
        return accepted, superseded


FLIGHT_SUBMISSIONS = Submissions(FLIGHT_FEED, FLIGHTS)
BOOKING_SUBMISSIONS = Submissions(BOOKING_FEED, BOOKINGS)


def follow_submissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load valid flight and booking submissions into the source tables and the star schema.

    Both are stored in the target, initialized from the source on the first run, and updated
    atomically by each batch. If several valid messages share a new key, the lowest message ID is
    accepted; if it arrives late, it supersedes the previously accepted message in every table.
    Rejected messages are stored with their failed rules, and a booking rejected only for a missing
    flight is revalidated once that flight is accepted. Returns the status of every booking message,
    with the amount, carrier and departure of accepted ones.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    writer = open_star_writer(inputs, store)
    _reprocess_pending_bookings(writer)
    for feed, handler in (
        (FLIGHT_FEED, _process_flight_batch),
        (BOOKING_FEED, _process_booking_batch),
    ):
        messages = inputs.stream(feed, files_per_batch)
        name = f"{feed.name}_to_star"
        run_available_now(
            messages, store, name, partial(handler, writer), ignores_repeats=True
        )

    accepted = with_flight(
        store.read(BOOKING_SUBMISSIONS.accepted), store.read(FLIGHT_SCHEDULE)
    )
    accepted = accepted.withColumn("accepted", lit(True))
    rejected = store.read(BOOKING_SUBMISSIONS.refused).withColumn(
        "accepted", lit(False)
    )
    status_columns = "message_id", "booking_id", "accepted"
    detail_columns = "amount", "carrier_id", "departure_ts"
    return union_all(
        [
            accepted.select(*status_columns, *detail_columns),
            rejected.select(*status_columns),
        ]
    )


def _process_flight_batch(writer: StarWriter, batch: DataFrame) -> None:
    store = writer.store
    messages = consume_new_messages(store, FLIGHT_SUBMISSIONS.seen, batch)
    flagged, rules = FLIGHT_SUBMISSIONS.screen(store, messages, FLIGHT_SCHEDULE)
    validated = flagged.withColumn("failed_rules", set_flag_names(rules))
    accepted, superseded = FLIGHT_SUBMISSIONS.settle(store, validated)
    if superseded is not None:
        replacements = materialize(semi_join(accepted, superseded, "flight_id"))
        timestamps = unpivot_timestamps(
            writer.as_on_facts(replacements), TIME_ROLES[1:]
        )
        schedule_changes = writer.rescheduling(replacements) + writer.minutes(
            timestamps
        )
        store.apply(schedule_changes + plan_delete(store, DIM_FLIGHT, superseded))
    store.apply(writer.new_flights(accepted))
    _reprocess_pending_bookings(writer, accepted)


def _process_booking_batch(writer: StarWriter, batch: DataFrame) -> None:
    _validate_and_apply_bookings(
        writer, consume_new_messages(writer.store, BOOKING_SUBMISSIONS.seen, batch)
    )


def _reprocess_pending_bookings(
    writer: StarWriter, flights: DataFrame | None = None
) -> None:
    """Retry bookings rejected only for a missing flight now in ``flights`` (default: all stored)."""
    store = writer.store
    rejected_table = BOOKING_SUBMISSIONS.refused
    if not store.parts(rejected_table):
        return
    rejected = (
        store.read(rejected_table)
        if flights is None
        else store.near(rejected_table, flights)
    )
    pending = rejected.filter(col("failed_rules") == array(lit("flight_id")))
    flights = store.near(FLIGHTS, pending) if flights is None else flights
    retryable = materialize(
        with_flight(pending, flights, "left_semi").select(BOOKING_FEED.columns)
    )
    if not retryable.isEmpty():
        with store.one_step():
            store.apply(plan_delete(store, rejected_table, retryable))
            _validate_and_apply_bookings(writer, retryable)


def _validate_and_apply_bookings(writer: StarWriter, messages: DataFrame) -> None:
    store = writer.store
    flagged, rules = BOOKING_SUBMISSIONS.screen(store, messages)
    flagged = flag_in_ledger(store, BOOKING_LEDGER, flagged, "booking_id", "is_handled")
    flagged = flagged.withColumn("is_taken", col("is_taken") | col("is_handled"))
    validated = writer.judge(materialize(flagged), rules)
    accepted, superseded = BOOKING_SUBMISSIONS.settle(store, validated)
    retraction = (
        Changes()
        if superseded is None
        else writer.retraction(BOOKINGS.conform(superseded))
    )
    store.apply(retraction + writer.admission(accepted) + writer.minutes_of(accepted))

"""Ingest booking submissions, whose messages may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from flightmart.model.source import BOOKING_FEED, BOOKINGS
from flightmart.model.table import Field, Table, ledger_table
from flightmart.operators.joins import union_all
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.plans.intake import screen
from flightmart.sources.ledger import consume_new_messages
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.revised import MergeOnReadTable
from flightmart.streaming.runner import run_available_now

SEEN_SUBMISSIONS = ledger_table("seen_submissions")
ACCEPTED_SUBMISSIONS = MergeOnReadTable(
    "accepted_submissions",
    BOOKING_FEED.fields,
    key=["booking_id"],
    ranges=BOOKINGS.ranges,
)
REJECTED_SUBMISSIONS = Table(
    "refused_submissions", (*BOOKING_FEED.fields, Field("verdict", "string"))
)


def take_in_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store submitted bookings that satisfy the source's constraints, and quarantine the rest.

    Among valid messages for the same new booking, the one with the lowest message ID is accepted.
    If it arrives late, it replaces the previously accepted message. Returns the verdict for every
    message: missing, range, orphan, duplicate or accepted.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    stream = inputs.stream(BOOKING_FEED, files_per_batch)
    process_batch = partial(_validate_submissions, inputs, store)
    run_available_now(
        stream, store, "booking_submissions", process_batch, ignores_repeats=True
    )
    accepted = ACCEPTED_SUBMISSIONS.read(store).withColumn("verdict", lit("accepted"))
    classified = union_all([accepted, store.read(REJECTED_SUBMISSIONS)])
    return classified.select("message_id", "booking_id", "verdict")


def _validate_submissions(inputs: Source, store: Store, batch: DataFrame) -> Changes:
    """Validate new messages, then deduplicate the valid ones along with those already accepted."""
    verdict = col("verdict")
    rejection_reason = (
        when(col("missing"), "missing")
        .when(col("invalid"), "range")
        .when(col("orphan"), "orphan")
        .when(col("known"), "duplicate")
    )
    messages = consume_new_messages(store, SEEN_SUBMISSIONS, batch)
    validation_results = screen(messages, BOOKINGS, partial(inputs.near, rows=messages))
    new_messages = validation_results.select(
        *batch.columns, rejection_reason.alias("verdict")
    )
    previously_accepted = ACCEPTED_SUBMISSIONS.matching(store, messages, "booking_id")

    candidates = materialize(union_all([new_messages, previously_accepted]))
    flagged = flag_later_duplicates(
        candidates, "booking_id", "message_id", verdict.isNull(), "late"
    )
    duplicate_verdict = when(col("late"), "duplicate")
    classified = materialize(
        flagged.withColumn("verdict", coalesce(verdict, duplicate_verdict))
    )

    rejected = classified.filter(verdict.isNotNull())
    is_new = col("revision").isNull()
    revision = ACCEPTED_SUBMISSIONS.revise(
        store,
        add=classified.filter(verdict.isNull() & is_new),
        withdraw=rejected.filter(~is_new),
    )
    return Changes(append={**revision, REJECTED_SUBMISSIONS: rejected})

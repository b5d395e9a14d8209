"""Incremental sessionization of bookings that stays correct with arbitrarily late data.

Spark's ``session_window`` either needs a watermark, which drops late rows, or rewrites all sessions
in every batch. Instead, each batch is merged with only the stored sessions it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, window

from flightmart.functions.times import SECOND
from flightmart.model.source import BOOKINGS, TRAVELERS
from flightmart.model.table import make_fields
from flightmart.operators.joins import aggregate_isolated, union_all
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.revised import MergeOnReadTable
from flightmart.streaming.runner import run_available_now

SESSION_GAP = timedelta(minutes=30)

CLIENT_SESSIONS = MergeOnReadTable(
    "client_sessions",
    BOOKINGS.pick("client_id")
    + make_fields("timestamp_ntz", "session_start", "session_end")
    + make_fields("bigint", "n_bookings", "amount_total"),
    key=["client_id", "session_start"],
    ranges=TRAVELERS.ranges,
)


def track_client_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each client's booking sessions, allowing gaps of up to 30 minutes in a session.

    A late booking can extend a stored session or merge two sessions.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)

    def process_batch(batch: DataFrame) -> Changes:
        bookings = batch.filter(col("client_id").isNotNull())
        stored_sessions = CLIENT_SESSIONS.matching(store, bookings, "client_id")
        affected = materialize(_find_nearby_sessions(stored_sessions, bookings))
        sessions = _merge_sessions(union_all([_pieces(bookings), affected]))
        return Changes(
            append=CLIENT_SESSIONS.revise(store, add=sessions, withdraw=affected)
        )

    run_available_now(
        inputs.stream(BOOKINGS, files_per_batch),
        store,
        CLIENT_SESSIONS.name,
        process_batch,
    )
    return CLIENT_SESSIONS.read(store).drop("revision")


def _pieces(bookings: DataFrame) -> DataFrame:
    """Pre-aggregate each client's bookings into partial sessions by 30-minute tumbling window.

    Bookings in one window always share a session. This limits skew: even a high-volume client
    such as an agency sends at most 48 rows per day to the task that sorts its partial sessions.
    """
    time_window = window("booking_ts", f"{SESSION_GAP // SECOND} seconds")
    return bookings.groupBy("client_id", time_window).agg(
        F.min("booking_ts").alias("session_start"),
        F.max("booking_ts").alias("session_end"),
        count("*").alias("n_bookings"),
        F.sum("amount").alias("amount_total"),
    )


def _find_nearby_sessions(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return sessions within ``SESSION_GAP`` of the time range of their client's new bookings."""
    time_bounds = aggregate_isolated(
        bookings,
        ["client_id"],
        (F.min("booking_ts") - SESSION_GAP).alias("since"),
        (F.max("booking_ts") + SESSION_GAP).alias("until"),
    )
    overlaps_bounds = (col("session_end") >= col("since")) & (
        col("session_start") <= col("until")
    )
    return (
        sessions.join(time_bounds, "client_id")
        .filter(overlaps_bounds)
        .select(sessions.columns)
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each client's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    client_window = Window.partitionBy("client_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") <= previous_end + SESSION_GAP
    return (
        partial_sessions.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(client_window))
        .groupBy("client_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_bookings").alias("n_bookings"),
            F.sum("amount_total").alias("amount_total"),
        )
    )

"""Join the booking and flight feeds, where a booking can arrive before its flight.

A stream-stream outer join requires a watermark, which would expire unmatched bookings. The stored
matches serve as the state instead, so a booking can stay pending indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from flightmart.functions.times import SECOND, elapsed
from flightmart.model.source import BOOKING_FEED, FLIGHT_FEED, FLIGHTS
from flightmart.model.table import Field, Table, ledger_table
from flightmart.operators.joins import prefilter_by_keys, union_all
from flightmart.operators.ranking import first_per_key
from flightmart.plans.flights import with_flight
from flightmart.sources.ledger import consume_new_messages
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.revised import MergeOnReadTable
from flightmart.streaming.runner import run_available_now

ANNOUNCEMENTS = Table(
    "flight_announcements",
    FLIGHT_FEED.pick(
        "flight_id", "received_ts", "message_id", "carrier_id", "departure_ts"
    ),
    ranges=FLIGHTS.ranges,
)
MATCHED_MESSAGES = ledger_table("matched_messages")
FLIGHT_MATCHES = MergeOnReadTable(
    "flight_matches",
    (
        *BOOKING_FEED.pick("message_id", "received_ts", "flight_id"),
        Field("status", "string"),
        *FLIGHTS.pick("carrier_id", "departure_ts"),
        Field("wait_seconds", "bigint"),
    ),
    key=["message_id", "flight_id"],
    ranges=FLIGHTS.ranges,
)


def match_bookings_to_flights(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match submitted bookings to flights, keeping them pending until their flight arrives.

    A booking's ``status`` is ``stored`` if its flight is in the flight table, ``announced`` once
    it appears in a flight message, and ``waiting`` until then. The earliest flight message is used,
    and ``wait_seconds`` is the delay between receiving the booking and receiving that message.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    booking_columns = ["message_id", "received_ts", "flight_id"]

    def process_flight_batch(batch: DataFrame) -> Changes:
        announcements = batch.select(ANNOUNCEMENTS.columns).filter(
            col("flight_id").isNotNull()
        )
        changes = {ANNOUNCEMENTS: earliest(announcements)}
        if FLIGHT_MATCHES.exists(store):
            matches = FLIGHT_MATCHES.matching(store, announcements, "flight_id")
            affected = materialize(matches.filter(col("status") != "stored"))
            previous = prefilter_by_keys(
                store.near(ANNOUNCEMENTS, announcements), announcements, "flight_id"
            )
            rematched = _match_bookings_to_flights(
                affected.select(booking_columns), union_all([announcements, previous])
            )
            changes |= FLIGHT_MATCHES.revise(store, add=rematched, withdraw=affected)
        return Changes(append=changes)

    def process_booking_batch(batch: DataFrame) -> Changes:
        bookings = consume_new_messages(
            store, MATCHED_MESSAGES, batch.select(booking_columns)
        )
        stored_flights = inputs.near(FLIGHTS, bookings).select(
            "flight_id", "carrier_id", "departure_ts"
        )
        announcements = store.near(ANNOUNCEMENTS, bookings)
        known_flights = prefilter_by_keys(
            union_all([stored_flights, announcements]), bookings, "flight_id"
        )
        return Changes(
            append=FLIGHT_MATCHES.revise(
                store, add=_match_bookings_to_flights(bookings, known_flights)
            )
        )

    for feed, name, process_batch in (
        (FLIGHT_FEED, ANNOUNCEMENTS.name, process_flight_batch),
        (BOOKING_FEED, FLIGHT_MATCHES.name, process_booking_batch),
    ):
        run_available_now(
            inputs.stream(feed, files_per_batch),
            store,
            name,
            process_batch,
            ignores_repeats=True,
        )
    return FLIGHT_MATCHES.read(store).drop("received_ts", "revision")


def earliest(flights: DataFrame) -> DataFrame:
    """Return the earliest row per flight. Stored flights (null ``received_ts``) sort first."""
    return first_per_key(flights, "flight_id", ["received_ts", "message_id"])


def _match_bookings_to_flights(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Left join booking messages to stored and announced flights, and add the match status."""
    announced_ts = col("announced_ts")
    earliest_flights = (
        earliest(flights)
        .withColumnRenamed("received_ts", "announced_ts")
        .withColumn(
            "status", when(announced_ts.isNull(), "stored").otherwise("announced")
        )
        .drop("message_id")
    )
    wait_seconds = greatest(elapsed(col("received_ts"), announced_ts, SECOND), lit(0))
    return (
        with_flight(bookings, earliest_flights, "left")
        .withColumn("wait_seconds", when(col("status").isNotNull(), wait_seconds))
        .fillna("waiting", ["status"])
    )

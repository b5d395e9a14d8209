"""Flight version history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct

from flightmart.functions.numbers import sum_or_zero
from flightmart.model.source import BOOKING_FEED, FLIGHT_FEED, FLIGHTS
from flightmart.model.table import Table, make_fields
from flightmart.operators.joins import union_all
from flightmart.operators.ordered import OrderedGroups, running_max, running_min, total
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Store

ATTRIBUTES = FLIGHTS.columns[1:]

FLIGHT_VERSIONS = Table(
    "flight_versions",
    FLIGHTS.pick("flight_id")
    + make_fields("int", "version")
    + make_fields("timestamp_ntz", "valid_from", "valid_to")
    + FLIGHTS.pick(*ATTRIBUTES)
    + make_fields("bigint", "n_bookings", "amount_total"),
    key=("flight_id", "version"),
)


def build_flight_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return each flight's numbered versions, with booking totals per version.

    A flight's row in the source table is its first version, with no start time. A message starts a
    new version at its received time, unless it changes nothing; timestamp ties go to the highest
    message id. A version is valid over ``[valid_from, valid_to)``, where null means unbounded. The
    table is rebuilt from the full feeds, so late-arriving messages are ordered correctly and reruns
    are idempotent.
    """
    inputs = Source(spark, source)
    versions = materialize(_build_versions(materialize(_get_flight_states(inputs))))
    with_totals = versions.join(
        _aggregate_bookings_by_version(inputs, versions),
        list(FLIGHT_VERSIONS.key),
        "left",
    )
    history = with_totals.fillna(0, ["n_bookings", "amount_total"])
    return Store(spark, target).publish({FLIGHT_VERSIONS: history})[FLIGHT_VERSIONS]


def _get_flight_states(inputs: Source) -> DataFrame:
    """Return each flight's attributes as a ``state`` struct, initially and per received time."""
    state = struct(ATTRIBUTES)
    feed_states = (
        inputs.read(FLIGHT_FEED)
        .filter(col("flight_id").isNotNull())
        .groupBy("flight_id", col("received_ts").alias("valid_from"))
        .agg(max_by(state, "message_id").alias("state"))
    )
    return union_all(
        [feed_states, inputs.read(FLIGHTS).select("flight_id", state.alias("state"))]
    )


def _build_versions(states: DataFrame) -> DataFrame:
    timeline = OrderedGroups(states, ["flight_id"], ["valid_from"])
    with_previous = timeline.before(
        states, previous=running_max(struct("valid_from", "state"))
    )
    is_change = ~col("state").eqNullSafe(col("previous.state"))
    version_starts = materialize(with_previous.filter(is_change).drop("previous"))
    numbered = timeline.before(version_starts, n_earlier=total(lit(1)))
    return timeline.after(numbered, valid_to=running_min(col("valid_from"))).select(
        "flight_id",
        (col("n_earlier") + 1).alias("version"),
        "valid_from",
        "valid_to",
        "state.*",
    )


def _aggregate_bookings_by_version(inputs: Source, versions: DataFrame) -> DataFrame:
    """Aggregate bookings per flight version, using a union and sort instead of a range join."""
    bookings = inputs.messages(BOOKING_FEED, "flight_id", "received_ts", "amount")
    bookings = bookings.filter(col("flight_id").isNotNull())
    version_starts = versions.select(
        "flight_id", col("valid_from").alias("received_ts"), "version"
    )
    # A version start has a null message id, so it sorts before bookings with the same timestamp.
    events = materialize(union_all([bookings, version_starts]))
    return (
        OrderedGroups(events, ["flight_id"], ["received_ts", "message_id"])
        .before(events, in_force=running_max(col("version")))
        .filter(col("message_id").isNotNull())
        .groupBy("flight_id", col("in_force").alias("version"))
        .agg(
            count("*").alias("n_bookings"), sum_or_zero("amount").alias("amount_total")
        )
    )

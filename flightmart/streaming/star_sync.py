"""Stream inserts from the source tables into the star schema.

The target may be empty or already populated by full and incremental loads. Streams may overlap
with existing data: bookings and dimension members whose keys already exist are skipped.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from flightmart.etl.calendar import ensure_calendar
from flightmart.etl.full_load import FullLoad, ensure_star
from flightmart.etl.star_writer import StarWriter
from flightmart.functions.times import truncate_to_minute
from flightmart.model.source import BOOKING_INSERTS, BOOKINGS, FLIGHT_INSERTS, FLIGHTS
from flightmart.model.star import (
    SOURCE_BY_DIMENSION,
    DIM_FLIGHT,
    DIM_TIME,
    DIMENSIONS,
    FACT_BOOKING,
    LOOKUP_DIMENSIONS,
    REJECTED_BOOKINGS,
    TIME_ROLES,
)
from flightmart.model.table import Table
from flightmart.operators.joins import union_all
from flightmart.plans.calendar import build_missing_minutes, unpivot_timestamps
from flightmart.plans.facts import validate_new_bookings, split_accepted_rejected
from flightmart.plans.flights import with_flight
from flightmart.plans.star import DerivedStar, compute_control_totals
from flightmart.session import run_concurrently
from flightmart.sources.scratch import materialize
from flightmart.sources.source import InsertStream, Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.dimensions import LOOKUP_INGESTION
from flightmart.streaming.runner import run_available_now

REJECTED_STREAM_BOOKINGS = Table("refused_bookings", REJECTED_BOOKINGS.fields)
STREAMED_MINUTES = Table("streamed_minutes", DIM_TIME.fields)


class RejectedBookingError(ValueError):
    """Raised when a streamed booking fails validation in strict mode."""


def sync_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    whole_minutes: bool = False,
) -> DataFrame:
    """Sync the star schema from all six insert streams and return its control totals.

    The five dimension streams are processed first. Pending bookings whose missing dimension rows
    have now arrived are then retried, and new bookings are loaded last.
    ``whole_minutes`` truncates their timestamps to the minute so that each matches a calendar row.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    _load_dimensions(inputs, store, files_per_batch, SOURCE_BY_DIMENSION)
    writer = StarWriter(store, whole_minutes=whole_minutes)
    writer.release_waiting()
    _load_bookings(inputs.stream(BOOKINGS, files_per_batch), writer, FACT_BOOKING.name)
    return compute_control_totals(store).drop("pax_total")


def load_and_follow(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bootstrap the star schema from the export once, then sync it from the insert logs.

    The logs may predate the export. A booking from either input with a missing dimension row stays
    pending until that row arrives. Returns every member of the five dimensions, whether it was
    ``streamed`` rather than exported, and its fact totals. Airport totals are by destination.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    ensure_star(inputs, store)
    _sync_insert_logs(inputs, store, files_per_batch)
    return compute_member_totals(inputs, store)


def compute_member_totals(inputs: Source, store: Store) -> DataFrame:
    """Return fact totals per dimension member, flagging those not in the export as ``streamed``."""
    return union_all(
        _compute_dimension_totals(inputs, store, dimension)
        for dimension in SOURCE_BY_DIMENSION
    )


def follow_and_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sync the star schema from the insert logs, then merge the full export into it.

    The streams can start before the first export; see ``etl.load_warehouse`` for what a load
    retains. Returns every flight, whether it was ``kept`` despite being absent from the export,
    and the carrier, departure, count and total amount of its facts.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    _sync_insert_logs(inputs, store, files_per_batch)
    FullLoad(inputs, store).publish(DIMENSIONS)
    measures = count("*").alias("n_facts"), F.sum("amount").alias("amount_total")
    facts_by_flight = store.read(FACT_BOOKING).groupBy(
        "flight_id", "carrier_id", "departure_ts"
    )
    exported = inputs.read(FLIGHTS).select("flight_id", lit(False).alias("kept"))
    return (
        store.read(DIM_FLIGHT)
        .select("flight_id", "cancelled")
        .join(exported, "flight_id", "left")
        .join(facts_by_flight.agg(*measures), "flight_id", "left")
        .fillna({"kept": True, "n_facts": 0, "amount_total": 0})
    )


def sync_lookups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert new airports, carriers, cabins and payment methods into their dimensions.

    Returns the members of all four dimensions.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    _load_dimensions(inputs, store, files_per_batch, LOOKUP_DIMENSIONS)
    output_columns = ["table_name", "member_key", "name", "state"]
    return union_all(
        store.read(table)
        .select(lit(table.name), *(col(name).cast("string") for name in table.columns))
        .toDF(*output_columns[: 1 + len(table.columns)])
        for table in LOOKUP_DIMENSIONS
    )


def sync_flights(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert new flights into the flight dimension and return the updated dimension."""
    inputs = Source(spark, source)
    store = Store(spark, target)
    _load_dimensions(inputs, store, files_per_batch, [DIM_FLIGHT])
    return store.read(DIM_FLIGHT)


def sync_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    whole_minutes: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Enrich new bookings with flight data and append them to the fact or quarantine table.

    Lookups and any flights missing from the star schema are read from the source. A booking's
    timestamps are added to the calendar in the same commit as its fact row; ``whole_minutes``
    truncates them to the minute first. If ``strict``, a rejected booking fails the stream before
    its batch is committed. Returns the fact table.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    inserts = inputs.stream(BOOKINGS, files_per_batch)
    writer = StarWriter(store, DerivedStar(inputs).dimension, whole_minutes)
    writer.adopt_flights(inputs)
    writer.release_waiting()
    _load_bookings(inserts, writer, FACT_BOOKING.name, strict)
    return store.read(FACT_BOOKING)


def screen_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate new bookings and store the rejected rows in full, without loading the valid ones.

    Returns one row per booking and failed rule.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)

    def build_changes(batch: DataFrame) -> Changes:
        validated = validate_new_bookings(
            batch, inputs.read(FLIGHTS), DerivedStar(inputs).dimension
        )
        _, rejected = split_accepted_rejected(validated)
        return Changes(append={REJECTED_STREAM_BOOKINGS: rejected})

    run_available_now(
        inputs.stream(BOOKINGS, files_per_batch),
        store,
        REJECTED_STREAM_BOOKINGS.name,
        build_changes,
    )
    rule = explode("failed_rules").alias("rule")
    return store.read(REJECTED_STREAM_BOOKINGS).select(
        "booking_id", rule, "flight_id", "amount"
    )


def sync_calendar(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add missing calendar rows for the booking, departure and arrival minutes of new bookings.

    Returns the rows added by this stream, each with its timestamp truncated to the minute.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    ensure_calendar(inputs, store)

    def build_changes(batch: DataFrame) -> Changes:
        timestamps = unpivot_timestamps(
            with_flight(batch, inputs.read(FLIGHTS)), TIME_ROLES
        )
        new_minutes = materialize(
            build_missing_minutes(store.read(DIM_TIME), timestamps)
        )
        return Changes(append={DIM_TIME: new_minutes, STREAMED_MINUTES: new_minutes})

    inserts = inputs.stream(BOOKINGS, files_per_batch)
    run_available_now(
        inserts, store, STREAMED_MINUTES.name, build_changes, ignores_repeats=True
    )
    minute_ts = truncate_to_minute(col("time_id")).alias("minute_ts")
    return store.read(STREAMED_MINUTES).select(minute_ts, "*")


def _sync_insert_logs(
    inputs: Source, store: Store, files_per_batch: int | None
) -> None:
    """Load the three insert logs into the star schema, dimensions before facts."""
    flights = inputs.stream(FLIGHT_INSERTS, files_per_batch)
    dimension_tasks = [
        partial(_insert_new_members, flights, store, DIM_FLIGHT, FLIGHT_INSERTS.name),
        partial(
            LOOKUP_INGESTION.run, inputs, store, files_per_batch, check_sizes=False
        ),
    ]
    run_concurrently(inputs.spark, dimension_tasks)
    writer = StarWriter(store)
    writer.release_waiting()
    _load_bookings(
        inputs.stream(BOOKING_INSERTS, files_per_batch), writer, BOOKING_INSERTS.name
    )


def _load_bookings(
    inserts: InsertStream, writer: StarWriter, name: str, strict: bool = False
) -> None:
    """Load streamed bookings, deriving all changes for a batch from a single validation pass."""

    def process_batch(batch: DataFrame) -> None:
        _, rejected = split_accepted_rejected(writer.add_bookings(batch))
        if strict and (first := rejected.first()):
            raise RejectedBookingError(
                f"booking {first.booking_id} fails {first.failed_rules}"
            )

    run_available_now(inserts, writer.store, name, process_batch, ignores_repeats=True)


def _load_dimensions(
    inputs: Source,
    store: Store,
    files_per_batch: int | None,
    dimensions: Iterable[Table],
) -> None:
    """Load the dimensions concurrently, using one stream per dimension."""

    def load_dimension(dimension: Table) -> None:
        inserts = inputs.stream(SOURCE_BY_DIMENSION[dimension], files_per_batch)
        _insert_new_members(inserts, store, dimension, dimension.name)

    run_concurrently(
        inputs.spark, [partial(load_dimension, dimension) for dimension in dimensions]
    )


def _insert_new_members(
    inserts: InsertStream, store: Store, dimension: Table, name: str
) -> None:
    """Insert one row per new key into the dimension, leaving existing rows unchanged."""

    def process_batch(batch: DataFrame) -> None:
        StarWriter(store).add_members(dimension, batch)

    run_available_now(inserts, store, name, process_batch, ignores_repeats=True)


def _compute_dimension_totals(
    inputs: Source, store: Store, dimension: Table
) -> DataFrame:
    key = dimension.key_column
    *_, fk_column = (
        fk.column for fk in FACT_BOOKING.foreign_keys if fk.parent == dimension
    )
    measures = count("*").alias("n_facts"), F.sum("amount").alias("amount_total")
    totals = store.read(FACT_BOOKING).groupBy(col(fk_column).alias(key)).agg(*measures)
    exported = inputs.read(SOURCE_BY_DIMENSION[dimension]).select(
        key, lit(False).alias("streamed")
    )
    members = (
        store.read(dimension).join(exported, key, "left").join(totals, key, "left")
    )
    return members.select(
        lit(dimension.name).alias("table_name"),
        col(key).cast("string").alias("member_key"),
        "streamed",
        "n_facts",
        "amount_total",
    ).fillna({"streamed": True, "n_facts": 0, "amount_total": 0})

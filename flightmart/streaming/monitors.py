"""Streaming aggregates that are updated incrementally as bookings arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, explode, lit, sequence

from flightmart.model.source import BOOKING_FEED, BOOKINGS, FLIGHTS
from flightmart.model.table import Table, make_fields, ledger_table
from flightmart.operators.rules import (
    merge_flags,
    failed_checks,
    missing_values,
    oversized_values,
)
from flightmart.plans.facts import build_facts
from flightmart.plans.flights import is_cancelled
from flightmart.session import defaults
from flightmart.sources.ledger import consume_new_messages
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.revised import MergeOnReadTable
from flightmart.streaming.runner import run_available_now

# Use RocksDB to keep unbounded state on disk rather than on the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

WINDOW_DAYS = 7

REFUND_TOTALS = Table(
    "refund_totals",
    FLIGHTS.pick("carrier_id")
    + make_fields("date", "departure_date")
    + make_fields("bigint", "n_bookings", "refund_amount", "pax_affected"),
    key=("carrier_id", "departure_date"),
)
WEEKLY_REVENUE = Table(
    "weekly_revenue",
    make_fields("timestamp_ntz", "window_start", "window_end")
    + make_fields("bigint", "payment_id", "n_messages", "revenue"),
    key=("window_start", "window_end", "payment_id"),
)
COUNTED_MESSAGES = ledger_table("weekly_revenue_ledger")
OVERSOLD_FLIGHTS = MergeOnReadTable(
    "oversold_flights",
    FLIGHTS.pick("flight_id", "seats")
    + make_fields("bigint", "n_bookings", "pax_total", "pax_over")
    + make_fields("timestamp_ntz", "last_booking_ts"),
    key=["flight_id"],
    ranges=FLIGHTS.ranges,
)


def track_refunds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain refund totals for cancelled flights, per carrier and departure date."""
    inputs = Source(spark, source)
    store = Store(spark, target)

    def process_batch(batch: DataFrame) -> Changes:
        refunds = build_facts(
            batch, inputs.read(FLIGHTS).filter(is_cancelled())
        ).withColumns(
            {
                "departure_date": col("departure_ts").cast("date"),
                "n_bookings": lit(1),
                "refund_amount": col("amount"),
                "pax_affected": col("pax"),
            }
        )
        return Changes(
            replace={REFUND_TOTALS: _increment_totals(store, REFUND_TOTALS, refunds)}
        )

    run_available_now(
        inputs.stream(BOOKINGS, files_per_batch),
        store,
        REFUND_TOTALS.name,
        process_batch,
    )
    return store.read(REFUND_TOTALS)


def track_weekly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain revenue per payment method over seven-day sliding windows starting each midnight.

    Each submitted booking with a timestamp and a valid amount is counted once, however late a
    duplicate arrives. Sales are pre-aggregated by day before being exploded into the seven windows.
    """
    store = Store(spark, target)
    violations = merge_flags(
        missing_values(BOOKINGS), failed_checks(BOOKINGS), oversized_values(BOOKINGS)
    )

    def process_batch(batch: DataFrame) -> Changes:
        valid_messages = batch.filter(
            ~violations["booking_ts"] & ~violations["amount"]
        ).select(
            "message_id",
            col("booking_ts").cast("date").alias("day"),
            "payment_id",
            "amount",
        )
        sales = consume_new_messages(store, COUNTED_MESSAGES, valid_messages)
        window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
        windowed_sales = (
            sales.groupBy("day", "payment_id")
            .agg(count("*").alias("n_messages"), F.sum("amount").alias("revenue"))
            .withColumn("window_start", explode(window_starts))
            .withColumn("window_end", date_add("window_start", WINDOW_DAYS))
        )
        return Changes(
            replace={
                WEEKLY_REVENUE: _increment_totals(store, WEEKLY_REVENUE, windowed_sales)
            }
        )

    booking_stream = Source(spark, source).stream(BOOKING_FEED, files_per_batch)
    run_available_now(
        booking_stream, store, WEEKLY_REVENUE.name, process_batch, ignores_repeats=True
    )
    return store.read(WEEKLY_REVENUE)


def track_oversold_flights(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of non-cancelled flights that have more passengers than seats.

    Spark's state store holds every flight's totals; update mode emits only those a batch changed.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    inserts = inputs.stream(BOOKINGS, files_per_batch)
    totals = (
        inserts.rows.filter(col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(
            count("*").alias("n_bookings"),
            F.sum("pax").alias("pax_total"),
            F.max("booking_ts").alias("last_booking_ts"),
        )
    )

    def process_batch(batch: DataFrame) -> Changes:
        updated_totals = materialize(batch)
        oversold = (
            updated_totals.join(
                inputs.near(FLIGHTS, updated_totals).filter(~is_cancelled()),
                "flight_id",
            )
            .withColumn("pax_over", col("pax_total") - col("seats"))
            .filter(col("pax_over") > 0)
        )
        outdated = OVERSOLD_FLIGHTS.matching(store, updated_totals, "flight_id")
        return Changes(
            append=OVERSOLD_FLIGHTS.revise(store, add=oversold, withdraw=outdated)
        )

    with defaults(spark, ROCKSDB_STATE_CONFIG):
        run_available_now(
            replace(inserts, rows=totals),
            store,
            OVERSOLD_FLIGHTS.name,
            process_batch,
            "update",
        )
    return OVERSOLD_FLIGHTS.read(store).drop("revision")


def _increment_totals(store: Store, table: Table, increments: DataFrame) -> DataFrame:
    """Return the totals in ``table`` plus ``increments``. The table grows only with new dates."""
    measures = [
        F.sum(name).alias(name) for name in table.columns if name not in table.key
    ]
    combined = store.read(table).unionByName(table.conform(increments))
    return combined.groupBy(*table.key).agg(*measures)

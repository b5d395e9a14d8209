"""Queries on the partitioned copies. A copy is rebuilt first if its source has changed.

Periods are inclusive at both ends, and a date without a time is treated as midnight.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from flightmart.functions.times import within
from flightmart.layouts.copies import (
    CARRIER,
    COMPOSITE_COPY,
    LIST_COPY,
    PERIOD,
    RANGE_COPY,
    PartitionedCopy,
    open_copy,
    period_bucket,
    with_carrier_bucket,
)
from flightmart.model.source import BOOKINGS
from flightmart.model.star import DIM_CABIN, DIM_CARRIER, DIM_FLIGHT, FACT_BOOKING
from flightmart.operators.profile import profile
from flightmart.plans.flights import with_flight
from flightmart.plans.star import open_star
from flightmart.reports.cancellations import refund_sort_order, summarize_refunds
from flightmart.sources.source import Source
from flightmart.sources.store import Store

# Default carrier and period for the count queries, whose output columns are named after them.
COUNTED_CARRIER = "HA"
JANUARY = ("2015-01-01", "2015-01-31")

# The flight dimension stored with the range copy, and the property holding its source version.
COPIED_FLIGHTS = replace(DIM_FLIGHT, name=f"{RANGE_COPY.name}_dim_flight", ranges=None)
FLIGHTS_COPY_SOURCE_KEY = f"{COPIED_FLIGHTS.name}.copied_from"


def count_on_range_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    carrier: str = COUNTED_CARRIER,
    period: tuple[str, str] = JANUARY,
) -> DataFrame:
    """Count bookings departing in a period, overall and for one carrier, with partition pruning."""
    copy = open_copy(Store(spark, target), RANGE_COPY, open_star(spark, source))
    period_label, carrier_label = _get_column_labels(period, carrier)
    return copy.scan(period=period).agg(
        count("*").alias(f"n_{period_label}"),
        count_if(col("carrier_id") == carrier).alias(
            f"n_{period_label}_{carrier_label}"
        ),
    )


def count_on_list_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    carrier: str = COUNTED_CARRIER,
    period: tuple[str, str] = JANUARY,
) -> DataFrame:
    """Count one carrier's bookings, overall and for a period, with partition pruning."""
    copy = open_copy(Store(spark, target), LIST_COPY, open_star(spark, source))
    period_label, carrier_label = _get_column_labels(period, carrier)
    return copy.scan(carrier=carrier).agg(
        count("*").alias(f"n_{carrier_label}"),
        count_if(within(col("departure_ts"), *period)).alias(
            f"n_{carrier_label}_{period_label}"
        ),
    )


def count_on_composite_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    carrier: str = COUNTED_CARRIER,
    period: tuple[str, str] = JANUARY,
) -> DataFrame:
    """Count a carrier's bookings in a period and in the leaf partition where the period starts.

    The second count can be larger, since a partition may extend beyond the period.
    """
    copy = open_copy(Store(spark, target), COMPOSITE_COPY, open_star(spark, source))
    n_leaf = copy.leaf(copy.period_of(period[0]), carrier).agg(count("*")).scalar()
    n_filtered = copy.scan(period, carrier).agg(count("*").alias("n_filtered"))
    return n_filtered.withColumn("n_leaf", n_leaf)


def refunds_on_range_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: str = "2015-02-01",
    end: str = "2015-02-28",
) -> DataFrame:
    """Build the refund report, reading only the range copy partitions that overlap the period."""
    star = open_star(spark, source)
    store = Store(spark, target)
    if store.properties.get(FLIGHTS_COPY_SOURCE_KEY) != (
        version := star.version(DIM_FLIGHT)
    ):
        flights = {COPIED_FLIGHTS: star.dimension(DIM_FLIGHT)}
        store.publish(flights, properties={FLIGHTS_COPY_SOURCE_KEY: version})
    facts = open_copy(store, RANGE_COPY, star).scan(period=(start, end))
    enriched = with_flight(facts, store.read(COPIED_FLIGHTS))
    return summarize_refunds(enriched, star.dimension(DIM_CABIN)).orderBy(
        *refund_sort_order()
    )


def profile_partitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact statistics for every fact column in every partition of the composite copy.

    If ``source`` has no up-to-date copy, the facts are profiled using the same partitioning scheme.
    """
    inputs = Source(spark, source)
    star = open_star(spark, source)
    copy = PartitionedCopy(inputs.published, COMPOSITE_COPY)
    is_standalone = not (inputs.has(FACT_BOOKING) or inputs.has(BOOKINGS))
    if copy.exists() and (is_standalone or copy.is_current(star)):
        facts = copy.read()
    else:
        facts_with_period = star.facts().withColumn(PERIOD, period_bucket())
        facts = with_carrier_bucket(facts_with_period, star.dimension(DIM_CARRIER))
    return profile(facts, FACT_BOOKING.columns, by=[PERIOD, CARRIER]).drop("position")


def _get_column_labels(period: tuple[str, str], carrier: str) -> tuple[str, str]:
    """Return the period and carrier labels used in the count column names."""
    period_label = "january" if tuple(period) == JANUARY else "period"
    return period_label, "ha" if carrier == COUNTED_CARRIER else "carrier"

"""Approximate statistics from bounded, mergeable sketches, for data too large to count exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg, trunc

from flightmart.model.source import BOOKINGS
from flightmart.model.star import FACT_BOOKING
from flightmart.operators.sketches import (
    distinct_sketch,
    estimate_profile,
    estimate_quantiles,
    find_frequent_values,
)
from flightmart.plans.star import open_star
from flightmart.sources.source import Source

QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def estimate_fact_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each fact column's exact null count and its distinct count to within a few percent."""
    return estimate_profile(open_star(spark, source).facts(), FACT_BOOKING.columns)


def estimate_destination_clients(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct clients per destination airport, by month and overall (null month).

    The overall estimate merges the monthly sketches, so the fact table is scanned once.
    """
    monthly_sketches = (
        open_star(spark, source)
        .facts()
        .filter(col("dest_id").isNotNull())
        .groupBy("dest_id", trunc("departure_ts", "month").alias("departure_month"))
        .agg(count("*").alias("n"), distinct_sketch(col("client_id")).alias("clients"))
    )
    group_keys = ["dest_id", "departure_month"]
    return monthly_sketches.groupingSets([group_keys, ["dest_id"]], *group_keys).agg(
        F.sum("n").alias("n_bookings"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("approx_clients"),
    )


def estimate_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of booking amounts per carrier and cabin.

    Each estimate is an observed amount with a rank error of at most about 0.1% of the group size.
    """
    facts = open_star(spark, source).facts()
    quantiles = estimate_quantiles(
        facts, ["carrier_id", "cabin_id"], "amount", QUANTILES
    )
    return quantiles.withColumnRenamed("n_rows", "n_bookings")


def estimate_frequent_clients(
    spark: SparkSession, source: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find clients, such as agencies, that account for at least ``min_share`` of all bookings.

    Reads the source tables. Counts are accurate to within ``tolerance`` as a fraction of the total,
    so clients less than ``tolerance`` below the threshold may appear as false positives.
    """
    bookings = Source(spark, source).read(BOOKINGS)
    frequent_clients = find_frequent_values(bookings, "client_id", min_share, tolerance)
    return frequent_clients.withColumnRenamed("approx_rows", "approx_bookings")

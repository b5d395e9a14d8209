"""Revenue over time and by carrier, destination, route and payment method."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, unix_date

from flightmart.functions.numbers import rounded_quotient
from flightmart.functions.times import (
    DAY,
    MICROSECOND,
    truncate_to_day,
    elapsed,
    format_day,
    in_month,
    timestamp,
)
from flightmart.model.star import DIM_AIRPORT, DIM_CARRIER, DIM_PAYMENT
from flightmart.operators.ranking import top_with_ties
from flightmart.operators.windows import sliding_sum, with_share
from flightmart.plans.flights import ROUTE_COLUMNS, has_route
from flightmart.plans.star import open_star

# A centered seven-day window extends three days on each side.
DAYS_EACH_SIDE = 3


def moving_revenue(
    spark: SparkSession,
    source: str,
    carrier: str = "UA",
    year: int = 2015,
    month: int = 2,
    by_day: bool = False,
) -> DataFrame:
    """Return a carrier's revenue per booking time in a month, with a centered seven-day average.

    Only timestamps in the calendar are included. The average covers rows within 72 hours on either
    side, so it excludes other months and times without bookings. Set ``by_day`` to aggregate to one
    row per day.
    """
    star = open_star(spark, source)
    booked_at = col("booking_ts")
    facts = star.facts().filter(
        (col("carrier_id") == carrier) & in_month(booked_at, year, month)
    )
    facts = star.on_calendar(facts, "booking_ts")
    if by_day:
        facts = facts.withColumn("booking_ts", truncate_to_day(booked_at))
    totals = _revenue_by(facts, "carrier_id", "booking_ts")
    offset_us = elapsed(timestamp(datetime(year, month, 1)), booked_at, MICROSECOND)
    return _with_centered_mean(
        totals.withColumn("moment", offset_us), DAY // MICROSECOND
    ).select(
        "carrier_id",
        booked_at,
        format_day(booked_at).alias("booking_day"),
        "revenue",
        "centered_avg_7d",
    )


def daily_moving_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per carrier and booking day, with a centered seven-day average.

    Days without bookings are excluded from the average.
    """
    facts = open_star(spark, source).facts()
    dated_facts = facts.withColumn("booking_date", col("booking_ts").cast("date"))
    totals = _revenue_by(dated_facts, "carrier_id", "booking_date")
    return _with_centered_mean(
        totals.withColumn("moment", unix_date("booking_date")), 1
    ).select(*totals.columns, col("n_averaged").alias("n_days"), "centered_avg_7d")


def top_city(spark: SparkSession, source: str) -> DataFrame:
    """Return each carrier's top destination city by revenue, including ties.

    Groups by carrier and city name, so carriers or airports that share one are combined.
    """
    star = open_star(spark, source)
    enriched = (
        _revenue_by(star.facts(), "carrier_id", "dest_id")
        .join(star.dimension(DIM_CARRIER), "carrier_id")
        .join(star.dimension(DIM_AIRPORT), col("dest_id") == col("airport_id"))
    )
    totals = enriched.groupBy("carrier_name", "city").agg(
        F.sum("revenue").alias("revenue")
    )
    return top_with_ties(totals, ["carrier_name"], "revenue")


def payment_share(spark: SparkSession, source: str) -> DataFrame:
    """Return sales by payment method name, with the grand total and each method's share."""
    star = open_star(spark, source)
    sales = (
        _revenue_by(star.facts(), "payment_id")
        .join(star.dimension(DIM_PAYMENT), "payment_id")
        .groupBy("payment_name")
        .agg(F.sum("revenue").alias("sales"))
    )
    return with_share(sales, [], "sales", "total_sales")


def route_carrier_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each carrier's share of revenue by route and departure month."""
    facts = open_star(spark, source).facts().filter(has_route())
    market_keys = ["departure_month", *ROUTE_COLUMNS]
    facts_with_month = facts.withColumn(
        "departure_month", trunc("departure_ts", "month")
    )
    totals = _revenue_by(facts_with_month, *market_keys, "carrier_id")
    return with_share(totals, market_keys, "revenue", "route_revenue")


def _revenue_by(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.sum("amount").alias("revenue"))


def _with_centered_mean(totals: DataFrame, units_per_day: int) -> DataFrame:
    """Add a centered seven-day ``revenue`` average per carrier, ordered by integer ``moment``."""
    radius = DAYS_EACH_SIDE * units_per_day
    week_total = sliding_sum(col("revenue"), ["carrier_id"], "moment", -radius, radius)
    n_averaged = sliding_sum(lit(1), ["carrier_id"], "moment", -radius, radius)
    return totals.withColumns(
        {"week_total": week_total, "n_averaged": n_averaged}
    ).withColumn(
        "centered_avg_7d", rounded_quotient(col("week_total"), col("n_averaged"), 2)
    )

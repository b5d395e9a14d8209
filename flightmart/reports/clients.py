"""Reports on client booking activity and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    months_between,
    struct,
    trunc,
)

from flightmart.model.source import BOOKINGS
from flightmart.model.star import DIM_AIRPORT
from flightmart.operators.ordered import OrderedGroups, running_max, total
from flightmart.operators.ranking import top_with_ties
from flightmart.operators.windows import with_share
from flightmart.plans.star import open_star
from flightmart.sources.source import Source


def client_cumulative(
    spark: SparkSession,
    source: str,
    clients: Sequence[int] = (1, 2, 3),
    pax_over: int = 7,
    female_over: int = 5,
) -> DataFrame:
    """Compute totals per booking month and cumulative passenger counts for the given clients.

    Includes only bookings with more than ``pax_over`` passengers, more than ``female_over`` female
    passengers and a booking timestamp in the calendar. Months are 1 to 12, regardless of year.
    """
    star = open_star(spark, source)
    facts = star.facts().filter(
        col("client_id").isin(list(clients))
        & (col("pax") > pax_over)
        & (col("pax_female") > female_over)
    )
    cumulative_window = Window.partitionBy("client_id").orderBy("month")
    return (
        star.with_calendar(facts, "booking_ts", {"month": "month"})
        .filter(col("month").isNotNull())
        .groupBy("client_id", "month")
        .agg(F.sum("amount").alias("amount"), F.sum("pax").alias("pax_in_month"))
        .withColumn("pax_to_date", F.sum("pax_in_month").over(cumulative_window))
    )


def client_top_city(spark: SparkSession, source: str) -> DataFrame:
    """Return each client's top arrival city by spend, including ties, with its share of spend."""
    star = open_star(spark, source)
    spend = (
        star.facts()
        .join(star.dimension(DIM_AIRPORT), col("dest_id") == col("airport_id"))
        .groupBy("client_id", "city")
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("n_cities", count("*").over(Window.partitionBy("client_id")))
    )
    shares = with_share(spend, ["client_id"], "revenue", "client_revenue").drop(
        "client_revenue"
    )
    return top_with_ties(shares, ["client_id"], "revenue")


def client_running_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each booking with its per-client sequence number and running totals.

    Reads the source tables. High-volume clients such as agencies are split across many tasks.
    """
    order_by = ["booking_ts", "booking_id"]
    amount, pax = col("amount"), col("pax")
    bookings = (
        Source(spark, source)
        .read(BOOKINGS)
        .filter(col("client_id").isNotNull())
        .select("client_id", *order_by, amount, pax)
    )
    history = OrderedGroups(bookings, ["client_id"], order_by).before(
        bookings,
        n_before=total(lit(1)),
        amount_before=total(amount),
        pax_before=total(pax),
        previous=running_max(struct(*order_by, amount)),
    )
    return history.select(
        "booking_id",
        "client_id",
        (col("n_before") + 1).alias("booking_no"),
        (col("amount_before") + amount).alias("amount_to_date"),
        (col("pax_before") + pax).alias("pax_to_date"),
        coalesce(amount - col("previous.amount"), lit(0)).alias("amount_delta"),
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for client cohorts defined by first booking month.

    Reads the source tables. Bookings are pre-aggregated to one row per client and month.
    """
    active_months = (
        Source(spark, source)
        .read(BOOKINGS)
        .filter(col("client_id").isNotNull())
        .groupBy("client_id", trunc("booking_ts", "month").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("n_clients"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", first("n_clients").over(cohort_window))
        .withColumn("retention", col("n_clients") / col("cohort_size"))
    )

"""Subtotals at every level of the time hierarchy, with exact distinct client counts.

Distinct counts are not additive across levels, but flags on a client's first day in each period
are. Computing those flags once replaces eight distinct counts over all facts with daily sums.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    get,
    grouping,
    lag,
    lit,
    month,
    trunc,
    when,
    year,
)

from flightmart.plans.star import open_star

# Coarsest first: the level at index n is identified by the first n date parts.
TIME_LEVELS = ["all", "year", "month", "day"]
DATE_PARTS = ["year", "month", "day_of_month"]
ADDITIVE_MEASURES = ["n_bookings", "revenue", "pax_total"]


def revenue_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Roll up bookings, revenue, passengers and distinct clients by departure date.

    Returns daily, monthly, yearly and all-time totals, both per carrier and across all carriers.
    """
    daily_totals = _daily_totals(open_star(spark, source).facts())
    periods = [DATE_PARTS[:n] for n in range(len(TIME_LEVELS))]
    grouping_sets = [*periods, *([*period, "carrier_id"] for period in periods)]
    level_index = sum(1 - grouping(part) for part in DATE_PARTS)
    all_carriers = grouping("carrier_id") == 1
    overall_clients, carrier_clients = (
        get(array(*(F.sum(f"{scope}_{name}") for name in TIME_LEVELS)), level_index)
        for scope in ("overall", "carrier")
    )
    totals = daily_totals.groupingSets(grouping_sets, *DATE_PARTS, "carrier_id").agg(
        get(lit(TIME_LEVELS), level_index).alias("time_level"),
        all_carriers.alias("all_carriers"),
        *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        when(all_carriers, overall_clients)
        .otherwise(carrier_clients)
        .alias("n_clients"),
    )
    keys = ["time_level", *DATE_PARTS, "all_carriers", "carrier_id"]
    return totals.select(*keys, *ADDITIVE_MEASURES, "n_clients")


def _daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate additive measures and first-seen client counts per carrier and day.

    ``overall_<level>`` counts clients first seen in the period across all carriers, and
    ``carrier_<level>`` those first seen for this carrier. Pre-aggregating limits the windows to one
    row per client, carrier and day, regardless of booking volume.
    """
    date = col("departure_ts").cast("date").alias("date")
    client_days = facts.groupBy("client_id", "carrier_id", date).agg(
        count("*").alias("n_bookings"),
        F.sum("amount").alias("revenue"),
        F.sum("pax").alias("pax_total"),
    )
    windows = {
        "overall": Window.partitionBy("client_id").orderBy("date", "carrier_id"),
        "carrier": Window.partitionBy("client_id", "carrier_id").orderBy("date"),
    }
    for scope, window in windows.items():
        client_days = client_days.withColumn(
            f"{scope}_previous", lag("date").over(window)
        )
    return client_days.groupBy("carrier_id", "date").agg(
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day_of_month"),
        *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        *(
            count_if(_is_new_period(col(f"{scope}_previous"), level)).alias(
                f"{scope}_{level}"
            )
            for scope in windows
            for level in TIME_LEVELS
        ),
    )


def _is_new_period(previous_date: Column, level: str) -> Column:
    """Check whether ``previous_date`` is null or falls in a different period from ``date``."""
    if level == "all":
        return previous_date.isNull()
    if level == "day":
        return ~previous_date.eqNullSafe(col("date"))
    return ~trunc(previous_date, level).eqNullSafe(trunc("date", level))

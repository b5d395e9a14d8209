"""Booking lookups, counts and summary statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, when

from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.times import MINUTE, elapsed, within
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.star import DIM_CARRIER
from flightmart.plans.flights import with_flight
from flightmart.plans.star import open_star
from flightmart.sources.source import Source


def find_bookings(
    spark: SparkSession,
    source: str,
    client_id: int = 1,
    flight_id: int = 2,
    cabin_id: int = 1,
    amount: int = 6000,
    payment_id: int = 1,
) -> DataFrame:
    """Return the facts that match all five values, to look up a booking without its id."""
    facts = open_star(spark, source).facts()
    return facts.filter(
        (col("client_id") == client_id)
        & (col("flight_id") == flight_id)
        & (col("cabin_id") == cabin_id)
        & (col("amount") == amount)
        & (col("payment_id") == payment_id)
    )


def carrier_period_count(
    spark: SparkSession,
    source: str,
    carrier: str = "HA",
    start: str = "2015-01-01",
    end: str = "2015-01-31",
) -> DataFrame:
    """Count a carrier's bookings that depart between the ``start`` and ``end`` timestamps."""
    facts = open_star(spark, source).facts()
    condition = (col("carrier_id") == carrier) & within(col("departure_ts"), start, end)
    return facts.filter(condition).agg(count("booking_ts").alias("n_bookings"))


def distance_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Return the min and max booked distance per carrier name, with first and last booking times.

    Facts are pre-aggregated by distance, so the booking times cover all facts tied at each extreme.
    """
    star = open_star(spark, source)
    per_distance = (
        star.facts("distance")
        .groupBy("carrier_id", "distance")
        .agg(F.min("booking_ts").alias("first"), F.max("booking_ts").alias("last"))
        .join(star.dimension(DIM_CARRIER), "carrier_id")
        .groupBy("carrier_name", "distance")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return per_distance.groupBy("carrier_name").agg(
        min_by("first", "distance").alias("first_booking_shortest"),
        max_by("first", "distance").alias("first_booking_longest"),
        F.min("distance").alias("min_distance"),
        min_by("last", "distance").alias("last_booking_shortest"),
        max_by("last", "distance").alias("last_booking_longest"),
        F.max("distance").alias("max_distance"),
    )


def booking_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles of booking lead time in minutes, per carrier and cabin.

    Reads the source tables. Percentiles are computed from a histogram with one-minute bins, whose
    size depends on the range of lead times rather than the number of bookings.
    """
    inputs = Source(spark, source)
    group_keys = ["carrier_id", "cabin_id"]
    booking_ts = col("booking_ts")
    departure_ts = col("departure_ts")
    histogram = (
        with_flight(inputs.read(BOOKINGS), inputs.read(FLIGHTS))
        .groupBy(
            *group_keys,
            when(
                booking_ts <= departure_ts, elapsed(booking_ts, departure_ts, MINUTE)
            ).alias("lead"),
        )
        .agg(count("*").alias("n"))
    )
    lead_time = col("lead")
    window = Window.partitionBy(*group_keys)
    n_leads = F.sum(when(lead_time.isNotNull(), col("n")))
    cumulative = histogram.withColumns(
        {
            "n_up_to": n_leads.over(window.orderBy(lead_time)),
            "n_leads": n_leads.over(window),
        }
    )
    return cumulative.groupBy(group_keys).agg(
        F.sum("n").alias("n_bookings"),
        sum_or_zero(when(lead_time.isNull(), col("n"))).alias("n_after_departure"),
        *(
            F.min(
                when(col("n_up_to") * 100 >= col("n_leads") * percentile, lead_time)
            ).alias(name)
            for name, percentile in (("median_minutes", 50), ("p90_minutes", 90))
        ),
        F.max(lead_time).alias("max_minutes"),
    )

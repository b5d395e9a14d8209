"""Passenger volume and seat utilization reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    day,
    lag,
    lit,
    struct,
    try_divide,
)

from flightmart.functions.times import truncate_to_day, in_month
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.operators.ordered import OrderedGroups, running_max, total
from flightmart.plans.flights import ROUTE_COLUMNS, is_cancelled, with_booked_totals
from flightmart.plans.star import open_star
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source

# Label expected by report consumers: "passengers per day" in Romanian.
PAX_DELTA_LABEL = "Pasageri pe zi"


def pax_delta(
    spark: SparkSession,
    source: str,
    year: int = 2015,
    month: int = 1,
    last_day: int = 15,
    by_day: bool = False,
) -> DataFrame:
    """Return passenger totals and deltas per departure time, up to ``last_day`` of a month.

    Only timestamps in the calendar are included, which bounds the unpartitioned window to one row
    per minute of the month. Set ``by_day`` to aggregate to one row per day.
    """
    star = open_star(spark, source)
    departure = col("departure_ts")
    pax = col("pax_total")
    facts = star.facts().filter(
        in_month(departure, year, month) & (day(departure) <= last_day)
    )
    facts = star.on_calendar(facts, "departure_ts")
    if by_day:
        facts = facts.withColumn("departure_ts", truncate_to_day(departure))
    delta = coalesce(pax - lag(pax).over(Window.orderBy(departure)), lit(0))
    return _pax_per_departure(facts).select(
        lit(PAX_DELTA_LABEL).alias("label"), departure, pax, delta.alias("pax_delta")
    )


def pax_history(spark: SparkSession, source: str) -> DataFrame:
    """Return passenger totals, deltas and running totals for every departure time."""
    totals = materialize(_pax_per_departure(open_star(spark, source).facts()))
    pax = col("pax_total")
    history = OrderedGroups(totals, [], ["departure_ts"]).before(
        totals, previous=running_max(struct("departure_ts", pax)), pax_before=total(pax)
    )
    return history.select(
        "departure_ts",
        pax,
        col("previous.departure_ts").alias("previous_ts"),
        coalesce(pax - col("previous.pax_total"), lit(0)).alias("pax_delta"),
        (col("pax_before") + pax).alias("pax_to_date"),
    )


def route_load_factor(spark: SparkSession, source: str) -> DataFrame:
    """Return the load factor and revenue per seat mile by carrier and route.

    Excludes cancelled flights. Reads the source tables so unbooked flights count towards capacity.
    """
    inputs = Source(spark, source)
    operated_flights = inputs.read(FLIGHTS).filter(~is_cancelled())
    seats = F.sum("seats")
    pax = F.sum("booked_pax")
    revenue = F.sum("booked_amount")
    seat_miles = F.sum(col("seats").cast("bigint") * col("distance"))
    return (
        with_booked_totals(operated_flights, inputs.read(BOOKINGS))
        .groupBy("carrier_id", *ROUTE_COLUMNS)
        .agg(
            count("*").alias("n_flights"),
            seats.alias("seats_total"),
            pax.alias("pax_total"),
            revenue.alias("revenue"),
            try_divide(pax, seats).alias("load_factor"),
            try_divide(revenue, seat_miles).alias("revenue_per_seat_mile"),
        )
    )


def unbooked_flights(spark: SparkSession, source: str) -> DataFrame:
    """Return flights that have no bookings. Reads the source tables."""
    inputs = Source(spark, source)
    booked_flight_ids = inputs.read(BOOKINGS).select("flight_id").distinct()
    return (
        inputs.read(FLIGHTS)
        .join(booked_flight_ids, "flight_id", "left_anti")
        .select(
            "flight_id",
            "carrier_id",
            *ROUTE_COLUMNS,
            "departure_ts",
            "seats",
            "cancelled"
        )
    )


def _pax_per_departure(facts: DataFrame) -> DataFrame:
    return facts.groupBy("departure_ts").agg(F.sum("pax").alias("pax_total"))

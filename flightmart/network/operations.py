"""Operational metrics for airborne traffic, aircraft turnarounds and hub connections."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from flightmart.functions.times import MICROSECOND, MINUTE, elapsed, timestamp
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.operators.joins import union_all
from flightmart.operators.ordered import OrderedGroups, running_max, total
from flightmart.plans.calendar import CALENDAR_YEAR, generate_minute_calendar
from flightmart.plans.flights import (
    ROUTE_COLUMNS,
    has_route,
    is_cancelled,
    with_booked_totals,
)
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source


def airborne_per_minute(
    spark: SparkSession, source: str, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Count airborne flights and their booked passengers at each minute boundary of a year.

    Each flight emits a positive delta at departure and a negative delta at arrival, so this needs
    only two rows per flight and a running sum, regardless of flight duration.
    """
    reader = Source(spark, source)
    start = timestamp(datetime(year, 1, 1))
    end = timestamp(datetime(year + 1, 1, 1))
    departure_ts = col("departure_ts")
    arrival_ts = col("arrival_ts")
    flights = reader.read(FLIGHTS).filter(
        ~is_cancelled()
        & (departure_ts < arrival_ts)
        & (departure_ts < end)
        & (arrival_ts > start)
    )

    def delta(ts: Column, sign: int) -> Column:
        minute_offset = elapsed(
            start, greatest(ts, start) + (MINUTE - MICROSECOND), MINUTE
        )
        first_minute_affected = start + minute_offset * lit(MINUTE)
        return struct(first_minute_affected.alias("time_id"), lit(sign).alias("sign"))

    deltas = materialize(
        with_booked_totals(flights, reader.read(BOOKINGS))
        .select(
            "booked_pax", inline(array(delta(departure_ts, 1), delta(arrival_ts, -1)))
        )
        .withColumn("pax", col("sign") * col("booked_pax"))
        .groupBy("time_id")
        .agg(F.sum("sign").alias("flights"), F.sum("pax").alias("pax"))
    )
    minutes = generate_minute_calendar(spark, year).select(
        "time_id", lit(True).alias("is_reading")
    )
    timeline = union_all([minutes, deltas.withColumn("is_reading", lit(False))])
    return (
        OrderedGroups(minutes, [], ["time_id", "is_reading"])
        .before(timeline, n_flights=total(col("flights")), pax_total=total(col("pax")))
        .filter("is_reading")
        .select("time_id", "n_flights", "pax_total")
    )


def aircraft_turnarounds(spark: SparkSession, source: str) -> DataFrame:
    """Compute ground time, schedule overlaps and route breaks between each aircraft's legs.

    ``is_overlap`` flags a leg that departs before an earlier one has arrived. ``chain_no``
    increments whenever a leg's origin does not match the previous leg's destination.
    """
    order_cols = ["departure_ts", "flight_id"]
    departure_ts = col("departure_ts")
    legs = (
        Source(spark, source)
        .read(FLIGHTS)
        .filter(~is_cancelled() & col("aircraft_id").isNotNull())
        .select("aircraft_id", *order_cols, "arrival_ts", *ROUTE_COLUMNS)
    )
    rotations = OrderedGroups(legs, ["aircraft_id"], order_cols)
    continues_chain = col("origin_id") == col("previous.dest_id")
    legs_with_previous = rotations.before(
        legs,
        previous=running_max(struct(*order_cols, "arrival_ts", "dest_id")),
        busy_until=running_max(col("arrival_ts")),
    ).withColumn("starts_chain", when(continues_chain, 0).otherwise(1))
    return rotations.before(
        legs_with_previous, chains_before=total(col("starts_chain"))
    ).select(
        "flight_id",
        "aircraft_id",
        col("previous.flight_id").alias("previous_flight_id"),
        elapsed(col("previous.arrival_ts"), departure_ts, MINUTE).alias(
            "ground_minutes"
        ),
        coalesce(col("busy_until") > departure_ts, lit(False)).alias("is_overlap"),
        (col("chains_before") + col("starts_chain")).alias("chain_no"),
    )


def hub_connections(
    spark: SparkSession, source: str, min_minutes: int = 45, max_minutes: int = 240
) -> DataFrame:
    """Count arrivals, onward connections and unconnected arrivals per airport and day.

    A connection departs ``min_minutes`` to ``max_minutes`` after an arrival and does not return to
    that arrival's origin. To avoid a self-join, departures in a window are computed as the running
    count at its end minus the running count before its start. Running counts also spread a busy
    airport across many tasks.
    """
    flights = Source(spark, source).read(FLIGHTS).filter(~is_cancelled() & has_route())
    key_cols = ["airport_id", "other_end", "ts"]
    departures = flights.groupBy("origin_id", "dest_id", "departure_ts").count()
    arrivals = flights.groupBy("dest_id", "origin_id", "arrival_ts").count()
    # Timestamp ties sort as window start (-1), departures (0), window end (1).
    window_bounds = [
        struct(
            (col("ts") + timedelta(minutes=minutes)).alias("at"),
            lit(sign).alias("sign"),
        )
        for minutes, sign in ((min_minutes, -1), (max_minutes, 1))
    ]
    windows = arrivals.toDF(*key_cols, "arrivals").select(
        "*", inline(array(window_bounds))
    )
    departure_events = departures.toDF("airport_id", "other_end", "at", "leaving")
    events = materialize(
        union_all([windows, departure_events.withColumn("sign", lit(0))])
    )

    def count_departures_at_bounds(group_cols: list[str], weight: int) -> DataFrame:
        timeline = OrderedGroups(events, group_cols, ["at", "sign"])
        counts = timeline.before(events, so_far=total(col("leaving"))).filter(
            "sign != 0"
        )
        return counts.select(
            *key_cols, "arrivals", expr(f"{weight} * sign * so_far AS onward")
        )

    n_arrivals = col("arrivals")
    return (
        count_departures_at_bounds(["airport_id"], 1)
        .union(count_departures_at_bounds(["airport_id", "other_end"], -1))
        .groupBy(*key_cols, "arrivals")
        .agg(F.sum("onward").alias("onward"))
        .groupBy("airport_id", col("ts").cast("date").alias("arrival_date"))
        .agg(
            F.sum(n_arrivals).alias("n_arrivals"),
            F.sum(n_arrivals * col("onward")).alias("n_connections"),
            F.sum(when(col("onward") == 0, n_arrivals).otherwise(0)).alias(
                "n_unconnected"
            ),
        )
    )

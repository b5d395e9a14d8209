"""Alternative flights and passenger rebooking after cancellations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from flightmart.functions.times import MINUTE, elapsed
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.operators.allocation import allocate_first_fit
from flightmart.operators.joins import aggregate_isolated
from flightmart.operators.ordered import OrderedGroups, running_min
from flightmart.plans.flights import (
    ROUTE_COLUMNS,
    has_route,
    is_cancelled,
    with_booked_totals,
    with_flight,
)
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source


def next_flights(spark: SparkSession, source: str) -> DataFrame:
    """Return stranded passengers and the next flown same-route flight for each cancellation."""
    reader = Source(spark, source)
    flights = reader.read(FLIGHTS).select(
        *ROUTE_COLUMNS,
        "departure_ts",
        is_cancelled().alias("is_cancelled"),
        "flight_id"
    )
    candidate = when(
        ~col("is_cancelled") & has_route(), struct("departure_ts", "flight_id")
    )
    # Flown flights sort first on departure time ties, so the next flight departs strictly later.
    cancelled_flights = (
        OrderedGroups(
            flights, ROUTE_COLUMNS, ["departure_ts", "is_cancelled", "flight_id"]
        )
        .after(flights, next=running_min(candidate))
        .filter("is_cancelled")
    )
    affected = with_flight(
        reader.read(BOOKINGS), flights.filter("is_cancelled"), "left_semi"
    )
    stranded_pax = aggregate_isolated(
        affected, ["flight_id"], F.sum("pax").alias("pax")
    )
    return cancelled_flights.join(stranded_pax, "flight_id", "left").select(
        "flight_id",
        zeroifnull("pax").alias("pax_stranded"),
        col("next.flight_id").alias("next_flight_id"),
        elapsed(col("departure_ts"), col("next.departure_ts"), MINUTE).alias(
            "wait_minutes"
        ),
    )


def rebook_parties(
    spark: SparkSession, source: str, within_hours: int = 48
) -> DataFrame:
    """Rebook parties from cancelled flights onto later same-route flights with available seats.

    Parties are processed in order of original departure, booking time and booking id. Each is
    assigned the earliest flight within ``within_hours`` that can seat the whole party;
    ``new_flight_id`` is null if there is none.
    """
    reader = Source(spark, source)
    bookings = reader.read(BOOKINGS)
    flights = reader.read(FLIGHTS)
    affected = materialize(
        with_flight(bookings, flights.filter(is_cancelled())).select(
            *ROUTE_COLUMNS,
            "booking_id",
            "departure_ts",
            "pax",
            "booking_ts",
            "flight_id"
        )
    )
    parties = affected.filter(has_route() & (col("pax") > 0)).drop("flight_id")
    available_seats = col("seats") - col("booked_pax")
    available_flights = (
        with_booked_totals(flights.filter(~is_cancelled() & has_route()), bookings)
        .filter(available_seats > 0)
        .select(*ROUTE_COLUMNS, "flight_id", "departure_ts", available_seats)
    )
    allocations = allocate_first_fit(
        demands=parties.toDF(*ROUTE_COLUMNS, "id", "time", "quantity", "priority"),
        supplies=available_flights.toDF(*ROUTE_COLUMNS, "id", "time", "quantity"),
        by=ROUTE_COLUMNS,
        reach=timedelta(hours=within_hours),
    )
    return affected.select("booking_id", col("flight_id").alias("old_flight_id")).join(
        allocations.toDF("booking_id", "new_flight_id"), "booking_id", "left"
    )

"""Cross-column plausibility checks that the declared constraints do not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from flightmart.functions.times import MINUTE, elapsed
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.operators.rules import any_flag_set, set_flag_names
from flightmart.plans.flights import with_booked_totals
from flightmart.sources.source import Source


def implausible_flights(
    spark: SparkSession, source: str, slack_minutes: int = 30
) -> DataFrame:
    """Find flights with implausible values, along with their booked passengers and amount.

    These flights load without errors but distort the network and load factor reports. Returns one
    row per flight and ``finding``. The stored duration may differ from the time between departure
    and arrival by up to ``slack_minutes``.
    """
    inputs = Source(spark, source)
    departure_ts = col("departure_ts")
    arrival_ts = col("arrival_ts")
    duration_diff = F.abs(elapsed(departure_ts, arrival_ts, MINUTE) - col("duration"))
    flags = {
        "arrival_not_after_departure": arrival_ts <= departure_ts,
        "duration_differs_from_times": (arrival_ts > departure_ts)
        & (duration_diff > slack_minutes),
        "origin_is_destination": (col("origin_id") == col("dest_id")).eqNullSafe(True),
        "no_seats": col("seats") <= 0,
        "no_distance": col("distance") <= 0,
    }
    flagged_flights = inputs.read(FLIGHTS).filter(any_flag_set(flags))
    finding = explode(set_flag_names(flags)).alias("finding")
    return with_booked_totals(flagged_flights, inputs.read(BOOKINGS)).select(
        "flight_id", finding, "booked_pax", "booked_amount"
    )

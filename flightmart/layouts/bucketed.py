"""Bucketed joins of bookings to flights that shuffle only once, at write time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightmart.model.source import BOOKING_INSERTS, BOOKINGS
from flightmart.model.star import FACT_BOOKING, SCHEDULE_COLUMNS
from flightmart.operators.joins import union_all, anti_join
from flightmart.operators.ranking import deduplicate_by_key
from flightmart.plans.buckets import FlightBuckets
from flightmart.plans.flights import with_flight
from flightmart.sources.source import Source
from flightmart.sources.store import Store


def build_flight_buckets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write identically bucketed copies of bookings and flights, and return the joined facts.

    If ``target`` is the same as ``source``, reports and loads on that source use the bucketed
    copies until the export changes.
    """
    buckets = FlightBuckets(Store(spark, target))
    buckets.build(Source(spark, source), n_buckets)
    return buckets.facts().select(FACT_BOOKING.columns)


def look_up_flights(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Look up the carrier, times and airports for exported bookings and new ones in the insert log.

    Only the logged bookings are shuffled, to match the bucketing of the flights. ``has_flight`` is
    false for bookings with no matching flight, which cannot be loaded into the star schema.
    """
    inputs = Source(spark, source)
    buckets = FlightBuckets(Store(spark, target))
    if not buckets.is_current(inputs):
        buckets.build(inputs)
    inserts = inputs.read(BOOKING_INSERTS).select("booking_id", "flight_id")
    new_bookings = deduplicate_by_key(
        anti_join(inserts, inputs.read(BOOKINGS), "booking_id"), "booking_id"
    )
    joined_dfs = {
        False: buckets.bookings(),
        True: with_flight(new_bookings, buckets.flights(), "left", inserts),
    }
    has_flight = col("found").isNotNull().alias("has_flight")
    return union_all(
        df.withColumn("logged", lit(is_logged)) for is_logged, df in joined_dfs.items()
    ).select("booking_id", "logged", "flight_id", has_flight, *SCHEDULE_COLUMNS)

"""Airport connectivity metrics: shortest paths, earliest arrivals and PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmart.model.source import AIRPORTS, BOOKINGS, FLIGHTS
from flightmart.operators.pagerank import pagerank
from flightmart.operators.paths import find_earliest_arrivals, find_shortest_paths
from flightmart.plans.flights import ROUTE_COLUMNS, has_route, is_cancelled, with_flight
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source


def fewest_legs(spark: SparkSession, source: str) -> DataFrame:
    """Return the minimum number of legs for each reachable airport pair, per carrier.

    Flight times are ignored. ``total_distance`` is the shortest distance among minimum-leg paths.
    """
    legs = _get_flown_legs(Source(spark, source)).filter(col("carrier_id").isNotNull())
    paths = find_shortest_paths(
        legs.withColumnRenamed("distance", "length"), ["carrier_id"]
    )
    return paths.toDF("carrier_id", *ROUTE_COLUMNS, "n_legs", "total_distance")


def earliest_arrivals(
    spark: SparkSession,
    source: str,
    start: str = "2015-02-01",
    transfer_minutes: int = 45,
) -> DataFrame:
    """Return the earliest scheduled arrival per airport pair, departing at or after ``start``.

    A journey may have any number of legs on any carriers. ``earliest_direct`` allows only one leg.
    """
    legs = (
        _get_flown_legs(Source(spark, source))
        .withColumnsRenamed({"departure_ts": "departs", "arrival_ts": "arrives"})
        .filter(col("arrives") > col("departs"))
    )
    journeys = find_earliest_arrivals(legs, start, timedelta(minutes=transfer_minutes))
    return journeys.toDF(*ROUTE_COLUMNS, "earliest_arrival", "earliest_direct")


def airport_rank(spark: SparkSession, source: str, damping: float = 0.85) -> DataFrame:
    """Return outbound and inbound booked passengers and passenger-weighted PageRank per airport."""
    reader = Source(spark, source)
    airports = reader.read(AIRPORTS).select(col("airport_id").alias("node"))
    edges = materialize(
        with_flight(reader.read(BOOKINGS), _get_flown_legs(reader))
        .filter((col("pax") > 0) & (col("src") != col("dst")))
        .groupBy("src", "dst")
        .agg(F.sum("pax").alias("weight"))
        .join(airports.toDF("src"), "src")
        .join(airports.toDF("dst"), "dst")
    )
    ranks = pagerank(airports, edges, damping)
    for node_col, pax_col in (("src", "pax_out"), ("dst", "pax_in")):
        traffic = edges.groupBy(col(node_col).alias("node")).agg(
            F.sum("weight").alias(pax_col)
        )
        ranks = ranks.join(traffic, "node", "left").fillna(0, [pax_col])
    return ranks.select(col("node").alias("airport_id"), "pax_out", "pax_in", "score")


def _get_flown_legs(reader: Source) -> DataFrame:
    flown_legs = reader.read(FLIGHTS).filter(~is_cancelled() & has_route())
    return flown_legs.withColumnsRenamed({"origin_id": "src", "dest_id": "dst"})

"""Client segmentation and destination recommendations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
)

from flightmart.functions.times import timestamp
from flightmart.model.source import BOOKINGS, CARD_PAYMENT_ID, FLIGHTS
from flightmart.operators.joins import union_all
from flightmart.plans.flights import with_flight
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source

# Weight of the global popularity prior, as a number of clients. Smooths scores for small groups.
PRIOR_CLIENTS = 10


def segment_clients(spark: SparkSession, source: str, n_segments: int = 4) -> DataFrame:
    """Segment clients by party size, lead time and share of card payments.

    Runs k-means on the three features, each scaled to unit variance.
    """
    inputs = Source(spark, source)
    features = {
        "mean_pax": col("pax"),
        "mean_lead_days": datediff("departure_ts", "booking_ts"),
        "card_share": col("payment_id").eqNullSafe(CARD_PAYMENT_ID).cast("int"),
    }
    clients = materialize(
        with_flight(inputs.read(BOOKINGS), inputs.read(FLIGHTS))
        .filter(col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            count("*").alias("n_bookings"),
            *(avg(value).alias(name) for name, value in features.items()),
        )
    )
    if clients.select(*features).distinct().limit(2).count() < 2:
        return clients.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(features), outputCol="point").transform(
        clients
    )
    scaled = (
        StandardScaler(inputCol="point", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=n_segments, predictionCol="segment", seed=0, tol=0.01, maxIter=100
    ).fit(scaled)
    return model.transform(scaled).select(*clients.columns, "segment")


def suggest_destinations(
    spark: SparkSession, source: str, cutoff: str = "2015-10-01", n_suggestions: int = 3
) -> DataFrame:
    """Recommend the top-ranked destinations that each client had not booked before ``cutoff``.

    Clients are grouped by favourite destination. Candidates are ranked by popularity within the
    group, falling back to global popularity. For a client who has visited n destinations, the best
    new ones are in the top n + ``n_suggestions`` of those two rankings, so the result is exact
    without scoring every destination for every client.
    """
    inputs = Source(spark, source)
    client_window = Window.partitionBy("client_id")
    favourite = max_by("dest_id", struct("n_bookings", "dest_id")).over(client_window)
    visits = materialize(
        with_flight(inputs.read(BOOKINGS), inputs.read(FLIGHTS))
        .filter(col("client_id").isNotNull() & col("dest_id").isNotNull())
        .filter(col("booking_ts") < timestamp(cutoff))
        .groupBy("client_id", "dest_id")
        .agg(count("*").alias("n_bookings"))
        .select("client_id", "dest_id", favourite.alias("favourite"))
    )
    clients = materialize(
        visits.groupBy("client_id", "favourite").agg(count("*").alias("n_visited"))
    )
    group_and_global_keys = array("favourite", lit(None))
    candidates = (
        clients.withColumn("favourite", explode(group_and_global_keys))
        .withColumn(
            "place", explode(sequence(lit(1), col("n_visited") + n_suggestions))
        )
        .select("client_id", struct("favourite", "place").alias("entry"))
        .join(materialize(_rank_destinations(visits, clients.count())), "entry")
        .drop("entry")
    )
    position = row_number().over(client_window.orderBy(desc("appeal"), "dest_id"))
    return (
        union_all(
            [
                candidates,
                visits.select("client_id", "dest_id", lit(True).alias("visited")),
            ]
        )
        .repartition("client_id")
        .groupBy("client_id", "dest_id")
        .agg(F.max("appeal").alias("appeal"), F.max("visited").alias("visited"))
        .filter(col("visited").isNull())
        .select("client_id", position.alias("position"), "dest_id")
        .filter(col("position") <= n_suggestions)
    )


def _rank_destinations(visits: DataFrame, n_clients: int) -> DataFrame:
    """Rank destinations by ``appeal`` score per group and globally (with a null ``favourite``)."""
    global_scores = visits.groupBy("dest_id").agg(
        (count("*") * PRIOR_CLIENTS / max(n_clients, 1)).alias("appeal")
    )
    group_scores = (
        visits.groupBy("favourite", "dest_id")
        .agg(count("*").alias("n_visitors"))
        .join(global_scores, "dest_id")
        .withColumn("appeal", col("n_visitors") + col("appeal"))
    )
    rank_window = Window.partitionBy("favourite").orderBy(desc("appeal"), "dest_id")
    join_key = struct(
        "favourite", row_number().over(rank_window).cast("bigint").alias("place")
    )
    return union_all([group_scores, global_scores]).select(
        join_key.alias("entry"), "dest_id", "appeal"
    )

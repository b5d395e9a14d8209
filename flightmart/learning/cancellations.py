"""Flight cancellation prediction."""

from math import log, tau

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, count, exp, floor, hour, lit, month, sin

from flightmart.functions.times import timestamp
from flightmart.learning.features import Features, LinearTerm, log_bucket
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.plans.flights import with_booked_totals
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source

# L2 regularization strength. Shrinks rare airports toward the mean and weakens with more data.
PRIOR_STRENGTH = 5.0


def predict_cancellations(
    spark: SparkSession, source: str, cutoff: str = "2015-10-01"
) -> DataFrame:
    """Return the cancellation ``risk`` and booked amount for each flight from ``cutoff`` onward.

    Uses logistic regression on carrier, origin, time of day, season and distance.
    """
    inputs = Source(spark, source)
    flights = inputs.read(FLIGHTS)
    features = _build_flight_features()
    is_before_cutoff = col("departure_ts") < timestamp(cutoff)
    labelled = flights.filter(is_before_cutoff & col("cancelled").isin(0, 1))
    training = materialize(
        features.group(labelled, "cancelled").agg(count("*").alias("n"))
    )
    class_counts = dict(training.groupBy("cancelled").sum("n").collect())
    n_flights = sum(class_counts.values())
    if len(class_counts) == 2:
        regression = LogisticRegression(
            labelCol="cancelled",
            weightCol="n",
            regParam=PRIOR_STRENGTH / n_flights,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        log_odds = features.fit(regression, training)
    else:
        log_odds = LinearTerm(
            lit(log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)))
        )
    scored_flights = log_odds.added_to(flights.filter(~is_before_cutoff), "log_odds")
    risk = (1 / (1 + exp(-col("log_odds")))).alias("risk")
    flights_with_totals = with_booked_totals(scored_flights, inputs.read(BOOKINGS))
    return flights_with_totals.select("flight_id", risk, "booked_amount")


def _build_flight_features() -> Features:
    # Encode the month cyclically so that months unseen in training fall between observed ones.
    month_angle = month("departure_ts") * (tau / 12)
    return Features(
        categories={name: col(name) for name in ("carrier_id", "origin_id")},
        numbers={
            "time_of_day": floor(hour("departure_ts") / 2),
            "season_sin": sin(month_angle),
            "season_cos": cos(month_angle),
            "haul": log_bucket(col("distance"), 2),
        },
    )

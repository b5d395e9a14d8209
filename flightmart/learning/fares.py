"""Booking amount prediction and anomaly detection."""

from math import log

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    when,
)

from flightmart.functions.times import timestamp
from flightmart.learning.features import Features, LinearTerm, log_bucket
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.operators.rules import (
    any_flag_set,
    failed_checks,
    oversized_values,
    set_flag_names,
)
from flightmart.plans.facts import build_facts
from flightmart.plans.flights import with_flight
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source

# Regularization strength: a coefficient supported by this many bookings is shrunk by half.
PRIOR_BOOKINGS = 1.0
# Tail probability threshold for flagging a price's deviation from its prediction as an outlier.
UNUSUAL_PRICE_SHARE = 0.001
# Lower bound on the median relative deviation, in case nearly all prices are predicted exactly.
MIN_TYPICAL_DEVIATION = 0.02


def predict_amounts(
    spark: SparkSession, source: str, cutoff: str = "2015-10-01"
) -> DataFrame:
    """Return ``amount`` and ``predicted_amount`` for bookings made on or after ``cutoff``."""
    inputs = Source(spark, source)
    bookings = with_flight(inputs.read(BOOKINGS), inputs.read(FLIGHTS)).filter(
        _is_priced()
    )
    is_before_cutoff = col("booking_ts") < timestamp(cutoff)
    predictions = with_predicted_amount(
        bookings.filter(~is_before_cutoff), bookings.filter(is_before_cutoff)
    )
    return predictions.select("booking_id", "amount", "predicted_amount")


def score_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score for each booking that passes all validation rules.

    ``score`` sums the surprisal (negative log probability) of the booking's price deviation and of
    each anomaly flag it triggers, based on how often these occur across all bookings.
    ``reasons`` lists the detected anomalies and is null if the booking needs no review.
    """
    inputs = Source(spark, source)
    is_invalid = any_flag_set(failed_checks(BOOKINGS), oversized_values(BOOKINGS))
    facts = build_facts(inputs.read(BOOKINGS).filter(~is_invalid), inputs.read(FLIGHTS))
    anomaly_flags = {
        "party_does_not_add_up": col("pax_female") + col("pax_male") != col("pax"),
        "party_exceeds_seats": col("pax") > col("seats"),
        "booked_after_departure": col("booking_ts") > col("departure_ts"),
    }
    flagged = with_predicted_amount(facts, facts.filter(_is_priced())).withColumns(
        anomaly_flags
    )
    bookings = materialize(
        flagged.select("booking_id", "amount", "predicted_amount", *anomaly_flags)
    )
    deviation = log1p("amount") - log1p("predicted_amount")
    stats = bookings.agg(
        percentile_approx(F.abs(deviation), 0.5, 1000).alias("deviation"),
        *(
            ((count_if(name) + 1) / (count("*") + 2)).alias(name)
            for name in anomaly_flags
        ),
    ).first()

    # Assume absolute deviations are exponential: the tail probability halves with each median.
    median = max(stats["deviation"] or 0.0, MIN_TYPICAL_DEVIATION)
    price_score = F.abs(deviation) * (log(2) / median)
    is_outlier = price_score > -log(UNUSUAL_PRICE_SHARE)
    flag_scores = (
        when(col(name), -log(stats[name])).otherwise(0.0) for name in anomaly_flags
    )
    reasons = {
        "amount_too_high": is_outlier & (deviation > 0),
        "amount_too_low": is_outlier & (deviation < 0),
        **{name: col(name) for name in anomaly_flags},
    }
    return bookings.select(
        "booking_id",
        "amount",
        "predicted_amount",
        sum(flag_scores, price_score).alias("score"),
        array_join(set_flag_names(reasons), ", ").alias("reasons"),
    )


def with_predicted_amount(bookings: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_amount`` to ``bookings`` using a model fitted on ``train_df``.

    Both inputs must already be joined to their flights. The model is a linear regression of the
    log fare per passenger on cabin, carrier, lead time, party size and distance, so the effects
    are multiplicative. Predictions are clipped to the range of fares seen in training.
    """
    distance_bucket = log_bucket(col("distance"), 6)
    features = Features(
        categories={
            "cabin_id": col("cabin_id"),
            "carrier_id": col("carrier_id"),
            "lead": log_bucket(datediff("departure_ts", "booking_ts") + 1, 2),
            "party": log_bucket(col("pax") - 1, 1),
            "haul_band": floor(distance_bucket / 3),
        },
        numbers={"haul": distance_bucket},
    )
    log_fare = avg(F.log(col("amount") / col("pax"))).alias("label")
    grouped_df = materialize(
        features.group(train_df).agg(log_fare, count("*").alias("n"))
    )
    n_bookings, min_label, max_label = grouped_df.agg(
        F.sum("n"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        term = LinearTerm(lit(min_label or 0.0))
    else:
        reg_param = PRIOR_BOOKINGS / n_bookings
        regression = LinearRegression(
            weightCol="n", regParam=reg_param, standardization=False
        )
        term = features.fit(regression, grouped_df)
    fare = exp(least(greatest("log_fare", lit(min_label)), lit(max_label)))
    return term.added_to(bookings, "log_fare").withColumn(
        "predicted_amount", col("pax") * fare
    )


def _is_priced() -> Column:
    return (col("pax") > 0) & (col("amount") > 0)

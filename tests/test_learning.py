"""Tests that the models outperform simple baselines on held-out data without data leakage."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sin

from flightmart import learning
from flightmart.learning.features import Features
from tests.compare import connect_duckdb, collect_row_counts
from tests.tables import parse_ts, make_booking, make_flight, read_rows, write_source


def judge(source, result_df, query):
    """Run ``query`` in DuckDB over the source tables and ``result_df``, returning its only row."""
    with connect_duckdb(source) as connection:
        connection.register("result", result_df.toArrow())
        [row] = connection.sql(query).fetchall()
    return row


def test_cancellation_risk_auc_beats_carrier_rate_baseline(spark, large_sample):
    n_unscored, model_auc, baseline_auc = judge(
        large_sample,
        learning.predict_cancellations(spark, large_sample),
        """
        WITH rates AS (
            SELECT carrier_id AS rated, avg(cancelled) AS rate
            FROM flights WHERE departure_ts < '2015-10-01' GROUP BY ALL
        ),
        ranked AS (
            SELECT cancelled, risk,
                   (percent_rank() OVER by_risk + cume_dist() OVER by_risk) / 2 AS m,
                   (percent_rank() OVER by_rate + cume_dist() OVER by_rate) / 2 AS b
            FROM flights LEFT JOIN result USING (flight_id)
            LEFT JOIN rates ON rated IS NOT DISTINCT FROM carrier_id
            WHERE departure_ts >= '2015-10-01' AND cancelled IN (0, 1)
            WINDOW by_risk AS (ORDER BY risk), by_rate AS (ORDER BY rate)
        )
        SELECT count(*) - count(risk),
               0.5 + avg(m) FILTER (cancelled = 1) - avg(m) FILTER (cancelled = 0),
               0.5 + avg(b) FILTER (cancelled = 1) - avg(b) FILTER (cancelled = 0)
        FROM ranked
        """,
    )
    assert n_unscored == 0
    assert model_auc > baseline_auc + 0.03


def test_amount_predictions_beat_flat_fare_baseline(spark, sample):
    n_unscored, model_error, baseline_error = judge(
        sample,
        learning.predict_amounts(spark, sample),
        """
        WITH priced AS (
            SELECT *, median(amount / pax) FILTER (booking_ts < '2015-10-01') OVER () AS fare
            FROM bookings SEMI JOIN flights USING (flight_id) WHERE pax > 0 AND amount > 0
        )
        SELECT count(*) - count(predicted_amount), median(abs(predicted_amount - amount) / amount),
               median(abs(pax * fare - amount) / amount)
        FROM priced LEFT JOIN result USING (booking_id, amount) WHERE booking_ts >= '2015-10-01'
        """,
    )
    assert n_unscored == 0
    assert model_error <= 0.5 * baseline_error


def test_demand_forecast_beats_year_to_date_mean_baseline(spark, large_sample):
    n_rows, n_carriers, n_wrong_actuals, model_error, baseline_error = judge(
        large_sample,
        learning.forecast_demand(spark, large_sample),
        """
        WITH demand AS (
            SELECT carrier_id, departure_ts::DATE AS departure_date, sum(pax) AS pax
            FROM bookings JOIN flights USING (flight_id) WHERE carrier_id IS NOT NULL GROUP BY ALL
        ),
        means AS (
            SELECT carrier_id, sum(pax) FILTER (departure_date >= '2015-01-01') / 334 AS mean
            FROM demand WHERE departure_date < '2015-12-01' GROUP BY ALL
        )
        SELECT count(*), count(DISTINCT carrier_id), count_if(actual_pax <> coalesce(pax, 0)),
               sum(abs(forecast_pax - actual_pax)), sum(abs(mean - actual_pax))
        FROM means LEFT JOIN result USING (carrier_id)
        LEFT JOIN demand USING (carrier_id, departure_date)
        """,
    )
    assert (n_rows, n_wrong_actuals) == (28 * n_carriers, 0)
    assert model_error <= 0.95 * baseline_error


def test_suggestion_hit_rate_beats_popularity_baseline(spark, large_sample):
    dest_by_flight = {
        row["flight_id"]: row["dest_id"] for row in read_rows(large_sample, "flights")
    }
    train, holdout = {}, {}
    for row in read_rows(large_sample, "bookings"):
        if row["client_id"] is not None and (
            dest := dest_by_flight.get(row["flight_id"])
        ):
            split = train if row["booking_ts"] < parse_ts("2015-10-01") else holdout
            split.setdefault(row["client_id"], set()).add(dest)
    visitor_counts = Counter(dest for visited in train.values() for dest in visited)
    by_popularity = sorted(
        visitor_counts, key=lambda dest: (-visitor_counts[dest], dest)
    )
    suggestions = {client: {} for client in train}
    for client, position, dest in learning.suggest_destinations(
        spark, large_sample
    ).collect():
        suggestions[client][dest] = position

    hits = baseline_hits = 0
    for client, visited in train.items():
        candidates = [dest for dest in by_popularity if dest not in visited]
        assert sorted(suggestions[client].values()) == [1, 2, 3][: len(candidates)]
        assert suggestions[client].keys() <= set(candidates)
        hits += not holdout.get(client, set()).isdisjoint(suggestions[client])
        baseline_hits += not holdout.get(client, set()).isdisjoint(candidates[:3])
    assert hits > 1.15 * baseline_hits


def test_clients_are_assigned_to_nearest_segment_centroid(spark, sample):
    result_df = learning.segment_clients(spark, sample)
    (n_mismatches,) = judge(
        sample,
        result_df,
        """
        SELECT count(*)
        FROM (SELECT client_id, count(*) AS n, avg(pax) AS pax,
                     avg(departure_ts::DATE - booking_ts::DATE) AS lead_days,
                     count(*) FILTER (payment_id = 2) / n AS cards
              FROM bookings JOIN flights USING (flight_id)
              WHERE client_id IS NOT NULL GROUP BY client_id)
        FULL JOIN result USING (client_id)
        WHERE n IS DISTINCT FROM n_bookings
           OR abs(pax - mean_pax) + abs(lead_days - mean_lead_days) + abs(cards - card_share) > 1e-9
        """,
    )
    assert n_mismatches == 0
    clients = (
        result_df.select("segment", "mean_pax", "mean_lead_days", "card_share")
        .toPandas()
        .values
    )
    segments = clients[:, 0]
    scaled_features = clients[:, 1:] / clients[:, 1:].std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_segments = np.linalg.norm(
        scaled_features[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.98


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = random.Random(0)
    normal_bookings = [
        make_booking(
            i, cabin_id=cabin, amount=round(200 * cabin * rng.uniform(0.9, 1.1))
        )
        for i, cabin in enumerate([1, 7] * 200, start=10)
    ]
    # Synthetic anomalies injected for this test.
    anomalies = [
        make_booking(1, amount=20_000),
        make_booking(2, amount=0),
        make_booking(3, amount=200, pax_male=5),
        make_booking(4, amount=200, booking_ts=parse_ts("2015-03-01")),
    ]
    invalid_booking = make_booking(5, pax=11)
    bookings = [*normal_bookings, *anomalies, invalid_booking]
    source = write_source(tmp_path, flights=[make_flight(1)], bookings=bookings)

    rows = (
        learning.score_anomalies(spark, source)
        .orderBy("score", ascending=False)
        .collect()
    )
    reasons = {row.booking_id: row.reasons for row in rows[:4]}
    assert len(rows) == len(normal_bookings) + len(anomalies)
    assert "booked_after_departure" in reasons.pop(4)
    assert reasons == {
        1: "amount_too_high",
        2: "amount_too_low",
        3: "party_does_not_add_up",
    }
    assert all(row.reasons is None for row in rows[4:])


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (learning.predict_cancellations, ["flight_id"], "risk"),
        (learning.predict_amounts, ["booking_id"], "predicted_amount"),
        (learning.forecast_demand, ["carrier_id", "departure_date"], "forecast_pax"),
        (learning.suggest_destinations, ["client_id", "dest_id"], "position"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, tiny_sample, tmp_path, job, key, prediction
):
    cutoff = parse_ts("2015-10-01")
    flights, bookings = (
        read_rows(tiny_sample, name) for name in ("flights", "bookings")
    )
    holdout_flights = {
        row["flight_id"]: row for row in flights if row["departure_ts"] >= cutoff
    }
    for row in holdout_flights.values():
        row["cancelled"] = 1
    for row in bookings:
        if row["booking_ts"] >= cutoff and row["flight_id"] in holdout_flights:
            row["amount"] *= 9
            row["client_id"] = 1
            if job is learning.forecast_demand:
                row["pax"] += 5
    altered_source = write_source(tmp_path, flights=flights, bookings=bookings)

    before, after = (
        {
            row[:-1]: row[-1]
            for row in collect_row_counts(
                job(spark, source, "2015-10-01"), *key, prediction
            )
        }
        for source in (tiny_sample, altered_source)
    )
    assert before and after == pytest.approx(before, rel=1e-6)


@pytest.mark.parametrize("name", learning.__all__)
def test_outputs_are_valid_for_edge_case_minimal_and_empty_inputs(
    spark, awkward, empty, tmp_path, name
):
    job = getattr(learning, name)
    post_cutoff_ts = parse_ts("2015-11-01")
    minimal_source = write_source(
        tmp_path,
        flights=[
            make_flight(1),
            make_flight(2, dest_id="BBB"),
            make_flight(
                3, departure_ts=post_cutoff_ts, carrier_id=None, origin_id="NEW"
            ),
        ],
        bookings=[
            make_booking(1),
            make_booking(2, flight_id=2, client_id=2),
            make_booking(
                3, flight_id=3, booking_ts=post_cutoff_ts, cabin_id=None, client_id=None
            ),
        ],
    )
    assert job(spark, empty).isEmpty()
    for source in (awkward, minimal_source):
        rows = [row.asDict() for row in job(spark, source).drop("reasons").collect()]
        assert rows
        for row in rows:
            assert None not in row.values()
            assert all(
                math.isfinite(value)
                for value in row.values()
                if isinstance(value, float)
            )
            assert 0 <= row.get("risk", 0) <= 1
            assert row.get("predicted_amount", 1) > 0
            assert row.get("forecast_pax", 0) >= 0


def test_high_cardinality_feature_fits_separate_effect_per_category(spark):
    df = spark.range(6000, numPartitions=2).withColumn("label", sin("id"))
    model = Features({"id": col("id")}, {}).fit(LinearRegression(maxIter=10), df)
    max_error_df = model.added_to(df, "fitted").select(
        F.max(F.abs(col("fitted") - col("label")))
    )
    assert max_error_df.first()[0] < 1e-3

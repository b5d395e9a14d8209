"""Test that approximate aggregates stay within their documented error bounds."""

import pytest

from flightmart import etl, reports
from flightmart.jobs import load_expected_sql
from flightmart.model.star import FACT_BOOKING
from flightmart.operators import sketches
from flightmart.reports.estimates import QUANTILES
from tests.compare import connect_duckdb


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def merge_in_two_steps(monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 1)


@pytest.fixture
def exact(source):
    with connect_duckdb(source) as connection:
        connection.sql(f"CREATE TABLE loaded AS {load_expected_sql(etl.load_facts)}")
        yield lambda query: connection.sql(query).fetchall()


def test_fact_profile(spark, source, exact):
    rows = reports.estimate_fact_profile(spark, source).collect()
    assert sorted(row.column_name for row in rows) == sorted(FACT_BOOKING.columns)
    for name, n_rows, n_nulls, estimate in rows:
        [(total, n_non_null, n_distinct)] = exact(
            f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM loaded"
        )
        assert (n_rows, n_nulls) == (total, total - n_non_null)
        assert estimate == pytest.approx(n_distinct, rel=0.05)


def test_destination_clients(spark, source, exact):
    groups = exact("""
        SELECT dest_id, date_trunc('month', departure_ts)::DATE AS month, count(*),
               count(DISTINCT client_id)
        FROM loaded WHERE dest_id IS NOT NULL GROUP BY dest_id, ROLLUP (month)
        """)
    rows = reports.estimate_destination_clients(spark, source).collect()
    assert len(rows) == len(groups)
    assert {row[:2]: row[2:] for row in rows} == {
        (dest, month): (n_bookings, pytest.approx(n_clients, rel=0.05, abs=3))
        for dest, month, n_bookings, n_clients in groups
    }


def test_amount_quantiles(spark, source, exact):
    groups = exact(
        "SELECT carrier_id, cabin_id, list_sort(list(amount)) FROM loaded GROUP BY ALL"
    )
    rows = {
        row[:2]: row
        for row in reports.estimate_amount_quantiles(spark, source).collect()
    }
    assert len(rows) == len(groups)
    for carrier, cabin, amounts in groups:
        row, n = rows[carrier, cabin], len(amounts)
        assert row.n_bookings == n
        assert row.p50_amount <= row.p90_amount <= row.p99_amount
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[name]
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_frequent_clients(spark, source, exact):
    counts = dict(
        exact(
            "SELECT client_id, count(*) FROM bookings WHERE client_id IS NOT NULL GROUP BY ALL"
        )
    )
    total = sum(counts.values())
    rows = reports.estimate_frequent_clients(spark, source).collect()
    assert {row.client_id for row in rows} >= {
        key for key in counts if counts[key] >= total / 200
    }
    for client_id, estimate, n_total in rows:
        assert n_total == total
        assert counts[client_id] >= total / 250
        assert abs(estimate - counts[client_id]) <= total / 1000

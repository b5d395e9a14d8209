"""Tests for report edge cases and for consistent results from a loaded star schema."""

import pytest

from flightmart import etl, reports
from tests.compare import collect_row_counts
from tests.tables import parse_ts, make_booking, make_flight, write_source

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def warehouse(spark, awkward, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("warehouse"))
    etl.load_warehouse(spark, awkward, target)
    return target


def test_subtotals_follow_detail_rows_and_null_carrier_is_distinct_from_grand_total(
    spark, tmp_path
):
    flights = [
        make_flight(1, cancelled=1, carrier_id=None),
        make_flight(2, cancelled=1, departure_ts=parse_ts("2015-02-28")),
        make_flight(3, cancelled=1, departure_ts=parse_ts("2015-02-28 00:01")),
    ]
    bookings = [make_booking(i, flight_id=i, amount=i) for i in (1, 2, 3)]
    source = write_source(tmp_path, flights=flights, bookings=bookings)
    assert reports.refunds(spark, source).collect() == [
        ("UA", "FIRST", 2, 2, 0, 1),
        ("UA", None, 2, 2, 1, 2),
        (None, "FIRST", 1, 2, 0, 3),
        (None, None, 1, 2, 1, 4),
        (None, None, 3, 4, 3, 5),
    ]


def test_moving_average_spans_72_hours_each_side_within_month(spark, tmp_path):
    revenue = {
        "2015-01-31": 999,
        "2015-02-01": 100,
        "2015-02-01 12:00": 200,
        "2015-02-01 12:00:30": 999,
        "2015-02-04": 400,
        "2015-02-04 00:01": 800,
        "2015-02-10": 50,
    }
    bookings = [
        make_booking(i, booking_ts=parse_ts(ts), amount=revenue[ts])
        for i, ts in enumerate(revenue)
    ]
    source = write_source(tmp_path, flights=[make_flight(1)], bookings=bookings)
    rows = reports.moving_revenue(spark, source).orderBy("booking_ts").collect()
    assert [row.centered_avg_7d for row in rows] == [233.33, 375.0, 375.0, 466.67, 50.0]
    daily_rows = (
        reports.moving_revenue(spark, source, by_day=True)
        .orderBy("booking_ts")
        .collect()
    )
    assert [row.centered_avg_7d for row in daily_rows] == [750.0, 750.0, 50.0]


def test_pax_delta_is_relative_to_previous_row(spark, tmp_path):
    pax = {
        "2015-01-01 08:00": 5,
        "2015-01-01 09:00": 8,
        "2015-01-15 23:59": 2,
        "2015-01-16": 9,
    }
    source = write_source(
        tmp_path,
        flights=[make_flight(i, departure_ts=parse_ts(ts)) for i, ts in enumerate(pax)],
        bookings=[
            make_booking(i, flight_id=i, pax=pax[ts]) for i, ts in enumerate(pax)
        ],
    )
    for by_day, expected_deltas in ((False, [0, 3, -6]), (True, [0, -11])):
        rows = (
            reports.pax_delta(spark, source, by_day=by_day)
            .orderBy("departure_ts")
            .collect()
        )
        assert [row.pax_delta for row in rows] == expected_deltas


def test_distance_extremes_cover_all_tied_flights(spark, tmp_path):
    distance_day_pairs = [
        (100, 5),
        (100, 2),
        (100, 7),
        (900, 4),
        (900, 9),
        (900, 3),
        (500, 1),
    ]
    source = write_source(
        tmp_path,
        flights=[
            make_flight(day, distance=distance) for distance, day in distance_day_pairs
        ],
        bookings=[
            make_booking(day, flight_id=day, booking_ts=parse_ts(f"2015-01-0{day}"))
            for _, day in distance_day_pairs
        ],
    )
    [(_, *values)] = reports.distance_extremes(spark, source).collect()
    assert [getattr(value, "day", value) for value in values] == [2, 3, 100, 7, 9, 900]


def test_top_city_groups_airports_by_city_name_and_keeps_ties(spark, tmp_path):
    revenue = {"AAA": 60, "BBB": 40, "CCC": 100, "DDD": 90}
    source = write_source(
        tmp_path,
        flights=[make_flight(i, dest_id=code) for i, code in enumerate(revenue)],
        bookings=[
            make_booking(i, flight_id=i, amount=revenue[code])
            for i, code in enumerate(revenue)
        ],
    )
    top_cities = collect_row_counts(reports.top_city(spark, source), "city", "revenue")
    assert sorted(top_cities) == [("Albany", 100), ("Boston", 100)]


def test_reports_include_facts_once_calendar_covers_their_timestamp(
    spark, tmp_path, target
):
    booking = make_booking(
        1, pax=8, pax_female=6, booking_ts=parse_ts("2014-12-31 10:00")
    )
    source = write_source(tmp_path, flights=[make_flight(1)], bookings=[booking])
    etl.load_warehouse(spark, source, target)
    assert reports.client_cumulative(spark, target).isEmpty()
    etl.extend_calendar(spark, source, target)
    assert reports.client_cumulative(spark, target).collect() == [(1, 12, 100, 8, 8)]

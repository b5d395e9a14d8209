"""Test job boundary conditions on small inputs with hand-calculated expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from flightmart import etl, layouts, network, quality, reports, streaming
from tests.compare import collect_row_counts
from tests.tables import (
    parse_ts,
    make_booking,
    make_flight,
    make_message,
    make_traveler,
    write_source,
)

pytestmark = pytest.mark.side_by_side

NOON = parse_ts("2015-02-10 12:00")
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)
FEBRUARY = date(2015, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_source(tmp_path, **tables))


def assert_rows(result_df, *expected: tuple) -> None:
    assert collect_row_counts(result_df) == Counter(expected)


def make_flight_leg(flight_id: int, route: str, departure_ts=NOON, **values):
    """Build a one-hour flight from the airport initials in ``route``, e.g. "AB" for AAA to BBB."""
    origin, dest = (3 * letter for letter in route)
    return (
        make_flight(
            flight_id, origin_id=origin, dest_id=dest, departure_ts=departure_ts
        )
        | values
    )


def make_calendar_row(time_id, **values):
    date_attributes = {
        "day_of_year": 41,
        "day_of_month": 10,
        "day_of_week": 3,
        "month": 2,
        "year": 2015,
    }
    return (
        date_attributes
        | {"time_id": time_id, "is_weekend": 0, "hour": 12, "minute": 0}
        | values
    )


def test_connections_include_window_bounds_and_exclude_return_flights(run):
    arrival_ts = parse_ts("2015-02-10 22:00")
    layovers = [45 * MINUTE - TICK, 45 * MINUTE, 240 * MINUTE, 240 * MINUTE + TICK]
    flights = [
        make_flight_leg(1, "AB", arrival_ts=arrival_ts),
        make_flight_leg(2, "DB"),
        make_flight_leg(3, "BA", arrival_ts + 60 * MINUTE),
        make_flight_leg(4, "BC", arrival_ts + 60 * MINUTE, cancelled=1),
        *(
            make_flight_leg(5 + i, "BC", arrival_ts + layover, cancelled=None)
            for i, layover in enumerate(layovers)
        ),
    ]
    hub_df = run(network.hub_connections, flights=flights).filter("airport_id = 'BBB'")
    assert_rows(hub_df, ("BBB", date(2015, 2, 10), 2, 2, 1))


def test_airborne_interval_includes_departure_and_excludes_arrival(run):
    flights = [
        make_flight_leg(1, "AB", arrival_ts=NOON + 2 * MINUTE),
        make_flight_leg(2, "AB", NOON + TICK, arrival_ts=NOON + 2 * MINUTE + TICK),
        make_flight_leg(3, "AB", parse_ts("2014-12-31 23:01")),
        make_flight_leg(4, "AB", arrival_ts=NOON - MINUTE),
        make_flight_leg(5, "AB", cancelled=1),
    ]
    airborne_df = run(
        network.airborne_per_minute,
        flights=flights,
        bookings=[make_booking(1), make_booking(2)],
    )
    assert_rows(
        airborne_df.filter("n_flights != 0"),
        (parse_ts("2015-01-01"), 1, 0),
        (NOON, 1, 4),
        (NOON + MINUTE, 2, 4),
        (NOON + 2 * MINUTE, 1, 0),
    )


def test_turnarounds_flag_overlap_with_any_earlier_leg_and_truncate_toward_zero(run):
    flights = [
        make_flight_leg(1, "AB", arrival_ts=NOON + 300 * MINUTE),
        make_flight_leg(2, "BC"),
        make_flight_leg(3, "AB", NOON + 60 * MINUTE - TICK),
        make_flight_leg(4, "BC", NOON + 300 * MINUTE),
    ]
    assert_rows(
        run(network.aircraft_turnarounds, flights=flights).drop("aircraft_id"),
        (1, None, None, False, 1),
        (2, 1, -300, True, 1),
        (3, 2, 0, True, 2),
        (4, 3, 180, False, 2),
    )


def test_next_flight_departs_strictly_later_with_ties_broken_by_lowest_id(run):
    later_ts = NOON + 2 * MINUTE - TICK
    flights = [
        make_flight_leg(1, "AB", cancelled=1),
        make_flight_leg(2, "AB"),
        make_flight_leg(4, "AB", later_ts),
        make_flight_leg(3, "AB", later_ts),
    ]
    flights += [
        make_flight_leg(5, "AB", cancelled=1, dest_id=None),
        make_flight_leg(6, "AB", later_ts, dest_id=None),
    ]
    result_df = run(network.next_flights, flights=flights, bookings=[make_booking(1)])
    assert_rows(result_df, (1, 2, 3, 1), (5, 0, None, None))


def test_fewest_legs_prioritizes_leg_count_over_distance_per_carrier(run):
    flights = [
        make_flight_leg(1, "AB", distance=1),
        make_flight_leg(2, "BC", distance=1),
        make_flight_leg(3, "AC", distance=9),
    ]
    flights += [
        make_flight_leg(4, "CD", distance=5),
        make_flight_leg(5, "CD", distance=2),
        make_flight_leg(6, "DE", carrier_id="HA"),
    ]
    result_df = (
        run(network.fewest_legs, flights=flights)
        .filter("origin_id = 'AAA'")
        .drop("origin_id")
    )
    assert_rows(
        result_df, ("UA", "BBB", 1, 1), ("UA", "CCC", 1, 9), ("UA", "DDD", 2, 11)
    )


def test_delete_preview_counts_each_row_once_and_ignores_unknown_keys(run):
    delete_keys = [
        {"airport_id": "AAA", "carrier_id": "UA", "client_id": 1},
        {"cabin_id": 9},
        {},
    ]
    result_df = run(
        etl.preview_deletes,
        travelers=[make_traveler(1)],
        flights=[make_flight_leg(1, "AA"), make_flight_leg(2, "BC", carrier_id="HA")],
        bookings=[
            make_booking(1),
            make_booking(2, flight_id=2, cabin_id=9),
            make_booking(3, client_id=2),
        ],
        delete_requests=[
            dict(keys, request_id=i, requested_ts=NOON)
            for i, keys in enumerate(delete_keys)
        ],
    )
    assert_rows(result_df, (0, 1, 3, 300), (1, 0, 0, 0), (2, 0, 0, 0))


def test_wide_table_keeps_facts_with_unmatched_keys_and_timestamps(run):
    saturday_flight = make_flight_leg(
        1,
        "AZ",
        parse_ts("2015-02-14 23:30"),
        arrival_ts=parse_ts("2016-01-01"),
        carrier_id=None,
    )
    bookings = [make_booking(1, booking_ts=NOON + TICK, payment_id=9)]
    assert_rows(
        run(etl.export_wide_table, flights=[saturday_flight], bookings=bookings),
        (
            1,
            2,
            100,
            500,
            0,
            None,
            "FIRST",
            None,
            "Albany",
            "GA",
            None,
            None,
            None,
            23,
            1,
            None,
        ),
    )


def test_flight_history_adds_version_only_on_change_with_inclusive_start(run):
    changes = [
        make_message(1, make_flight(1)),
        make_message(2, make_flight(1, seats=7), "2015-12-02"),
        make_message(3, make_flight(1, seats=None), "2015-12-02"),
        make_message(4, make_flight(1, seats=None), "2015-12-03"),
        make_message(5, make_flight(2), "2015-12-02"),
    ]
    feed = [
        make_message(1, make_booking(1)),
        make_message(2, make_booking(2, flight_id=2)),
    ]
    feed += [make_message(3, make_booking(3, amount=None), "2015-12-02")] * 2
    result_df = run(
        etl.build_flight_history,
        flights=[make_flight(1)],
        flight_feed=changes,
        booking_feed=feed,
    )
    assert_rows(
        result_df.select(*result_df.columns[:4], "seats", "n_bookings", "amount_total"),
        (1, 1, None, parse_ts("2015-12-02"), 100, 1, 100),
        (1, 2, parse_ts("2015-12-02"), None, None, 1, 0),
        (2, 1, parse_ts("2015-12-02"), None, 100, 0, 0),
    )


def test_code_normalization_trims_only_spaces_and_converts_empty_to_null(run):
    feed = [
        make_message(
            1, make_flight(1, carrier_id=" ua ", origin_id=" ", dest_id="\tccc")
        )
    ] * 2
    assert_rows(
        run(etl.normalize_flight_codes, flight_feed=feed),
        (1, "UA", None, "\tCCC", 3, 1),
    )


def test_subtotals_count_distinct_clients_and_separate_null_carrier_from_total(run):
    flights = [
        make_flight(1),
        make_flight(2, carrier_id=None, departure_ts=parse_ts("2016-02-10")),
    ]
    bookings = [make_booking(1), make_booking(2, flight_id=2)]
    result_df = run(reports.revenue_subtotals, flights=flights, bookings=bookings)
    assert collect_row_counts(result_df, "time_level") == {
        ("day",): 4,
        ("month",): 4,
        ("year",): 4,
        ("all",): 3,
    }
    assert_rows(
        result_df.filter("time_level = 'all'").select(result_df.columns[4:]),
        (False, "UA", 1, 100, 2, 1),
        (False, None, 1, 100, 2, 1),
        (True, None, 2, 200, 4, 1),
    )


def test_lead_time_percentiles_are_not_interpolated(run):
    bookings = [make_booking(i, booking_ts=NOON - i * MINUTE + TICK) for i in range(11)]
    bookings += [make_booking(20, booking_ts=NOON + TICK, cabin_id=None)]
    result_df = run(
        reports.booking_lead_times,
        flights=[make_flight_leg(1, "AB")],
        bookings=bookings,
    )
    assert_rows(
        result_df, ("UA", 1, 11, 1, 4, 8, 9), ("UA", None, 1, 1, None, None, None)
    )


def test_running_totals_order_simultaneous_bookings_by_id(run):
    bookings = [
        make_booking(2, amount=30),
        make_booking(1),
        make_booking(3, client_id=None),
    ]
    result_df = run(reports.client_running_totals, bookings=bookings)
    assert_rows(result_df, (1, 1, 1, 100, 2, 0), (2, 1, 2, 130, 4, -70))


def test_client_top_city_groups_by_city_name_and_keeps_ties(run):
    flights = [make_flight_leg(i, f"A{dest}") for i, dest in enumerate("ABCD")]
    bookings = [
        make_booking(i, flight_id=i, amount=amount)
        for i, amount in enumerate((2, 1, 3, 1))
    ]
    result_df = run(reports.client_top_city, flights=flights, bookings=bookings)
    assert_rows(result_df, (1, "Albany", 3, 3, 0.428571), (1, "Boston", 3, 3, 0.428571))


def test_cohorts_count_calendar_months_across_years(run):
    year_end_ts = parse_ts("2015-01-01") - TICK
    bookings = [make_booking(i, client_id=i, booking_ts=year_end_ts) for i in (1, 2)]
    result_df = run(
        reports.cohort_retention, bookings=[*bookings, make_booking(3), make_booking(4)]
    )
    assert_rows(
        result_df,
        (date(2014, 12, 1), 0, 2, 200, 2, 1),
        (date(2014, 12, 1), 2, 1, 200, 2, 0.5),
    )


def test_moving_average_spans_three_days_each_side_and_skips_empty_days(run):
    amount_by_day = {"2014-12-30": 1, "2015-01-02 23:59:59": 2, "2015-01-06": 9}
    bookings = [
        make_booking(amount, booking_ts=parse_ts(day), amount=amount)
        for day, amount in amount_by_day.items()
    ]
    result_df = run(
        reports.daily_moving_revenue, flights=[make_flight(1)], bookings=bookings
    )
    assert_rows(
        result_df.drop("carrier_id", "booking_date"),
        (1, 2, 1.5),
        (2, 2, 1.5),
        (9, 1, 9),
    )


def test_passenger_history_preserves_microsecond_precision(run):
    flights = [
        make_flight_leg(1, "AB"),
        make_flight_leg(2, "AB", NOON + TICK, cancelled=1),
    ]
    bookings = [make_booking(1), make_booking(2), make_booking(3, flight_id=2, pax=1)]
    result_df = run(reports.pax_history, flights=flights, bookings=bookings)
    assert_rows(result_df, (NOON, 4, None, 0, 4), (NOON + TICK, 1, NOON, -3, 5))


def test_route_shares_are_directional_and_null_for_zero_revenue(run):
    flights = [
        make_flight_leg(0, "BA"),
        make_flight_leg(1, "AB"),
        make_flight_leg(2, "AB", carrier_id=None),
    ]
    bookings = [make_booking(i, flight_id=i, amount=i) for i in range(3)]
    assert_rows(
        run(reports.route_carrier_share, flights=flights, bookings=bookings),
        (FEBRUARY, "BBB", "AAA", "UA", 0, 0, None),
        (FEBRUARY, "AAA", "BBB", "UA", 1, 3, 0.333333),
        (FEBRUARY, "AAA", "BBB", None, 2, 3, 0.666667),
    )


def test_load_factor_counts_seats_once_and_may_exceed_one(run):
    flights = [
        make_flight_leg(1, "AB", seats=2),
        make_flight_leg(2, "AB", cancelled=1),
        make_flight_leg(3, "BA", seats=0),
    ]
    assert_rows(
        run(
            reports.route_load_factor,
            flights=flights,
            bookings=[make_booking(1), make_booking(2)],
        ),
        ("UA", "AAA", "BBB", 1, 2, 4, 200, 2.0, 0.2),
        ("UA", "BBB", "AAA", 1, 0, 0, 0, None, None),
    )


def test_travelers_on_cancelled_flights_deduplicates_and_ignores_null_status(run):
    result_df = run(
        reports.travelers_on_cancelled_flights,
        travelers=[make_traveler(1), make_traveler(2)],
        flights=[make_flight(1, cancelled=1), make_flight(2, cancelled=None)],
        bookings=[
            make_booking(1, pax=50),
            make_booking(2),
            make_booking(3, client_id=2, flight_id=2),
        ],
    )
    assert_rows(result_df, tuple(make_traveler(1).values()))


def test_unbooked_flights_ignores_bookings_with_null_flight_id(run):
    bookings = [make_booking(1, pax=0), make_booking(2, flight_id=None)]
    result_df = run(
        reports.unbooked_flights,
        flights=[make_flight(1), make_flight(2)],
        bookings=bookings,
    )
    assert_rows(result_df.select("flight_id"), (2,))


def test_identity_groups_link_transitively_by_email_and_phone_ignoring_placeholders(
    run,
):
    travelers = [
        make_traveler(1, email=" KIM@example.test"),
        make_traveler(2, email="kim@example.test", phone="(555) 010-0199"),
        make_traveler(3, phone="5550100199"),
        make_traveler(4),
    ]
    result_df = run(
        reports.identity_groups,
        travelers=travelers,
        bookings=[make_booking(1, client_id=3)],
    )
    assert_rows(result_df, (1, 1, 3, 100), (2, 1, 3, 100), (3, 1, 3, 100), (4, 4, 1, 0))


def test_fact_key_collisions_ignore_amount_and_treat_nulls_as_equal(run):
    bookings = [
        make_booking(1),
        make_booking(2, amount=5),
        make_booking(3, cabin_id=None),
        make_booking(4, cabin_id=2),
    ]
    result_df = run(
        quality.fact_key_violations, flights=[make_flight(1)], bookings=bookings
    )
    assert_rows(result_df.select(result_df.columns[-3:]), (2, False, 1), (1, True, 3))


def test_calendar_attributes_conflict_only_within_same_timestamp(run):
    invalid_rows = [make_calendar_row(NOON, day_of_week=2)] * 2 + [
        make_calendar_row(NOON + TICK, day_of_week=2)
    ]
    result_df = run(quality.calendar_attribute_conflicts, calendar_extras=invalid_rows)
    assert_rows(result_df, (NOON, 3, 2, 2, 1, 1))


def test_calendar_hierarchy_flags_multiple_parents_and_null_timestamps(run):
    rows = [make_calendar_row(NOON, month=3), make_calendar_row(None, year=2016)]
    assert_rows(
        run(quality.calendar_hierarchy_breaks, calendar_extras=rows),
        ("time_id", NOON, None, 2, 2, 3, 2),
        ("time_id", None, None, 1, 2, 2, 1),
        ("month", None, 2, 2, 2015, 2016, 28 * 1440 + 1),
    )


def test_flight_duration_tolerance_is_inclusive(run):
    flights = [
        make_flight_leg(1, "AB", duration=91),
        make_flight_leg(2, "AB", duration=90),
    ]
    flights += [make_flight_leg(3, "AA", arrival_ts=NOON, seats=0)]
    assert_rows(
        run(quality.implausible_flights, flights=flights, bookings=[make_booking(1)]),
        (1, "duration_differs_from_times", 2, 100),
        (3, "arrival_not_after_departure", 0, 0),
        (3, "origin_is_destination", 0, 0),
        (3, "no_seats", 0, 0),
    )


def test_source_and_star_schemas_have_different_check_constraints(run):
    feed = [
        make_message(
            1, make_booking(1, pax=11, amount=-1, client_id=None, pax_male=None)
        )
    ] * 2
    result_df = run(quality.check_rule_violations, booking_feed=feed).drop(
        "table_name", "message_id"
    )
    assert_rows(
        result_df,
        ("star", "pax", 11),
        ("source", "amount", -1),
        ("star", "client_id", None),
    )


def test_size_checks_count_code_points_and_digits_excluding_sign(run):
    values = {
        "seats": -9999,
        "distance": 10_000,
        "aircraft_id": "𝒩" * 7,
        "dest_id": "ABCD ",
    }
    feed = [make_message(1, make_flight(1, **values))]
    result_df = run(quality.oversized_submissions, flight_feed=feed).drop(
        "table_name", "message_id"
    )
    assert_rows(result_df, ("distance", 5, 4), ("dest_id", 5, 4))


def test_key_collision_and_missing_value_checks_deduplicate_messages(run):
    feed = [
        make_message(1, make_booking(1)),
        make_message(2, make_booking(2)),
        make_message(3, make_booking(None)),
    ] * 2
    collisions_df = run(
        quality.key_collisions, bookings=[make_booking(1)], booking_feed=feed
    )
    assert_rows(
        collisions_df, ("bookings", 1, 1, 1, 1, 1), ("bookings", None, 0, 1, 3, 3)
    )
    missing_df = run(quality.missing_required_values).filter("n_nulls > 0")
    assert_rows(missing_df, ("booking_feed", "booking_id", 3, 1, 3))


def test_unlisted_and_null_carriers_share_the_default_partition(run):
    flights = [
        make_flight(i, carrier_id=code) for i, code in enumerate(("UA", "ua", None))
    ]
    bookings = [make_booking(i, flight_id=i) for i in range(3)]
    result_df = run(layouts.build_list_copy, flights=flights, bookings=bookings)
    assert_rows(result_df, ("UA", 1, 100, 1), ("_rest", 2, 200, 1))


def test_rejected_booking_reports_all_failed_rules(run):
    bookings = [
        make_booking(1, pax=10),
        make_booking(2, pax=11, cabin_id=9, flight_id=None),
    ]
    result_df = run(
        streaming.screen_bookings, flights=[make_flight(1)], bookings=bookings
    )
    assert_rows(
        result_df.select("booking_id", "rule"),
        (2, "flight_id"),
        (2, "pax"),
        (2, "cabin_id"),
    )


def test_sync_calendar_adds_minutes_only_for_bookings_with_matching_flight(run):
    bookings = [
        make_booking(i, flight_id=i, booking_ts=parse_ts(f"2016-01-0{i} 10:00:30"))
        for i in (1, 2)
    ]
    result_df = run(
        streaming.sync_calendar, flights=[make_flight(1)], bookings=bookings
    )
    assert_rows(
        result_df.select("minute_ts", "day_of_week"), (parse_ts("2016-01-01 10:00"), 6)
    )


def test_sync_lookups_preserves_source_values(run):
    result_df = run(streaming.sync_lookups).filter("member_key IN ('DDD', '')")
    assert_rows(
        result_df,
        ("dim_airport", "DDD", "boston ", "MA"),
        ("dim_carrier", "", "Nameless Air", None),
    )


def test_midnight_sale_falls_in_seven_start_inclusive_sliding_windows(run):
    sales = [
        make_booking(1, booking_ts=parse_ts("2015-02-07"), amount=amount)
        for amount in (10**8 - 1, 10**8, -1)
    ]
    feed = [make_message(i, sale) for i, sale in enumerate(sales)] * 2
    result_df = run(streaming.track_weekly_revenue, booking_feed=feed).drop(
        "window_end", "payment_id"
    )
    assert_rows(
        result_df, *((parse_ts(f"2015-02-0{day}"), 1, 10**8 - 1) for day in range(1, 8))
    )

"""Tests for data quality checks on stored tables."""

import pytest

from flightmart import etl, quality
from flightmart.model.star import DIM_CABIN, DIM_FLIGHT, DIM_TIME
from flightmart.plans.calendar import generate_minute_calendar
from flightmart.quality.calendar import CALENDAR_EXCEPTIONS
from flightmart.sources.store import Store
from tests.compare import collect_row_counts
from tests.tables import make_booking, make_flight, make_traveler, write_source

pytestmark = pytest.mark.side_by_side


def test_generated_calendar_passes_validation(spark, empty):
    assert quality.validate_calendar(spark, empty).first()[1:] == (525_600, 0, 0, 0, 0)


def test_calendar_exceptions_are_counted_per_run_id(spark, target):
    year_starts_df = (
        generate_minute_calendar(spark, 2015)
        .limit(1)
        .union(generate_minute_calendar(spark, 2016).limit(1))
    )
    Store(spark, target).publish({DIM_TIME: year_starts_df})
    for run_id in ("first", "second", "first"):
        counts_df = quality.validate_calendar(spark, target, target, run_id)
        assert counts_df.collect() == [(run_id, 2, 0, 2, 0, 2)]
    exception_counts = collect_row_counts(
        Store(spark, target).read(CALENDAR_EXCEPTIONS), "run_id"
    )
    assert exception_counts == {("first",): 2, ("second",): 2}


def test_constraint_report_detects_primary_and_foreign_key_violations(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path, flights=[make_flight(1)], bookings=[make_booking(1)]
    )
    etl.load_warehouse(spark, source, target)
    store = Store(spark, target)
    store.publish(
        replace={DIM_FLIGHT: store.read(DIM_FLIGHT).limit(0)},
        append={DIM_CABIN: store.read(DIM_CABIN).filter("cabin_id = 1")},
    )
    violations_df = quality.constraint_report(spark, target).filter("n_violations > 0")
    assert sorted(
        collect_row_counts(
            violations_df, "table_name", "column_name", "kind", "n_violations"
        )
    ) == [
        ("dim_cabin", "cabin_id", "primary", 2),
        ("fact_booking", "flight_id", "foreign", 1),
    ]


def test_source_rule_report_detects_violations_of_each_rule_type(spark, tmp_path):
    source = write_source(
        tmp_path,
        travelers=[
            make_traveler(1, last_name="é" * 20),
            make_traveler(2, last_name="x" * 21, phone=None),
        ],
        flights=[
            make_flight(1, cancelled=None),
            make_flight(1, cancelled=2),
            make_flight(None, seats=-10_000),
        ],
        bookings=[
            make_booking(1, pax=11),
            make_booking(2, amount=-1),
            make_booking(3, amount=-(10**8)),
        ],
    )
    report = {
        tuple(rule): n
        for *rule, n in quality.source_rule_report(spark, source).collect()
    }
    assert report["airports", "city", "size"] == 0
    assert {rule: n for rule, n in report.items() if n} == {
        ("travelers", "last_name", "size"): 1,
        ("travelers", "phone", "required"): 1,
        ("flights", "cancelled", "check"): 1,
        ("flights", "flight_id", "required"): 1,
        ("flights", "flight_id", "key"): 3,
        ("flights", "seats", "size"): 1,
        ("bookings", "amount", "check"): 2,
        ("bookings", "amount", "size"): 1,
    }

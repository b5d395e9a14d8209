"""Tests for the output and idempotency of the batch ETL jobs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from flightmart import etl, quality
from flightmart.etl.csv_files import REJECTED_LINES
from flightmart.etl.incremental import INVALID_FLIGHT_CHANGES
from flightmart.etl.submissions import REJECTED_FLIGHTS
from flightmart.model.source import BOOKINGS, CABINS, CARRIERS, FLIGHTS, SOURCE_TABLES
from flightmart.model.star import DIM_FLIGHT, DIM_TIME, FACT_BOOKING, REJECTED_BOOKINGS
from flightmart.model.table import MissingColumnsError
from flightmart.sources.store import Store
from tests.compare import collect_row_counts
from tests.tables import (
    append_parquet_files,
    parse_ts,
    make_booking,
    make_csv_lines,
    make_flight,
    make_message,
    read_rows,
    write_source,
)

pytestmark = pytest.mark.side_by_side


def test_full_load_is_idempotent(spark, tmp_path, target, stored):
    bookings = [
        make_booking(1),
        make_booking(2, pax=11, client_id=None),
        make_booking(3, flight_id=None),
    ]
    source = write_source(tmp_path, flights=[make_flight(1)], bookings=bookings)
    first_result = collect_row_counts(etl.load_warehouse(spark, source, target))
    assert collect_row_counts(etl.load_warehouse(spark, source, target)) == first_result
    assert stored(FACT_BOOKING, "amount") == [100]
    assert stored(REJECTED_BOOKINGS, "booking_id", "failed_rules") == [
        (2, "pax client_id")
    ]


def test_strict_load_leaves_target_unchanged_on_rule_violation(
    spark, tmp_path, target, stored
):
    source = write_source(
        tmp_path, flights=[make_flight(1)], bookings=[make_booking(1)]
    )
    assert all(
        row.published for row in etl.load_if_clean(spark, source, target).collect()
    )
    append_parquet_files(
        tmp_path, flights=[make_flight(2, cancelled=2)], bookings=[make_booking(2)]
    )
    assert not any(
        row.published for row in etl.load_if_clean(spark, source, target).collect()
    )
    assert stored(FACT_BOOKING, "flight_id") == stored(DIM_FLIGHT, "flight_id") == [1]


def test_export_with_missing_column_is_rejected(spark, tmp_path, target):
    other_tables = {table.name: [] for table in SOURCE_TABLES if table != CABINS}
    source = append_parquet_files(tmp_path, **other_tables)
    spark.range(1).toDF("cabin_id").write.parquet(f"{source}/cabins.parquet")
    for job in (etl.store_source_tables, etl.load_warehouse):
        with pytest.raises(MissingColumnsError, match="cabins lacks cabin_name"):
            job(spark, source, target)
    assert Store(spark, target).version == 0


def test_each_submitted_booking_is_appended_once(spark, tmp_path, target, stored):
    feed = [
        make_message(1, make_booking(1, amount=5)),
        make_message(3, make_booking(2, amount=7)),
        make_message(2, make_booking(2, amount=200)),
        make_message(4, make_booking(3, cabin_id=9, amount=10**8)),
    ]
    orphan_booking = make_booking(1, cabin_id=9)
    source = write_source(
        tmp_path, flights=[make_flight(1)], bookings=[orphan_booking], booking_feed=feed
    )
    etl.append_bookings(spark, source, target)
    files_before = set(Store(spark, target).read(FACT_BOOKING).inputFiles())
    append_parquet_files(
        tmp_path, booking_feed=[*feed, make_message(5, make_booking(4, amount=300))]
    )

    assert list(collect_row_counts(etl.append_bookings(spark, source, target))) == [
        ("UA", 2, 1, 0, 600)
    ]
    assert files_before < set(Store(spark, target).read(FACT_BOOKING).inputFiles())
    assert stored(REJECTED_BOOKINGS, "booking_id", "failed_rules") == [
        (3, "amount cabin_id")
    ]

    etl.load_facts(spark, source, target)
    etl.append_bookings(spark, source, target)
    assert stored(FACT_BOOKING, "amount") == [100, 200, 300]


def test_flight_changes_are_applied_to_star_schema_once(
    spark, tmp_path, target, stored
):
    feed = [
        make_message(
            1, make_flight(1, cancelled=1, carrier_id=None), received="2015-12-02"
        ),
        make_message(2, make_flight(1, carrier_id="HA")),
        make_message(
            3, make_flight(1, seats=None, arrival_ts=None), received="2015-12-03"
        ),
    ]
    bookings = [make_booking(1, amount=1), make_booking(2, amount=2, flight_id=2)]
    source = write_source(
        tmp_path,
        flights=[make_flight(1), make_flight(2)],
        bookings=bookings,
        flight_feed=feed,
    )
    for n_changed in (1, 0):
        merged_df = etl.merge_flight_changes(spark, source, target)
        assert merged_df.filter(col("action") != "unchanged").count() == n_changed
        assert etl.restate_facts(spark, source, target).count() == n_changed
        assert stored(DIM_FLIGHT, "flight_id", "cancelled") == [(1, 1), (2, 0)]
        assert stored(FACT_BOOKING, "amount", "carrier_id") == [(1, None), (2, "UA")]
        assert stored(INVALID_FLIGHT_CHANGES, "message_id", "failed_rules") == [
            (3, "seats")
        ]


def test_extend_calendar_adds_missing_minute_once_with_earliest_timestamp(
    spark, tmp_path, target
):
    timestamps = ("2016-01-01 10:00:45", "2016-01-01 10:00:30.9", "2015-06-01 10:00:30")
    bookings = [
        make_booking(i, booking_ts=parse_ts(ts)) for i, ts in enumerate(timestamps)
    ]
    source = write_source(tmp_path, bookings=bookings)
    added_df = etl.extend_calendar(spark, source, target)
    assert list(collect_row_counts(added_df, "time_id")) == [
        (parse_ts("2016-01-01 10:00:30"),)
    ]
    assert etl.extend_calendar(spark, source, target).isEmpty()
    assert Store(spark, target).read(DIM_TIME).count() == 525_601


def test_seeding_continues_id_sequence_and_is_idempotent(
    spark, tmp_path, target, stored
):
    source = write_source(tmp_path)
    etl.seed_lookups(spark, source, target)
    assert etl.seed_lookups(spark, source, target).filter("seeded").isEmpty()
    assert stored(CABINS, "cabin_id", "cabin_name")[3:] == [
        (8, "BUSINESS"),
        (9, "ECONOMY"),
    ]


def test_flight_batch_is_validated_once(spark, tmp_path, target, stored):
    feed = [
        make_message(1, make_flight(2, seats=None)),
        make_message(2, make_flight(2)),
        make_message(3, make_flight(1)),
    ]
    source = write_source(tmp_path, flights=[make_flight(1)], flight_feed=feed)
    etl.take_in_flights(spark, source, target)
    append_parquet_files(
        tmp_path, flight_feed=[*feed, make_message(4, make_flight(2, carrier_id="ua"))]
    )
    assert etl.take_in_flights(spark, source, target).count() == 4
    assert stored(FLIGHTS, "flight_id") == [1, 2]
    assert stored(REJECTED_FLIGHTS, "message_id", "failed_rules") == [
        (1, "missing"),
        (3, "duplicate"),
        (4, "orphan duplicate"),
    ]


def test_rejected_csv_lines_are_stored_with_location_and_reason(
    spark, tmp_path, target, stored
):
    # The lines are corrupted on purpose.
    valid_line = "5,UA,,60,500,9,0,2014-09-30 23:05:00,2014-10-01 00:05:00,AAA,CCC"
    flights = make_csv_lines(
        "flights",
        "f.csv",
        0,
        valid_line,
        "0" + valid_line,
        valid_line.replace("09-30", "09-31"),
    )
    carriers = make_csv_lines(
        "carriers", "c.csv", 10, "N1,New", "UA,Again", "N2,", "LONG,Name", ""
    )
    source = write_source(tmp_path, csv_lines=flights + carriers)
    for _ in range(2):
        etl.load_flight_files(spark, source, target)
        etl.load_lookup_files(spark, source, target)
    assert stored(FLIGHTS, "flight_id", "aircraft_id") == [(5, None)]
    assert stored(CARRIERS, "carrier_id") == ["", "007", "HA", "N1", "UA", "a/="]
    assert stored(REJECTED_LINES, "file_name", "line_no", "reason") == [
        ("c.csv", 3, "known key"),
        ("c.csv", 4, "missing carrier_name"),
        ("c.csv", 5, "too long carrier_id"),
        ("c.csv", 6, "wrong number of fields"),
        ("f.csv", 3, "repeated key"),
        ("f.csv", 4, "malformed departure_ts"),
    ]


def test_lookups_load_from_files_on_disk(spark, tmp_path, target, stored):
    (tmp_path / "airports.csv").write_text("code,city,state\nNEW,Newtown,ST\n")
    (tmp_path / "carriers_2016.csv").write_text(
        "code,name\r\nUA,Again\r\nN1,New Air\r\n"
    )
    loaded_df = etl.load_lookup_files(
        spark, write_source(tmp_path), target, csv_folder=str(tmp_path)
    )
    assert sorted(collect_row_counts(loaded_df.filter("line_id IS NOT NULL"))) == [
        ("airports", "NEW", "Newtown", "ST", 2),
        ("carriers", "N1", "New Air", None, 3),
    ]
    assert stored(REJECTED_LINES, "line_no", "line_text") == [(2, "UA,Again")]


def test_cascade_delete_preserves_other_rows_and_creates_no_orphans(
    spark, awkward, target, stored
):
    deleted_keys = collect_row_counts(
        etl.delete_requested(spark, awkward, target), "table_name", "row_key"
    )
    for table in SOURCE_TABLES:
        expected_rows = Counter(
            tuple(row.values())
            for row in read_rows(awkward, table.name)
            if (table.name, str(row[table.key_column])) not in deleted_keys
        )
        assert collect_row_counts(Store(spark, target).read(table)) == expected_rows
    assert stored(BOOKINGS, "booking_id")

    orphans_before, orphans_after = (
        collect_row_counts(quality.source_orphans(spark, folder).drop("n_rows"))
        for folder in (awkward, target)
    )
    assert orphans_after <= orphans_before
    assert etl.delete_requested(spark, awkward, target).isEmpty()

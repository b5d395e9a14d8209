"""Test that chained jobs and jobs sharing a target do not drop or duplicate rows."""

import pytest
from pyspark.sql.functions import col

from flightmart import etl, layouts, quality, reports, streaming
from flightmart.etl.admissions import DECLINED_BOOKINGS
from flightmart.etl.csv_files import REJECTED_LINES
from flightmart.layouts.copies import COMPOSITE_COPY
from flightmart.model.source import BOOKINGS, FLIGHTS, SOURCE_TABLES
from flightmart.model.star import (
    DIM_CARRIER,
    DIM_FLIGHT,
    DIM_TIME,
    FACT_BOOKING,
    REJECTED_BOOKINGS,
)
from flightmart.model.table import MissingColumnsError
from flightmart.sources.store import Store
from tests.compare import assert_same_rows, get_file_sizes, collect_row_counts
from tests.tables import (
    append_parquet_files,
    parse_ts,
    make_booking,
    make_csv_lines,
    make_flight,
    make_message,
    make_traveler,
    write_source,
)

pytestmark = pytest.mark.side_by_side

ARCHIVED_FLIGHT_TEMPLATE = (
    "{},UA,,60,500,9,0,2014-09-30 23:05:00,2014-10-01 00:05:00,AAA,CCC"
)


def test_csv_load_processes_new_lines_in_previously_loaded_file(
    spark, tmp_path, target, stored
):
    # The last line is intentionally malformed.
    lines = make_csv_lines(
        "flights", "f.csv", 0, *map(ARCHIVED_FLIGHT_TEMPLATE.format, (5, 6)), "bad"
    )
    etl.load_flight_files(spark, write_source(tmp_path, csv_lines=lines[:2]), target)
    etl.load_flight_files(
        spark, append_parquet_files(tmp_path, csv_lines=lines[2:]), target
    )
    replacement_lines = make_csv_lines(
        "flights", "f.csv", 0, ARCHIVED_FLIGHT_TEMPLATE.format(7)
    )
    next_day_dir = append_parquet_files(
        tmp_path / "next_day", csv_lines=replacement_lines
    )
    assert [
        etl.load_flight_files(spark, next_day_dir, target).count() for _ in range(2)
    ] == [1, 0]
    assert stored(FLIGHTS, "flight_id") == [5, 6, 7]
    assert stored(REJECTED_LINES, "line_no", "line_text") == [(4, "bad")]


def test_in_place_csv_load_appends_to_existing_flights(spark, tmp_path):
    lines = make_csv_lines("flights", "f.csv", 0, ARCHIVED_FLIGHT_TEMPLATE.format(5))
    folder = write_source(
        tmp_path, flights=[make_flight(1)], bookings=[make_booking(1)], csv_lines=lines
    )
    etl.load_flight_files(spark, folder, folder)
    assert sorted(
        collect_row_counts(Store(spark, folder).read(FLIGHTS), "flight_id")
    ) == [(1,), (5,)]
    assert etl.load_facts(spark, folder).count() == 1


def test_streams_read_tables_published_by_other_jobs(spark, tmp_path, target, stored):
    request = {"request_id": 1, "requested_ts": parse_ts("2016-01-05"), "flight_id": 2}
    source = write_source(
        tmp_path,
        flights=[make_flight(1)],
        bookings=[make_booking(1), make_booking(2, flight_id=2)],
        flight_feed=[make_message(1, make_flight(2))],
        delete_requests=[request],
    )
    published_dir = f"{tmp_path}/published"
    etl.store_source_tables(spark, source, published_dir)
    streaming.sync_warehouse(spark, published_dir, target)
    assert stored(FACT_BOOKING, "flight_id") == [1]
    etl.take_in_flights(spark, source, published_dir)
    streaming.sync_warehouse(spark, published_dir, target)
    assert (
        stored(FACT_BOOKING, "flight_id") == stored(DIM_FLIGHT, "flight_id") == [1, 2]
    )

    streaming.track_refunds(spark, published_dir, target)
    etl.delete_requested(spark, source, published_dir)
    assert streaming.sync_bookings(spark, published_dir, target).count() == 2
    with pytest.raises(RuntimeError, match="was rewritten"):
        streaming.track_refunds(spark, published_dir, target)


def test_missing_folder_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no source folder"):
        streaming.sync_flights(spark, f"{tmp_path}/absent")
    flights_df = spark.read.parquet(
        f"{write_source(tmp_path / 'whole')}/flights.parquet"
    )
    source = append_parquet_files(tmp_path, bookings=[], cabins=[])
    flights_df.drop("cancelled").write.parquet(f"{source}/flights.parquet")
    for job in (reports.refunds, streaming.sync_flights):
        with pytest.raises(MissingColumnsError, match="flights lacks cancelled"):
            job(spark, source)


def test_load_append_and_stream_write_each_booking_exactly_once(
    spark, tmp_path, target, stored
):
    first, second, third = (make_booking(i, amount=i) for i in (1, 2, 3))
    source = write_source(
        tmp_path,
        flights=[make_flight(1)],
        bookings=[first],
        booking_feed=[make_message(1, second)],
    )
    etl.load_warehouse(spark, source, target)
    etl.append_bookings(spark, source, target)
    streaming.sync_bookings(spark, f"file://{source}", target)
    landing_dir = append_parquet_files(
        tmp_path / "inbox", bookings=[first, second, third]
    )
    streaming.sync_warehouse(spark, landing_dir, target)
    etl.append_bookings(
        spark,
        append_parquet_files(tmp_path, booking_feed=[make_message(2, third)]),
        target,
    )
    layouts.build_clustered_tables(spark, source, target)
    assert stored(FACT_BOOKING, "amount") == [1, 2, 3]


def test_flight_schedule_is_consistent_across_writers(spark, tmp_path, target, stored):
    source = write_source(
        tmp_path,
        flights=[make_flight(1)],
        bookings=[make_booking(1), make_booking(9, pax=11)],
        flight_feed=[
            make_message(1, make_flight(1, carrier_id="HA")),
            make_message(2, make_flight(2)),
        ],
        booking_feed=[make_message(1, make_booking(2))],
    )
    etl.load_warehouse(spark, source, target)
    for job in (etl.merge_flight_changes, etl.restate_facts, etl.append_bookings):
        job(spark, source, target)
    landing_dir = append_parquet_files(
        tmp_path / "inbox", bookings=[make_booking(3, flight_id=2)]
    )
    streaming.sync_warehouse(spark, landing_dir, target)
    assert stored(FACT_BOOKING, "flight_id", "carrier_id") == [
        (1, "HA"),
        (1, "HA"),
        (2, "UA"),
    ]

    append_parquet_files(
        tmp_path, flight_feed=[make_message(3, make_flight(1, carrier_id="007"))]
    )
    restated = collect_row_counts(
        etl.restate_facts(spark, source, target), "booking_id", "carrier_id"
    )
    assert sorted(restated) == [(1, "007"), (2, "007")]


def test_small_change_rewrites_only_affected_files_and_rerun_is_noop(
    spark, tmp_path, target
):
    source = write_source(tmp_path)
    for i in (1, 2**20, 2 * 2**20, 3 * 2**20):
        append_parquet_files(
            tmp_path, flights=[make_flight(i)], bookings=[make_booking(i, flight_id=i)]
        )
    jobs = etl.merge_flight_changes, etl.restate_facts, etl.delete_requested

    def run_jobs_and_list_files():
        for job in jobs:
            job(spark, source, target)
        store = Store(spark, target)
        return {
            t: set(get_file_sizes(store, t))
            for t in (*SOURCE_TABLES, DIM_FLIGHT, FACT_BOOKING)
        }

    before = run_jobs_and_list_files()
    request = {
        "request_id": 1,
        "requested_ts": parse_ts("2016-01-05"),
        "flight_id": 2**20,
    }
    change = make_message(1, make_flight(1, carrier_id="HA", cancelled=1))
    append_parquet_files(tmp_path, flight_feed=[change], delete_requests=[request])
    after = run_jobs_and_list_files()
    version = Store(spark, target).version
    n_replaced = {t: len(before[t] - after[t]) for t in before if before[t] != after[t]}
    assert n_replaced == dict.fromkeys([FLIGHTS, BOOKINGS, DIM_FLIGHT, FACT_BOOKING], 1)
    assert (
        run_jobs_and_list_files() == after and Store(spark, target).version == version
    )


def test_build_calendar_is_append_only(spark, tmp_path, target):
    source = write_source(
        tmp_path, bookings=[make_booking(1, booking_ts=parse_ts("2014-06-01"))]
    )
    etl.extend_calendar(spark, source, target)
    row_counts = [
        etl.build_calendar(spark, source, target, year).count()
        for year in (2015, 2016, 2016)
    ]
    assert row_counts == [1 + 525_600, 1 + 525_600 + 527_040, 1 + 525_600 + 527_040]


def test_assigned_booking_ids_are_unique_across_batches(spark, tmp_path, target):
    source = write_source(
        tmp_path,
        bookings=[make_booking(7)],
        booking_feed=[make_message(2, make_booking(None))],
    )
    etl.assign_booking_ids(spark, source, target)
    append_parquet_files(tmp_path, booking_feed=[make_message(1, make_booking(3))])
    assigned = etl.assign_booking_ids(spark, source, target).collect()
    assert sorted(assigned) == [(1, 3, 9), (2, None, 8)]


def test_accepted_submission_is_written_to_source_and_star_schema(
    spark, tmp_path, target, stored
):
    submission = make_booking(
        None, flight_id=2, amount=6000, booking_ts=parse_ts("2016-01-02 10:00")
    )
    source = write_source(
        tmp_path,
        travelers=[make_traveler(1)],
        flights=[make_flight(1)],
        bookings=[make_booking(1)],
        flight_feed=[
            make_message(1, make_flight(2)),
            make_message(2, make_flight(3, seats=None)),
        ],
        booking_feed=[
            make_message(1, submission),
            make_message(2, make_booking(5, flight_id=3, client_id=4)),
        ],
    )
    etl.admit_submissions(spark, source, target)
    assert reports.find_bookings(spark, target).count() == 1
    next_batch = [
        make_message(1, submission),
        make_message(3, submission),
        make_message(4, make_booking(6)),
    ]
    append_parquet_files(tmp_path, booking_feed=next_batch)
    for _ in range(2):
        accepted_df = etl.admit_submissions(spark, source, target)
        assert sorted(
            collect_row_counts(accepted_df, "message_id", "booking_id").elements()
        ) == [(1, 6), (3, 7)]
    assert stored(BOOKINGS, "booking_id") == [1, 6, 7]
    assert stored(FLIGHTS, "flight_id") == stored(DIM_FLIGHT, "flight_id") == [1, 2]
    declined = stored(DECLINED_BOOKINGS, "message_id", "failed_rules")
    assert declined == [(2, "flight_id client_id"), (4, "booking_id")]

    violations_df = quality.fact_key_violations(spark, target)
    assert list(
        collect_row_counts(violations_df, "flight_id", "n_rows", "first_booking_id")
    ) == [(2, 2, None)]
    wide_row_counts = collect_row_counts(
        etl.export_wide_table(spark, target), "amount", "booking_day_of_year"
    )
    assert wide_row_counts == {(100, 32): 1, (6000, 2): 2}
    findings_df = quality.audit_stored_star(spark, target).filter("n_facts > 0")
    assert findings_df.collect() == [("key", "repeated", 2, 12_000)]


def test_refresh_is_atomic_and_idempotent(spark, tmp_path, target, stored, monkeypatch):
    source = write_source(
        tmp_path,
        flights=[make_flight(1)],
        bookings=[make_booking(1, amount=1)],
        booking_feed=[make_message(1, make_booking(2, amount=2, flight_id=2))],
    )
    etl.refresh_warehouse(spark, source, target)
    assert stored(REJECTED_BOOKINGS, "booking_id", "failed_rules") == [(2, "flight_id")]
    rescheduled_flight = make_flight(
        1, carrier_id="HA", departure_ts=parse_ts("2016-03-01"), cancelled=1
    )
    append_parquet_files(
        tmp_path,
        flight_feed=[
            make_message(1, rescheduled_flight),
            make_message(2, make_flight(2)),
        ],
        booking_feed=[make_message(2, make_booking(3, amount=3))],
    )
    version = Store(spark, target).version
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "_commit", lambda *_: 1 / 0)
        etl.refresh_warehouse(spark, source, target)
    assert Store(spark, target).version == version

    for _ in range(2):
        result_df = etl.refresh_warehouse(spark, source, target)
        assert sorted(
            collect_row_counts(result_df, "flight_id", "cancelled", "n_facts")
        ) == [(1, 1, 2), (2, 0, 1)]
    store = Store(spark, target)
    assert store.version == version + 2 and not stored(REJECTED_BOOKINGS, "booking_id")
    partition_assignments = stored(
        COMPOSITE_COPY, "amount", "period_bucket", "carrier_bucket"
    )
    assert partition_assignments == [(1, 2, "HA"), (2, 1, "UA"), (3, 2, "HA")]
    assert_same_rows(
        store.read(COMPOSITE_COPY)[FACT_BOOKING.columns], store.read(FACT_BOOKING)
    )
    assert store.read(DIM_TIME).filter(col("year") == 2016).count() == 2


def test_compaction_skips_target_size_files_and_stream_resumes(
    spark, tmp_path, target, stored
):
    bookings = [make_booking(i, amount=i) for i in range(10, 5000)]
    source = write_source(tmp_path, flights=[make_flight(1)], bookings=bookings)
    streaming.sync_bookings(spark, source, target)
    file_sizes = get_file_sizes(Store(spark, target), FACT_BOOKING)
    largest_file = max(file_sizes, key=file_sizes.get)
    for i in (1, 2):
        streaming.sync_bookings(
            spark, append_parquet_files(tmp_path, bookings=[make_booking(i)]), target
        )

    first_run, second_run = (
        etl.compact_facts(spark, target, file_sizes[largest_file]).first()
        for _ in range(2)
    )
    assert (
        first_run.files_before
        > first_run.files_after
        == second_run.files_before
        == second_run.files_after
        == 2
    )
    assert largest_file in get_file_sizes(Store(spark, target), FACT_BOOKING)
    streaming.sync_bookings(
        spark,
        append_parquet_files(tmp_path, bookings=[make_booking(2), make_booking(3)]),
        target,
    )
    assert stored(FACT_BOOKING, "amount") == sorted([*range(10, 5000), 100, 100, 100])


def test_late_arriving_message_with_lower_id_replaces_dimension_row(
    spark, tmp_path, target, stored
):
    def make_carrier_insert(message_id, carrier_id):
        row = {
            "table_name": "carriers",
            "carrier_id": carrier_id,
            "carrier_name": f"Air {message_id}",
        }
        return {"message_id": message_id} | row

    source = write_source(tmp_path, lookup_inserts=[make_carrier_insert(5, "N1")])
    streaming.take_in_dimensions(spark, source, target)
    append_parquet_files(
        tmp_path,
        lookup_inserts=[make_carrier_insert(1, "UA"), make_carrier_insert(2, "N1")],
    )
    statuses = collect_row_counts(
        streaming.take_in_dimensions(spark, source, target), "message_id", "verdict"
    )
    assert sorted(statuses) == [(1, "duplicate"), (2, "accepted"), (5, "duplicate")]
    carriers = stored(DIM_CARRIER, "carrier_id", "carrier_name")
    assert (
        carriers[3:5] == [("N1", "Air 2"), ("UA", "Upland Air")] and len(carriers) == 6
    )

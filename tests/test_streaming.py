"""Test that streaming results are independent of arrival order, batching, failures and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flightmart import etl, quality, streaming
from flightmart.jobs import load_expected_sql
from flightmart.model.star import DIM_TIME, FACT_BOOKING, REJECTED_BOOKINGS
from flightmart.sources.scratch import new_scratch_path
from flightmart.sources.store import Store
from flightmart.streaming.sessions import CLIENT_SESSIONS
from tests.compare import (
    assert_same_rows,
    assert_same_tables,
    connect_duckdb,
    collect_row_counts,
)
from tests.tables import (
    append_parquet_files,
    parse_ts,
    generate_edge_case_tables,
    make_booking,
    make_flight,
    make_message,
    write_source,
)

LOOKUP_TABLES = ["airports", "carriers", "cabins", "payment_methods"]
STREAMED_TABLES = {
    "follow_and_reload": ["booking_inserts", "flight_inserts", "lookup_inserts"],
    "follow_submissions": ["booking_feed", "flight_feed"],
    "load_and_follow": ["booking_inserts", "flight_inserts", "lookup_inserts"],
    "match_bookings_to_flights": ["booking_feed", "flight_feed"],
    "restate_refunds": ["bookings", "flight_feed"],
    "screen_bookings": ["bookings"],
    "sync_bookings": ["bookings"],
    "sync_calendar": ["bookings"],
    "sync_flights": ["flights"],
    "sync_lookups": LOOKUP_TABLES,
    "sync_warehouse": ["bookings", "flights", *LOOKUP_TABLES],
    "take_in_bookings": ["booking_feed"],
    "take_in_dimensions": ["flight_feed", "lookup_inserts"],
    "track_client_sessions": ["bookings"],
    "track_oversold_flights": ["bookings"],
    "track_refunds": ["bookings"],
    "track_weekly_revenue": ["booking_feed"],
}
NON_DRAINING_JOBS = {
    "compact_tables",
    "delivery_report",
    "keep_in_sync",
    "request_stop",
}


def stream_in_shuffled_files(spark, folder, name, failures):
    """Run a streaming job on shuffled input and compare the result with its reference SQL.

    Each streamed table arrives in three files: one before the first run and two before the second.
    The second run fails twice: just before a batch is committed, and just after.
    """
    job = getattr(streaming, name)
    tables = dict(generate_edge_case_tables(seed=2))
    streamed_tables = {
        table: list(tables.pop(table)) for table in STREAMED_TABLES[name]
    }
    for rows in streamed_tables.values():
        random.Random(0).shuffle(rows)
    source = append_parquet_files(folder, **tables)
    target = str(folder / "target")
    for parts, failure_points in (([0], []), ([1, 2], ["before", "after"])):
        for part in parts:
            append_parquet_files(
                folder,
                **{table: rows[part::3] for table, rows in streamed_tables.items()},
            )
        for failure_point in failure_points:
            failures[target] = failure_point
            with pytest.raises(StreamingQueryException, match="made to fail"):
                job(spark, source, target, files_per_batch=1)
        result_df = job(spark, source, target, files_per_batch=1)
    streaming.compact_tables(spark, target)
    version = Store(spark, target).version
    streaming.compact_tables(spark, target)
    assert Store(spark, target).version == version
    assert_same_rows(job(spark, source, target), result_df)

    with connect_duckdb(source) as connection:
        expected = connection.sql(load_expected_sql(job)).to_arrow_table()
    # Exclude time_id: which timestamp in a minute becomes the calendar key depends on arrival order.
    compared_columns = [column for column in result_df.columns if column != "time_id"]
    assert_same_tables(
        result_df.toArrow().select(compared_columns), expected.select(compared_columns)
    )


@pytest.fixture(scope="module")
def shuffled_runs(spark, tmp_path_factory):
    failures, original_commit = {}, Store._commit

    def flaky_commit(store, manifest):
        last_batch_keys = [
            key for key in manifest["properties"] if key.endswith(".last_batch")
        ]
        is_batch_commit = any(
            manifest["properties"][key] != store.properties.get(key)
            for key in last_batch_keys
        )
        failure_point = failures.pop(store.root, None) if is_batch_commit else None
        if failure_point != "before":
            original_commit(store, manifest)
        if failure_point:
            raise OSError("made to fail")

    folders = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLES}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Store, "_commit", flaky_commit)
        return {
            name: pool.submit(stream_in_shuffled_files, spark, folder, name, failures)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
@pytest.mark.parametrize(
    "job", [streaming.track_refunds, streaming.track_oversold_flights]
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, target, monkeypatch, job, published
):
    def make_booking_pair(first_id):
        return [make_booking(first_id), make_booking(first_id + 1, flight_id=2)]

    flights = [make_flight(1, cancelled=1), make_flight(2, seats=1)]
    source = write_source(tmp_path, flights=flights, bookings=make_booking_pair(1))
    job(spark, source, target)
    append_parquet_files(tmp_path, bookings=make_booking_pair(3))
    original_commit = Store._commit

    def failing_commit(store, manifest):
        if published:
            original_commit(store, manifest)
        raise OSError("made to fail")

    monkeypatch.setattr(Store, "_commit", failing_commit)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job(spark, source, target)
    monkeypatch.undo()
    append_parquet_files(tmp_path, bookings=make_booking_pair(5))
    assert list(
        collect_row_counts(job(spark, source, target), "n_bookings").elements()
    ) == [(3,)]


def test_booking_is_quarantined_until_its_flight_is_ingested(spark, tmp_path, target):
    source = write_source(tmp_path, bookings=[make_booking(1), make_booking(2, pax=11)])
    streaming.sync_warehouse(spark, source, target)
    assert Store(spark, target).read(REJECTED_BOOKINGS).count() == 2

    append_parquet_files(tmp_path, flights=[make_flight(1)])
    streaming.sync_warehouse(spark, source, target)
    store = Store(spark, target)
    [fact], [rejected] = (
        store.read(FACT_BOOKING).collect(),
        store.read(REJECTED_BOOKINGS).collect(),
    )
    assert (rejected.booking_id, rejected.failed_rules) == (2, ["pax"])
    time_ids = {row.time_id for row in store.read(DIM_TIME).collect()}
    assert time_ids == {fact.booking_ts, fact.departure_ts, fact.arrival_ts}


def test_late_arriving_first_message_supersedes_accepted_message(
    spark, tmp_path, target
):
    orphan_booking = make_booking(5, client_id=None, flight_id=None)
    source = write_source(tmp_path, booking_feed=[make_message(2, orphan_booking)])
    assert list(
        collect_row_counts(streaming.take_in_bookings(spark, source, target))
    ) == [(2, 5, "accepted")]
    append_parquet_files(
        tmp_path,
        booking_feed=[make_message(1, orphan_booking), make_message(2, orphan_booking)],
    )
    statuses = sorted(streaming.take_in_bookings(spark, source, target).collect())
    assert statuses == [(1, 5, "accepted"), (2, 5, "duplicate")]


def test_late_arriving_booking_merges_two_sessions(spark, tmp_path, target):
    first, middle, last = (
        make_booking(i, booking_ts=parse_ts(f"2015-02-01 {time}"))
        for i, time in enumerate(("10:00", "10:30", "11:00"))
    )
    source = write_source(tmp_path, bookings=[first, last])
    assert streaming.track_client_sessions(spark, source, target).count() == 2
    append_parquet_files(tmp_path, bookings=[middle])
    expected = [(1, first["booking_ts"], last["booking_ts"], 3, 300)]
    assert streaming.track_client_sessions(spark, source, target).collect() == expected
    CLIENT_SESSIONS.compact(Store(spark, target))
    assert streaming.track_client_sessions(spark, source, target).collect() == expected


def test_micro_batch_cleans_up_scratch_tables(spark, tmp_path, target):
    scratch_dir = Path(new_scratch_path(spark)).parent
    paths_before = set(scratch_dir.glob("*"))
    source = write_source(
        tmp_path, flights=[make_flight(1)], bookings=[make_booking(1)]
    )
    assert streaming.sync_bookings(spark, source, target).count() == 1
    assert set(scratch_dir.glob("*")) == paths_before


def test_stream_reads_file_with_old_modification_time(spark, tmp_path, target):
    source = write_source(tmp_path, flights=[make_flight(1)])
    streaming.sync_flights(spark, source, target)
    existing_files = set(tmp_path.glob("flights.parquet/*"))
    append_parquet_files(tmp_path, flights=[make_flight(2)])
    (new_file,) = set(tmp_path.glob("flights.parquet/*")) - existing_files
    os.utime(new_file, (1e9, 1e9))
    assert streaming.sync_flights(spark, source, target).count() == 2


def test_resuming_stream_without_checkpoint_raises(spark, tmp_path, target):
    Store(spark, target).publish(properties={"stream.dim_flight.last_batch": 3})
    with pytest.raises(RuntimeError, match="cannot tell which rows are new"):
        streaming.sync_flights(spark, write_source(tmp_path), target)


def test_incremental_inserts_continue_from_full_load(spark, tmp_path, target):
    export_dir = write_source(
        tmp_path / "export", flights=[make_flight(1)], bookings=[make_booking(1)]
    )
    etl.load_warehouse(spark, export_dir, target)

    late_booking = make_booking(
        2, booking_ts=parse_ts("2014-12-31 10:00:30"), amount=50
    )
    landing_dir = append_parquet_files(
        tmp_path / "inbox", bookings=[make_booking(1), late_booking, late_booking]
    )
    totals = collect_row_counts(
        streaming.sync_warehouse(spark, landing_dir, target, whole_minutes=True)
    )
    assert {("fact_booking", 2, 150), ("dim_time", 525_601, None)} <= totals.keys()
    assert quality.constraint_report(spark, target).filter("n_violations > 0").isEmpty()


def test_replayed_flight_does_not_overwrite_restatement(spark, tmp_path, target):
    export_dir = write_source(
        tmp_path / "export",
        flights=[make_flight(1)],
        bookings=[make_booking(1)],
        flight_feed=[make_message(1, make_flight(1, carrier_id="HA"))],
    )
    etl.load_warehouse(spark, export_dir, target)
    etl.restate_facts(spark, export_dir, target)
    landing_dir = append_parquet_files(
        tmp_path / "inbox", flights=[make_flight(1)], bookings=[make_booking(2)]
    )
    assert ("dim_flight", 1, None) in collect_row_counts(
        streaming.sync_warehouse(spark, landing_dir, target)
    )
    assert collect_row_counts(
        Store(spark, target).read(FACT_BOOKING), "carrier_id"
    ) == {("HA",): 2}


def test_strict_stream_fails_on_booking_with_missing_flight(spark, tmp_path, target):
    bookings = [make_booking(1), make_booking(2, flight_id=2)]
    source = write_source(tmp_path, flights=[make_flight(1)], bookings=bookings)
    with pytest.raises(StreamingQueryException, match="booking 2 fails"):
        streaming.sync_bookings(spark, source, target, strict=True)
    assert not Store(spark, target).has(FACT_BOOKING)
    append_parquet_files(tmp_path, flights=[make_flight(2)])
    assert streaming.sync_bookings(spark, source, target, strict=True).count() == 2

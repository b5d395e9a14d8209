"""Tests for long-running streams, report restatement and retraction of accepted rows."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from flightmart import etl, streaming
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.star import (
    BOOKING_LEDGER,
    DIM_CABIN,
    DIM_FLIGHT,
    FACT_BOOKING,
    REJECTED_BOOKINGS,
)
from flightmart.sources.store import Store
from flightmart.streaming.live import LiveSync
from flightmart.streaming.submissions import BOOKING_SUBMISSIONS, FLIGHT_SUBMISSIONS
from tests.compare import assert_matches_sql, collect_row_counts
from tests.tables import (
    append_parquet_files,
    parse_ts,
    make_booking,
    make_flight,
    make_message,
    make_traveler,
    write_source,
)

pytestmark = pytest.mark.side_by_side

FEBRUARY = date(2015, 2, 1)


def add_files_atomically(source_dir, **tables) -> None:
    """Stage files and rename them into place so a running stream never reads a partial file."""
    append_parquet_files(source_dir / "_incoming", **tables)
    for file in source_dir.glob("_incoming/*/*"):
        (source_dir / file.parent.name).mkdir(exist_ok=True)
        file.rename(source_dir / file.parent.name / file.name)


def test_live_sync_loads_new_files_exactly_once(spark, tmp_path, target, stored):
    exported_bookings = [
        make_booking(1, amount=1),
        make_booking(9, amount=9, flight_id=2),
    ]
    export = write_source(
        tmp_path / "export", flights=[make_flight(1)], bookings=exported_bookings
    )
    etl.load_warehouse(spark, export, target)
    streamed_bookings = [
        exported_bookings[0],
        make_booking(2, amount=2),
        make_booking(3, amount=3, flight_id=2),
    ]
    with LiveSync(
        spark, str(tmp_path), target, interval_seconds=0.1, compact_every=2
    ) as sync:
        add_files_atomically(
            tmp_path, booking_inserts=[*streamed_bookings, make_booking(4, pax=0)]
        )
        sync.catch_up()
        (delivery,) = streaming.delivery_report(spark, target).collect()
        assert (
            delivery[:4] == ("booking_inserts", FEBRUARY, 4, 1)
            and 0 < delivery.lag_seconds
        )
        add_files_atomically(
            tmp_path, flight_inserts=[make_flight(1), make_flight(2), make_flight(2)]
        )
        sync.catch_up()
    assert Store(spark, target).n_files(BOOKING_LEDGER) == 1

    with LiveSync(spark, str(tmp_path), target, interval_seconds=0.1) as sync:
        etl.build_calendar(spark, export, target)
        add_files_atomically(tmp_path, booking_inserts=streamed_bookings)
        sync.catch_up()
    assert stored(FACT_BOOKING, "amount") == [1, 2, 3, 9]
    assert stored(REJECTED_BOOKINGS, "booking_id", "failed_rules") == [(4, "pax")]
    booking_stats, flight_stats = sorted(
        streaming.delivery_report(spark, target).collect()
    )
    assert (booking_stats[2:], flight_stats[2:4]) == (
        (7, 2, delivery.lag_seconds),
        (3, 1),
    )


def test_late_arriving_lookup_row_releases_rejected_bookings(
    spark, tmp_path, target, stored
):
    export = write_source(tmp_path / "export", flights=[make_flight(1)])
    etl.load_warehouse(spark, export, target)

    def make_cabin_message(message_id: int, cabin_id: int, name: str | None) -> dict:
        payload = {"table_name": "cabins", "cabin_id": cabin_id, "cabin_name": name}
        return {"message_id": message_id} | payload

    suite_message = make_cabin_message(5, 77, "Suite")
    with LiveSync(spark, str(tmp_path), target, interval_seconds=0.1) as sync:
        add_files_atomically(
            tmp_path,
            booking_inserts=[
                make_booking(1, cabin_id=77),
                make_booking(2, cabin_id=78),
            ],
        )
        sync.catch_up()
        assert stored(REJECTED_BOOKINGS, "booking_id") == [1, 2]
        add_files_atomically(
            tmp_path,
            lookup_inserts=[
                suite_message,
                suite_message,
                make_cabin_message(6, 78, None),
                make_cabin_message(7, 1, "Known"),
            ],
        )
        sync.catch_up()
        add_files_atomically(
            tmp_path, lookup_inserts=[suite_message, make_cabin_message(4, 77, "Loft")]
        )
        sync.catch_up()
    assert stored(FACT_BOOKING, "cabin_id") == [77]
    assert stored(REJECTED_BOOKINGS, "booking_id", "failed_rules") == [(2, "cabin_id")]
    assert {"Loft", "Suite", "Known"} & set(stored(DIM_CABIN, "cabin_name")) == {"Loft"}
    report = sorted(
        row[:4] for row in streaming.delivery_report(spark, target).collect()
    )
    assert report == [
        ("booking_inserts", FEBRUARY, 2, 1),
        ("lookup_inserts", None, 6, 1),
    ]


def test_idle_streams_run_until_stop_request_or_failure(
    spark, tmp_path, target, caplog
):
    session = spark.newSession()
    caplog.set_level(logging.INFO, "flightmart.streaming.live")
    streaming.request_stop(session, target)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.keep_in_sync, session, str(tmp_path), target, 0.1
        )
        while len(session.streams.active) < 3 and not future.done():
            time.sleep(0.1)
        time.sleep(1)
        was_running = future.running()
        streaming.request_stop(session, target)
        assert was_running and future.result().isEmpty()

    spark.range(1).toDF("flight_id").write.parquet(f"{tmp_path}/_incomplete")
    with LiveSync(session, str(tmp_path), target, 0.1) as sync:
        (tmp_path / "_incomplete").rename(tmp_path / "flight_inserts.parquet")
        with pytest.raises(
            StreamingQueryException, match="flight_inserts lacks aircraft_id"
        ):
            sync.has_ended(within_seconds=60)
    assert not session.streams.active and "flight_inserts has ended" in caplog.text


def test_restated_refunds_match_full_recompute_after_each_batch(
    spark, tmp_path, target
):
    flights = [
        make_flight(1, cancelled=1),
        make_flight(2),
        make_flight(3, cancelled=1, carrier_id="HA"),
    ]
    bookings = [
        make_booking(i, amount=10**i, flight_id=i, cabin_id=1 + i % 2)
        for i in range(1, 5)
    ]
    source = write_source(tmp_path, flights=flights, bookings=bookings)
    cancelled = [
        make_flight(2, cancelled=1),
        make_flight(4, cancelled=1, carrier_id=None),
    ]
    reassigned = [make_flight(1, cancelled=1, carrier_id="HA"), make_flight(3)]
    rescheduled = [
        make_flight(i, cancelled=1, departure_ts=parse_ts("2015-02-28 00:01"))
        for i in (1, 2, 4)
    ]
    batches = [
        {
            "flight_feed": [
                make_message(i, row) for i, row in enumerate(cancelled + reassigned, 10)
            ]
        },
        {
            "flight_feed": [make_message(1, make_flight(2))],
            "bookings": [make_booking(5, amount=0, flight_id=4)],
        },
        {
            "flight_feed": [
                make_message(i, row, "2015-12-02")
                for i, row in enumerate(rescheduled, 2)
            ]
        },
    ]
    row_counts = []
    for batch in batches:
        report = streaming.restate_refunds(
            spark, append_parquet_files(tmp_path, **batch), target
        )
        assert_matches_sql(report, streaming.restate_refunds, source)
        row_counts.append(report.count())
    assert row_counts == [7, 7, 0]
    with pytest.raises(ValueError, match="keeps the refunds of"):
        streaming.restate_refunds(spark, source, target, end="2015-03-31")


def test_superseded_submission_is_removed_from_source_and_warehouse(
    spark, tmp_path, target, stored
):
    booking_messages = [
        make_message(5, make_booking(1)),
        make_message(6, make_booking(2)),
    ]
    source = write_source(
        tmp_path,
        travelers=[make_traveler(1)],
        flight_feed=[make_message(5, make_flight(1))],
        booking_feed=[
            *booking_messages,
            make_message(1, make_booking(1, flight_id=2)),
            make_message(2, make_booking(3, pax=11)),
        ],
    )
    streaming.follow_submissions(spark, source, target)
    assert stored(FACT_BOOKING, "flight_id") == [1, 1]

    lower_id_messages = [
        make_message(1, make_flight(1, carrier_id="HA", seats=5)),
        make_message(2, make_flight(2)),
    ]
    results_df = streaming.follow_submissions(
        spark, append_parquet_files(tmp_path, flight_feed=lower_id_messages), target
    )
    assert sorted(collect_row_counts(results_df.filter("accepted"), "message_id")) == [
        (1,),
        (6,),
    ]
    assert stored(BOOKINGS, "booking_id", "flight_id") == [(1, 2), (2, 1)]
    for table in (FLIGHTS, FACT_BOOKING):
        assert stored(table, "flight_id", "carrier_id") == [(1, "HA"), (2, "UA")]
    assert stored(DIM_FLIGHT, "seats") == [5, 100]
    rejection_columns = "message_id", "failed_rules"
    assert stored(FLIGHT_SUBMISSIONS.refused, *rejection_columns) == [(5, "flight_id")]
    assert stored(BOOKING_SUBMISSIONS.refused, *rejection_columns) == [
        (2, "pax"),
        (5, "booking_id"),
    ]

"""Tests that loads, streams and refreshes on one target preserve each other's rows in any order."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import collect_list, sort_array

from flightmart import etl, layouts, streaming
from flightmart.layouts.copies import COMPOSITE_COPY
from flightmart.model.star import (
    DIM_CABIN,
    DIM_CARRIER,
    DIM_FLIGHT,
    DIM_TIME,
    FACT_BOOKING,
    REJECTED_BOOKINGS,
)
from flightmart.sources.store import Store
from tests.compare import assert_same_rows, collect_row_counts
from tests.tables import (
    LOOKUPS,
    append_parquet_files,
    parse_ts,
    make_booking,
    make_flight,
    make_message,
    write_source,
)

pytestmark = pytest.mark.side_by_side


def make_cabin_message(message_id: int, cabin_id: int, name: str = "Suite") -> dict:
    payload = {"table_name": "cabins", "cabin_id": cabin_id, "cabin_name": name}
    return {"message_id": message_id} | payload


def make_booking_with_unique_amount(booking_id: int, **values) -> dict:
    """Build a booking identifiable by its amount, since fact rows have no booking ID."""
    return make_booking(booking_id, **{"amount": booking_id} | values)


def test_reload_keeps_streamed_rows_and_drops_deleted_rows(
    spark, tmp_path, target, stored
):
    insert_logs = {
        "flight_inserts": [make_flight(3), make_flight(4)],
        "booking_inserts": [
            make_booking_with_unique_amount(3, flight_id=3, cabin_id=8),
            make_booking_with_unique_amount(4, flight_id=4),
            make_booking_with_unique_amount(5),
        ],
        "lookup_inserts": [make_cabin_message(5, 8), make_cabin_message(6, 9)],
    }
    exported_tables = {
        "flights": [make_flight(1), make_flight(2)],
        "bookings": [
            make_booking_with_unique_amount(1),
            make_booking_with_unique_amount(2, flight_id=2),
        ],
    }
    first_source = write_source(tmp_path / "first", **exported_tables, **insert_logs)
    streaming.load_and_follow(spark, first_source, target)

    # Flight 2 and cabin 7 are deleted. Flight 4, booking 5 and cabin 9 are exported, but changed.
    second_source = write_source(
        tmp_path / "second",
        flights=[
            make_flight(1),
            make_flight(4, carrier_id="HA", departure_ts=parse_ts("2016-05-01")),
        ],
        bookings=[
            make_booking_with_unique_amount(1),
            make_booking_with_unique_amount(5, amount=50),
            make_booking_with_unique_amount(6, flight_id=3),
        ],
        cabins=[*LOOKUPS["cabins"][:2], {"cabin_id": 9, "cabin_name": "Exported"}],
    )
    etl.load_warehouse(spark, second_source, target)
    append_parquet_files(
        tmp_path / "first",
        **insert_logs | {"lookup_inserts": [make_cabin_message(1, 9)]},
    )
    streaming.load_and_follow(spark, first_source, target)
    facts = stored(FACT_BOOKING, "amount", "carrier_id")
    assert facts == [(1, "UA"), (3, "UA"), (4, "HA"), (6, "UA"), (50, "UA")]
    assert stored(DIM_FLIGHT, "flight_id") == [1, 3, 4]
    assert stored(DIM_CABIN, "cabin_id", "cabin_name")[2:] == [
        (8, "Suite"),
        (9, "Exported"),
    ]
    assert Store(spark, target).read(DIM_TIME).count() == 525_600 + 2


def test_load_drops_streamed_rows_deleted_from_source(spark, tmp_path, target, stored):
    delete_request = {
        "request_id": 1,
        "requested_ts": parse_ts("2016-01-05"),
        "flight_id": 2,
        "cabin_id": 7,
    }
    tables = {
        "flights": [make_flight(1), make_flight(2)],
        "bookings": [
            make_booking_with_unique_amount(1),
            make_booking_with_unique_amount(2, flight_id=2),
        ],
    }
    source = write_source(tmp_path, **tables, delete_requests=[delete_request])
    streaming.sync_warehouse(spark, source, target)
    etl.delete_requested(spark, source, source)
    etl.load_warehouse(spark, source, target)
    assert stored(FACT_BOOKING, "amount") == stored(DIM_FLIGHT, "flight_id") == [1]
    assert stored(DIM_CABIN, "cabin_id") == [1, 2] and not stored(
        REJECTED_BOOKINGS, "booking_id"
    )


def test_load_releases_pending_bookings_atomically(
    spark, tmp_path, target, stored, monkeypatch
):
    pending_bookings = [
        make_booking_with_unique_amount(1, booking_ts=parse_ts("2015-06-01 10:00:30")),
        make_booking_with_unique_amount(2, cabin_id=99),
    ]
    streaming.sync_warehouse(
        spark,
        append_parquet_files(tmp_path / "inbox", bookings=pending_bookings),
        target,
    )
    export = write_source(tmp_path, flights=[make_flight(1)])
    version = Store(spark, target).version
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(etl.star_writer.StarWriter, "admission", lambda *_: 1 / 0)
        etl.load_warehouse(spark, export, target)
    assert Store(spark, target).version == version

    etl.load_warehouse(spark, export, target)
    assert Store(spark, target).version == version + 1 and stored(
        FACT_BOOKING, "amount"
    ) == [1]
    assert stored(REJECTED_BOOKINGS, "booking_id", "failed_rules") == [(2, "cabin_id")]


def test_initial_load_keeps_existing_dimension_rows_and_calendar_years(
    spark, tmp_path, target, stored
):
    source = write_source(
        tmp_path,
        flights=[make_flight(1)],
        flight_feed=[
            make_message(1, make_flight(1, cancelled=1)),
            make_message(2, make_flight(2)),
        ],
        lookup_inserts=[make_cabin_message(1, 8)],
        booking_inserts=[make_booking_with_unique_amount(1, flight_id=2, cabin_id=8)],
    )
    streaming.take_in_dimensions(spark, source, target)
    etl.merge_flight_changes(spark, source, target)
    etl.build_calendar(spark, source, target, year=2016)
    streaming.load_and_follow(spark, source, target)
    assert stored(DIM_FLIGHT, "flight_id", "cancelled") == [(1, 1), (2, 0)]
    assert stored(FACT_BOOKING, "flight_id", "cabin_id") == [(2, 8)]
    assert Store(spark, target).read(DIM_TIME).count() == 525_600 + 527_040


@pytest.mark.parametrize(
    "jobs", [[etl.refresh_warehouse], [etl.merge_flight_changes, etl.restate_facts]]
)
def test_stale_flight_message_does_not_overwrite_newer_data(
    spark, tmp_path, target, stored, jobs
):
    messages = {
        "newer": make_message(
            1, make_flight(1, cancelled=1, carrier_id="HA"), "2015-06-02"
        ),
        "older": make_message(2, make_flight(1, carrier_id="007"), "2015-06-01"),
    }
    for name, message in messages.items():
        tables = {
            "flights": [make_flight(1)],
            "bookings": [make_booking(1)],
            "flight_feed": [message],
        }
        source = write_source(tmp_path / name, **tables)
        for job in jobs:
            job(spark, source, target)
    assert (stored(DIM_FLIGHT, "cancelled"), stored(FACT_BOOKING, "carrier_id")) == (
        [1],
        ["HA"],
    )


def test_fact_table_and_copy_contain_each_row_once_regardless_of_job_order(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        flights=[make_flight(1)],
        bookings=[make_booking_with_unique_amount(1)],
        flight_feed=[
            make_message(1, make_flight(1, carrier_id="HA")),
            make_message(2, make_flight(2)),
        ],
        booking_feed=[
            make_message(1, make_booking_with_unique_amount(2, flight_id=2)),
            make_message(2, make_booking_with_unique_amount(3)),
        ],
        flight_inserts=[make_flight(3)],
        booking_inserts=[
            make_booking_with_unique_amount(1),
            make_booking_with_unique_amount(3),
            make_booking_with_unique_amount(4, flight_id=3, cabin_id=8),
        ],
        lookup_inserts=[make_cabin_message(1, 8)],
    )
    refresh_warehouse = etl.refresh_warehouse
    refresh_copy = layouts.refresh_composite_copy
    job_sequences = [
        (streaming.load_and_follow, refresh_warehouse, refresh_copy),
        (refresh_warehouse, streaming.follow_and_reload, refresh_copy),
        (
            etl.load_facts,
            refresh_copy,
            streaming.load_and_follow,
            etl.load_warehouse,
            refresh_warehouse,
        ),
    ]

    def run_and_verify(index: int) -> None:
        for job in job_sequences[index]:
            job(spark, source, f"{tmp_path}/{index}")
        store = Store(spark, f"{tmp_path}/{index}")
        facts_df = store.read(FACT_BOOKING)
        assert facts_df.agg(sort_array(collect_list("amount"))).first()[0] == [
            1,
            2,
            3,
            4,
        ]
        assert_same_rows(store.read(COMPOSITE_COPY)[facts_df.columns], facts_df)
        for dimension, n_rows in {DIM_FLIGHT: 3, DIM_CABIN: 4, DIM_CARRIER: 5}.items():
            assert (
                list(collect_row_counts(store.read(dimension), *dimension.key).values())
                == [1] * n_rows
            )

    with ThreadPoolExecutor(len(job_sequences)) as pool:
        list(pool.map(run_and_verify, range(len(job_sequences))))

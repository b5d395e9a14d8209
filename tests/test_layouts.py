"""Tests for correctness, partition pruning and data skipping in the fact table copies."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from flightmart import etl, layouts, reports
from flightmart.layouts.builds import FACT_BY_CANCELLED
from flightmart.layouts.copies import (
    COMPOSITE_COPY,
    LIST_COPY,
    RANGE_COPY,
    PartitionedCopy,
)
from flightmart.model.star import DIM_FLIGHT, FACT_BOOKING
from flightmart.plans.star import open_star
from flightmart.sources.store import Store
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_metric_values,
    collect_row_counts,
)
from tests.tables import (
    append_parquet_files,
    parse_ts,
    make_booking,
    make_flight,
    make_message,
    write_source,
)

JANUARY = ("2015-01-01", "2015-01-31")
FEBRUARY_TO_MARCH_1 = ("2015-02-01", "2015-03-01")


@pytest.fixture(scope="module")
def store(spark, awkward):
    store = Store(spark)
    for table in (RANGE_COPY, LIST_COPY, COMPOSITE_COPY):
        PartitionedCopy(store, table).build(open_star(spark, awkward))
    return store


def count_scanned_partitions(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


@pytest.mark.parametrize(
    ("table", "period", "carrier", "n_partitions"),
    [
        (RANGE_COPY, None, None, 3),
        (RANGE_COPY, JANUARY, "HA", 1),
        (RANGE_COPY, FEBRUARY_TO_MARCH_1, None, 2),
        (LIST_COPY, None, None, 6),
        (LIST_COPY, JANUARY, "HA", 1),
        (LIST_COPY, None, "XXXX", 1),
        (LIST_COPY, None, "007", 1),
        (LIST_COPY, None, "", 1),
        (LIST_COPY, None, "a/=", 1),
        (COMPOSITE_COPY, JANUARY, "HA", 1),
        (COMPOSITE_COPY, None, "UA", 3),
    ],
    ids=lambda value: getattr(value, "name", str(value)),
)
def test_scan_prunes_partitions_and_returns_all_matching_facts(
    spark, awkward, store, table, period, carrier, n_partitions
):
    expected_df = open_star(spark, awkward).facts()
    if period:
        expected_df = expected_df.filter(expected_df.departure_ts.between(*period))
    if carrier is not None:
        expected_df = expected_df.filter(expected_df.carrier_id == carrier)
    result_df = (
        PartitionedCopy(store, table).scan(period, carrier).select(FACT_BOOKING.columns)
    )
    assert count_scanned_partitions(result_df) == n_partitions
    assert not result_df.isEmpty()
    assert_same_rows(result_df, expected_df)


def test_partition_profile_of_stored_copy_matches_source_facts(spark, awkward, store):
    job = layouts.profile_partitions
    assert_matches_sql(job(spark, store.root), job, awkward)


def test_scans_use_partition_bounds_from_latest_build(spark, awkward, target):
    layouts.build_range_copy(spark, awkward, target)
    layouts.build_range_copy(
        spark, awkward, target, bounds=["2015-01-20", "2014-06-01"]
    )
    job = layouts.count_on_range_copy
    assert_matches_sql(job(spark, awkward, target), job, awkward)


def test_refresh_appends_files_to_affected_partitions_once(spark, tmp_path, target):
    source = write_source(
        tmp_path,
        flights=[
            make_flight(1),
            make_flight(2, carrier_id="XX", departure_ts=parse_ts("2014-12-31")),
        ],
        bookings=[make_booking(1)],
        booking_feed=[
            make_message(1, make_booking(2, flight_id=2)),
            make_message(2, make_booking(3, pax=None)),
        ],
    )

    def list_files():
        return set(Store(spark, target).read(COMPOSITE_COPY).inputFiles())

    layouts.build_composite_copy(spark, source, target)
    files_before = list_files()
    layouts.refresh_composite_copy(spark, source, target)
    rerun_df = layouts.refresh_composite_copy(spark, source, target)
    assert sorted(collect_row_counts(rerun_df)) == [
        (0, "_rest", 1, 0, 100),
        (1, "UA", 1, 0, 100),
    ]
    (new_file,) = list_files() - files_before
    assert (
        files_before < list_files()
        and "period_bucket=0/carrier_bucket=_rest" in new_file
    )


def test_clustered_fact_files_are_sorted_by_payment_id(spark, sample, target):
    layouts.build_clustered_tables(spark, sample, target)
    for uri in Store(spark, target).read(FACT_BOOKING).inputFiles():
        file = pq.ParquetFile(Path(unquote(urlparse(uri).path)))
        payment_ids = file.read(["payment_id"])["payment_id"].fill_null(0).to_pylist()
        assert payment_ids == sorted(payment_ids)


def test_filter_on_clustered_column_skips_most_rows(spark, large_sample, target):
    layouts.build_clustered_tables(spark, large_sample, target)
    for table, condition in (
        (FACT_BOOKING, "payment_id = 3"),
        (DIM_FLIGHT, "cancelled = 1"),
    ):
        df = Store(spark, target).read(table)
        (n_scanned,) = get_metric_values(
            df.filter(condition).groupBy().count(), "Scan", "numOutputRows"
        )
        assert 0 < n_scanned < df.count() / 2


def test_leaf_lookup_scans_one_partition(store):
    leaf_df = PartitionedCopy(store, COMPOSITE_COPY).leaf(0, "HA")
    assert count_scanned_partitions(leaf_df) == 1 and not leaf_df.isEmpty()


def test_flagged_copy_is_partitioned_by_cancelled_and_result_reads_only_its_files(
    spark, tmp_path, target
):
    flights = [
        make_flight(1),
        make_flight(2, cancelled=1),
        make_flight(3, cancelled=None),
    ]
    bookings = [make_booking(i, flight_id=i) for i in (1, 2, 3)]
    source = write_source(tmp_path, flights=flights, bookings=bookings)
    result_df = layouts.build_flagged_copy(spark, source, target)
    files = Store(spark, target).read(FACT_BY_CANCELLED).inputFiles()
    assert set(result_df.inputFiles()) == set(files)
    partition_values = {
        file.split("/")[-2].removeprefix("cancelled=") for file in files
    }
    assert partition_values == {"0", "1", "__HIVE_DEFAULT_PARTITION__"}
    assert pq.read_schema(urlparse(files[0]).path).names == FACT_BOOKING.columns


def test_refunds_are_sorted_by_carrier_and_cabin_with_totals_last(spark, tmp_path):
    flights = [
        make_flight(1, cancelled=1),
        make_flight(2, cancelled=1, carrier_id="HA"),
    ]
    bookings = [
        make_booking(1, cabin_id=2),
        make_booking(2),
        make_booking(3, flight_id=2),
    ]
    source = write_source(tmp_path, flights=flights, bookings=bookings)
    rows = layouts.refunds_on_range_copy(spark, source).collect()
    assert [(row.carrier_id, row.cabin_name) for row in rows] == [
        ("HA", "FIRST"),
        ("HA", None),
        ("UA", "FIRST"),
        ("UA", "Économie"),
        ("UA", None),
        (None, None),
    ]


@pytest.mark.parametrize("is_loaded", [False, True], ids=["export", "warehouse"])
def test_copies_refresh_only_when_source_changes(spark, tmp_path, target, is_loaded):
    january_flight = make_flight(
        1, carrier_id="HA", cancelled=1, departure_ts=parse_ts("2015-01-10")
    )
    feed = [make_message(1, make_booking(3))]
    export = write_source(
        tmp_path,
        flights=[january_flight],
        bookings=[make_booking(1)],
        booking_feed=feed,
    )
    source = f"{tmp_path}/warehouse" if is_loaded else export

    def collect_booking_counts():
        refunds_df = layouts.refunds_on_range_copy(spark, source, target, *JANUARY)
        return {
            *layouts.count_on_range_copy(spark, source, target).first(),
            *layouts.count_on_list_copy(spark, source, target).first(),
            *layouts.count_on_composite_copy(spark, source, target).first(),
            *reports.carrier_period_count(spark, source).first(),
            refunds_df.first().refund_amount // 100,
        }

    for n_bookings in (1, 2):
        if is_loaded:
            etl.load_warehouse(spark, export, source)
        assert collect_booking_counts() == {n_bookings}
        append_parquet_files(tmp_path, bookings=[make_booking(10 + n_bookings)])
    if is_loaded:
        etl.append_bookings(spark, export, source)
    assert collect_booking_counts() == {3}
    version = Store(spark, target).version
    assert collect_booking_counts() == {3} and Store(spark, target).version == version


def test_count_jobs_filter_by_carrier_and_period(spark, tmp_path):
    flights = [
        make_flight(1),
        make_flight(2, carrier_id="HA"),
        make_flight(3, departure_ts=parse_ts("2015-06-01")),
    ]
    bookings = [
        make_booking(i, flight_id=flight_id) for i, flight_id in enumerate((1, 2, 3, 3))
    ]
    source = write_source(tmp_path, flights=flights, bookings=bookings)
    range_counts, list_counts = (
        job(spark, source, carrier="UA", period=FEBRUARY_TO_MARCH_1).first().asDict()
        for job in (layouts.count_on_range_copy, layouts.count_on_list_copy)
    )
    assert range_counts == {"n_period": 2, "n_period_carrier": 1}
    assert list_counts == {"n_carrier": 3, "n_carrier_period": 1}

"""Tests that bucketed and keyed copies match the fact table while reducing scans and shuffles."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from flightmart import etl, layouts, reports
from flightmart.layouts.keyed import KEYED_FACTS, KeyedCopy
from flightmart.operators.z_order import ZOrder
from flightmart.plans.star import open_star
from flightmart.sources.store import Store
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_file_sizes,
    get_metric_values,
    get_executed_plan,
)
from tests.tables import (
    append_parquet_files,
    generate_edge_case_tables,
    make_booking,
    make_flight,
    write_source,
)

pytestmark = pytest.mark.side_by_side

PARQUET_SCAN_NODE = "Scan parquet"


@pytest.fixture(scope="module")
def keyed(spark, large_sample, tmp_path_factory) -> Store:
    target = str(tmp_path_factory.mktemp("keyed"))
    layouts.look_up_by_keys(spark, large_sample, target)
    return Store(spark, target)


def test_bucketed_join_avoids_shuffle_across_applications(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    folder = append_parquet_files(
        tmp_path / "it's here", **generate_edge_case_tables(seed=3)
    )
    facts_df = layouts.build_flight_buckets(session, folder, folder, n_buckets=4)
    assert "Exchange" not in get_executed_plan(facts_df)
    # One skewed flight key accounts for a third of the bookings, which are not bucketed.
    assert (
        max(get_metric_values(facts_df, "SortMergeJoin", "numOutputRows"))
        < 0.7 * facts_df.count()
    )

    (load_id,) = Store(spark, folder)._manifest["loads"]
    session.sql(f"DROP TABLE bookings_by_flight_{load_id}")
    reopened_df = open_star(session, folder).facts()
    assert "Exchange" not in get_executed_plan(reopened_df)
    unbucketed_source = append_parquet_files(
        tmp_path / "plain", **generate_edge_case_tables(seed=3)
    )
    assert_matches_sql(reopened_df, etl.load_facts, unbucketed_source)

    append_parquet_files(tmp_path / "it's here", bookings=[make_booking(5000)])
    assert open_star(session, folder).facts().count() == reopened_df.count() + 1


def test_flight_lookup_shuffles_only_logged_bookings(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    result_df = layouts.look_up_flights(session, sample)
    n_logged = spark.read.parquet(f"{sample}/booking_inserts.parquet").count()
    assert (
        max(get_metric_values(result_df, "Exchange", "shuffleRecordsWritten"))
        <= n_logged
    )


def test_z_order_key_falls_in_cell_matching_row_values(spark):
    extreme_values_expr = "CASE id % 9 WHEN 0 THEN 9223372036854775807 WHEN 1 THEN NULL ELSE -id * id END AS a"
    df = spark.range(2000).selectExpr(
        extreme_values_expr, "if(id % 3 = 0, 7, id % 50) AS b"
    )
    z_order = ZOrder.fit(df, ["a", "b"])
    keyed_rows = z_order.with_key(df, "key").collect()
    for row in keyed_rows:
        assert row.key >> z_order.cell_shift(3) in z_order.cells_holding(
            row.asDict(), 3
        )
    assert len({row.key >> z_order.cell_shift(2) for row in keyed_rows}) >= 12


@pytest.mark.parametrize("column", ["flight_id", "client_id", "payment_id"])
def test_single_key_filter_skips_most_files(spark, keyed, large_sample, column):
    files = get_file_sizes(keyed, KEYED_FACTS)
    result_df = KeyedCopy(keyed).facts(**{column: 2})
    assert (
        0
        < sum(get_metric_values(result_df, PARQUET_SCAN_NODE, "numFiles"))
        < 0.4 * len(files)
    )
    assert_same_rows(
        result_df, open_star(spark, large_sample).facts().filter(col(column) == 2)
    )

    column_index = KEYED_FACTS.columns.index(column)
    column_stats = [
        pq.read_metadata(file).row_group(0).column(column_index).statistics
        for file in files
    ]
    assert sum(
        stats.has_min_max and stats.min <= 2 <= stats.max for stats in column_stats
    ) < 0.4 * len(files)


def test_bloom_filters_skip_rows_for_absent_client_within_min_max_range(
    spark, tmp_path
):
    bookings = [
        make_booking(i, client_id=2 * i, flight_id=2, amount=6000)
        for i in range(20_000)
    ]
    etl.load_facts(
        spark,
        write_source(tmp_path, flights=[make_flight(2)], bookings=bookings),
        tmp_path,
    )
    lookups = (
        reports.find_bookings(spark, str(tmp_path), client_id)
        for client_id in (500, 501)
    )
    assert [
        sum(get_metric_values(df, PARQUET_SCAN_NODE, "numOutputRows")) for df in lookups
    ] == [20_000, 0]


def test_carrier_name_filter_uses_dynamic_partition_pruning(keyed):
    keyed_copy = KeyedCopy(keyed)
    result_df = keyed_copy.facts_of_carrier(keyed_copy.carrier_name("HA"))
    assert "dynamicpruning" in get_executed_plan(result_df)
    assert (
        get_metric_values(result_df, PARQUET_SCAN_NODE, "numOutputRows")[0]
        == result_df.count()
        > 0
    )
    assert keyed_copy.facts_of_carrier(keyed_copy.carrier_name("ha")).isEmpty()


def test_rows_per_sort_task_stay_bounded_for_highly_compressible_facts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flightmart.layouts.keyed.ROWS_PER_TASK", 500)
    bookings = [make_booking(i, amount=i) for i in range(20_000)]
    source = write_source(tmp_path, flights=[make_flight(1)], bookings=bookings)
    store = Store(spark)
    KeyedCopy(store).follow(open_star(spark, source))
    row_counts = [
        pq.read_metadata(file).num_rows for file in get_file_sizes(store, KEYED_FACTS)
    ]
    assert sum(row_counts) == 20_000 and max(row_counts) < 1000

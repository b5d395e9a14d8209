"""Tests that physical plans scale to large, skewed tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, get, lit, when

from flightmart import etl, network, quality, reports, streaming
from flightmart.model.table import make_fields
from flightmart.operators.joins import (
    aggregate_isolated,
    find_hot_keys,
    join_skewed,
    prefilter_by_keys,
)
from flightmart.operators.ranking import first_per_key
from flightmart.plans import facts
from flightmart.session import defaults
from flightmart.sources.store import Store
from flightmart.streaming.revised import MergeOnReadTable
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_metric_values,
    get_executed_plan,
)
from tests.tables import parse_ts, make_booking, make_flight, write_source

# Low thresholds that make Spark treat a few thousand rows like a very large table.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def large(spark):
    """Yield a session with LARGE_DATA_CONFIG and Spark's default, unforced skew join handling."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    with defaults(session, LARGE_DATA_CONFIG):
        yield session


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with defaults(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(reports.refunds(spark, sample))
    for pushed_filter in (
        "GreaterThanOrEqual(departure_ts",
        "(cancelled,1)",
        "LessThanOrEqual(pax,10)",
    ):
        assert pushed_filter in plan
    for unexpected in ("booking_ts", "payment_id", "aircraft_id", "Python"):
        assert unexpected not in plan


def test_skewed_partition_is_split_when_joining_rows_to_their_aggregates(large):
    df = large.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000).otherwise(0)
    )
    joined_df = df.join(
        aggregate_isolated(df, ["key"], F.sum("id").alias("total")), "key"
    )
    assert "skew=true" in get_executed_plan(
        aggregate_isolated(joined_df, ["key"], F.max(col("total") - col("id")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_skewed_broadcasts_hot_keys_and_matches_regular_join(large, how):
    # Three hot keys: one with a match, one without, and null.
    key = get(array(lit(7), lit(-1), lit(None), "id"), (col("id") % 4).cast("int"))
    df = large.range(8000, numPartitions=2).withColumn("key", key)
    lookup_df = large.range(5000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = join_skewed(df, lookup_df, "key", how)
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_first_per_key_applies_partial_limit_before_shuffle(large):
    df = large.range(1000, numPartitions=4).withColumn("key", col("id") % 2)
    assert "1, Partial" in get_executed_plan(first_per_key(df, "key", ["id"]))


def test_prefilter_by_keys_broadcasts_only_small_batches(large):
    df = large.range(100_000)
    filtered_df = prefilter_by_keys(df, large.range(10), "id")
    assert (
        filtered_df.count() == 10
        and "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    )
    assert prefilter_by_keys(df, large.range(50_000), "id") is df


def test_finds_hot_key_present_only_in_last_file(large, tmp_path):
    key = when(col("id") >= 80_000, -1).otherwise(floor(col("id") / 50))
    large.range(100_000, numPartitions=5).withColumn("key", key).write.parquet(
        f"{tmp_path}/rows"
    )
    assert find_hot_keys(large.read.parquet(f"{tmp_path}/rows"), "key") == [-1]


@pytest.mark.parametrize(
    "job",
    [
        etl.delete_requested,
        etl.preview_deletes,
        quality.fact_key_violations,
        streaming.load_and_follow,
        streaming.match_bookings_to_flights,
        streaming.take_in_bookings,
    ],
)
def test_jobs_match_sql_with_skewed_client_and_flight_keys(large, awkward, job):
    assert_matches_sql(job(large, awkward), job, awkward)


def test_constraint_report_shuffles_facts_at_most_twice(spark, large_sample):
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        report = quality.constraint_report(spark, large_sample)
        shuffle_row_counts = get_metric_values(
            report, "Exchange", "shuffleRecordsWritten"
        )
    n_bookings = spark.read.parquet(f"{large_sample}/bookings.parquet").count()
    assert (
        sum(n_bookings / 2 < n_rows <= n_bookings for n_rows in shuffle_row_counts) == 2
    )


def test_micro_batch_is_joined_to_flights_once(large, tmp_path, monkeypatch):
    join_calls = []
    original_with_flight = facts.with_flight
    monkeypatch.setattr(
        facts,
        "with_flight",
        lambda *args: join_calls.append(args) or original_with_flight(*args),
    )
    applied_changes, original_apply = [], Store.apply
    monkeypatch.setattr(
        Store,
        "apply",
        lambda store, change: applied_changes.append(change)
        or original_apply(store, change),
    )
    source = write_source(
        tmp_path,
        flights=[make_flight(1)],
        bookings=[make_booking(1), make_booking(2, pax=0)],
    )
    assert streaming.sync_bookings(large, source).count() == len(join_calls) == 1
    input_files = {
        file for df in applied_changes[-1].append.values() for file in df.inputFiles()
    }
    assert not any(
        "/flights.parquet" in file or "/flight_schedule/" in file
        for file in input_files
    )


def test_merge_on_read_lookup_does_not_shuffle_history(large):
    table = MergeOnReadTable("history", make_fields("bigint", "id"), ["id"])
    store = Store(large)
    for _ in range(2):
        store.publish(
            append=table.revise(store, large.range(20_000), table.read(store))
        )
    matched_df = table.matching(store, large.range(3), "id")
    assert sorted(matched_df.collect()) == [(0, 2), (1, 2), (2, 2)]
    assert sum(get_metric_values(matched_df, "Exchange", "shuffleRecordsWritten")) < 20


def test_hub_connections_splits_single_airport_day_across_blocks(large, tmp_path):
    legs = [("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "AAA")] * 600
    flights = [
        make_flight(
            i,
            origin_id=origin,
            dest_id=dest,
            departure_ts=parse_ts("2015-02-01") + timedelta(seconds=30 * i),
        )
        for i, (origin, dest) in enumerate(legs)
    ]
    source = write_source(tmp_path, flights=flights)
    result = network.hub_connections(large, source)
    assert_matches_sql(result, network.hub_connections, source)
    window_nodes = [
        line
        for line in get_executed_plan(result).splitlines()
        if "Window [sum(leaving" in line
    ]
    assert window_nodes and all("_block" in line for line in window_nodes)

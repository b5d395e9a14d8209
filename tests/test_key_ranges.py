"""Tests for lookups, edits and compaction on tables partitioned by key range."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from flightmart.etl.compaction import compact
from flightmart.etl.star_writer import StarWriter
from flightmart.model.star import BOOKING_LEDGER, FLIGHT_SCHEDULE, SCHEDULE_COLUMNS
from flightmart.model.table import KeyRanges, Table, make_fields
from flightmart.plans.calendar import prune_calendar_to_days, generate_minute_calendar
from flightmart.sources.edits import plan_delete
from flightmart.sources.ledger import (
    build_bitmaps,
    merged,
    filter_not_in_ledger,
    consume_new_messages,
)
from flightmart.sources.ranges import MAX_INTERVALS, KeySpans, partition_and_sort
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import SMALL_FILE_COUNT, Store
from flightmart.streaming.revised import MergeOnReadTable
from tests.compare import (
    get_file_sizes,
    get_metric_values,
    get_executed_plan,
    collect_row_counts,
)

pytestmark = pytest.mark.side_by_side

NUMBERS = Table(
    "numbers", make_fields("bigint", "id", "noise"), ("id",), ranges=KeyRanges("id")
)
RANGE_SIZE = 2**NUMBERS.ranges.bits


def numbers(spark, *range_args):
    return spark.range(*range_args).withColumn("noise", xxhash64("id"))


def make_ids_df(spark, ids):
    return spark.tvf.explode(lit(list(ids)).cast("array<bigint>")).toDF("id")


def count_scanned_rows(df) -> int:
    return sum(get_metric_values(df, "Scan parquet", "numOutputRows"))


def test_ledger_contains_exactly_the_inserted_ids(spark):
    inserted_ids = [
        -(2**63),
        -32769,
        -32768,
        -1,
        0,
        2,
        8,
        9,
        32768,
        65537,
        2**40,
        2**63 - 1,
    ]
    absent_ids = [
        None,
        1 - 2**63,
        -32767,
        -2,
        1,
        7,
        10,
        32769,
        65536,
        2**40 + 2**30,
        2**63 - 2,
    ]
    store = Store(spark)
    for ids in (inserted_ids[::2], [*inserted_ids[1::2], None], inserted_ids[:3]):
        store.publish(
            append={BOOKING_LEDGER: build_bitmaps(make_ids_df(spark, ids), "id")}
        )
    for _ in range(2):
        unmatched_df = filter_not_in_ledger(
            store, BOOKING_LEDGER, make_ids_df(spark, inserted_ids + absent_ids), "id"
        )
        assert collect_row_counts(unmatched_df) == {(key,): 1 for key in absent_ids}
        compact(store, BOOKING_LEDGER, fold=merged)
    assert max(collect_row_counts(store.read(BOOKING_LEDGER), "bucket").values()) == 1


def test_many_bitmaps_are_not_broadcast_despite_small_file_size(spark):
    store = Store(spark)
    batch_df = spark.range(0, 80 * RANGE_SIZE, 2**14)
    store.publish(
        {BOOKING_LEDGER: build_bitmaps(spark.range(0, RANGE_SIZE, 2**15), "id")}
    )
    unmatched_df = filter_not_in_ledger(store, BOOKING_LEDGER, batch_df, "id")
    assert (
        "Broadcast" not in get_executed_plan(unmatched_df)
        and unmatched_df.count() == batch_df.count() - 32
    )


def test_key_spans_cover_sparse_keys_within_max_intervals(spark):
    keys_df = spark.range(5000).select(xxhash64("id").alias("id"))
    spans = KeySpans.of(keys_df, NUMBERS.ranges)
    assert (
        len(spans.intervals) <= MAX_INTERVALS
        and keys_df.filter(spans.condition()).count() == 5000
    )


def test_batch_scan_size_is_independent_of_history_size(spark):
    def measure_batch_scan(n_ranges: int) -> list[int]:
        history_df = spark.range(1, n_ranges * RANGE_SIZE, 50).toDF("flight_id")
        schedule_df = history_df.withColumns(dict.fromkeys(SCHEDULE_COLUMNS, lit(None)))
        store = Store(spark)
        batch_df = spark.range(100).selectExpr("id booking_id", "id flight_id")
        store.publish(
            {
                FLIGHT_SCHEDULE: schedule_df,
                BOOKING_LEDGER: build_bitmaps(history_df, "flight_id"),
            }
        )
        lookups = StarWriter(store).unhandled(batch_df), store.near(
            FLIGHT_SCHEDULE, batch_df
        )
        assert [len(df.collect()) for df in lookups] == [98, 2]
        return [
            n for df in lookups for n in (len(df.inputFiles()), count_scanned_rows(df))
        ]

    assert measure_batch_scan(2) == measure_batch_scan(20)


def test_merge_on_read_scan_size_is_independent_of_table_size(spark):
    table = MergeOnReadTable("result", NUMBERS.fields, ["id"], NUMBERS.ranges)
    batch_df = spark.range(150)

    def measure_batch_scan(n_ranges: int) -> tuple[int, int]:
        store = Store(spark)
        history_df = numbers(spark, 0, n_ranges * RANGE_SIZE, 50)
        store.publish(append=table.revise(store, add=history_df))
        outdated_df = table.matching(store, spark.range(1), "id")
        store.publish(
            append=table.revise(store, add=numbers(spark, 1), withdraw=outdated_df)
        )
        current_df = table.matching(store, batch_df, "id").select("id", "revision")
        assert sorted(current_df.collect()) == [(0, 2), (50, 1), (100, 1)]
        return len(current_df.inputFiles()), count_scanned_rows(current_df)

    assert measure_batch_scan(2) == measure_batch_scan(20)


def test_batch_lookup_skips_most_rows_of_sorted_export(spark, tmp_path):
    numbers(spark, 0, 500_000, 1, 20).write.parquet(f"{tmp_path}/numbers.parquet")
    pruned_df = Source(spark, str(tmp_path)).near(
        NUMBERS, make_ids_df(spark, [7, None, 2**40])
    )
    assert [row.id for row in pruned_df.collect()] == [7] and count_scanned_rows(
        pruned_df
    ) <= 25_000


def test_messages_are_reprocessed_after_failed_step(spark):
    store = Store(spark)

    def consume_ids(*ids: int) -> list[int]:
        new_messages_df = consume_new_messages(
            store, BOOKING_LEDGER, make_ids_df(spark, ids).toDF("message_id")
        )
        return sorted(row.message_id for row in new_messages_df.collect())

    assert consume_ids(1, 1, 2) == [1, 2]
    with pytest.raises(InterruptedError), store.one_step():
        assert consume_ids(2, 3) == [3]
        raise InterruptedError
    assert consume_ids(1, 3) == [3]


def test_calendar_scan_is_pruned_to_batch_dates(spark):
    timestamps_df = spark.sql("SELECT TIMESTAMP_NTZ '2015-03-08 02:30:00' AS ts")
    pruned_df = prune_calendar_to_days(
        materialize(generate_minute_calendar(spark)), timestamps_df
    )
    assert (
        len(pruned_df.collect()) == 1440
        and count_scanned_rows(pruned_df) < 525_600 / 10
    )


def test_edit_tracks_unchanged_partitions_by_directory_instead_of_by_file(spark):
    store = Store(spark)
    df = numbers(spark, 0, 3 * RANGE_SIZE, 1000).repartition(SMALL_FILE_COUNT + 1)
    store.publish({NUMBERS: partition_and_sort(NUMBERS, df, gathered=False)})
    unchanged_parts = store.parts(NUMBERS)[1:]
    store.apply(plan_delete(store, NUMBERS, make_ids_df(spark, [0])))
    assert store.parts(NUMBERS)[:-1] == unchanged_parts and len(unchanged_parts) == 2
    assert store.read(NUMBERS).count() == df.count() - 1
    assert compact(store, NUMBERS) == (2 * (SMALL_FILE_COUNT + 1) + 1, 3)


@pytest.mark.parametrize("ranges", [NUMBERS.ranges, None])
def test_compaction_packs_to_target_size_and_rewrites_one_file_after_append(
    spark, ranges
):
    store = Store(spark)
    table = Table(NUMBERS.name, NUMBERS.fields, ranges=ranges)
    target_size = 300_000
    store.publish(
        {
            table: partition_and_sort(
                NUMBERS, numbers(spark, 0, 100_000, 1, 20), gathered=False
            )
        }
    )
    version = store.version
    compact(store, table, target_size)
    compacted_sizes = get_file_sizes(store, table)
    assert store.version == version + 1 and len(compacted_sizes) > 2
    assert all(
        0.7 * target_size < size <= target_size
        for size in sorted(compacted_sizes.values())[1:]
    )

    store.publish(append={table: numbers(spark, 1).coalesce(1)})
    compact(store, table, target_size)
    assert len(compacted_sizes.keys() - get_file_sizes(store, table)) == 1
    assert store.read(table).count() == 100_001

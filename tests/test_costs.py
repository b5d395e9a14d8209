"""Test that large tables are not shuffled unnecessarily and per-task memory stays bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from flightmart import etl
from flightmart.etl.full_load import FullLoad
from flightmart.layouts.copies import COMPOSITE_COPY, PartitionedCopy, open_copy
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.star import DIM_FLIGHT, FACT_BOOKING, FLIGHT_SCHEDULE
from flightmart.model.table import KeyRanges, Table, make_fields
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.plans.facts import build_facts, build_rejects, validate_new_bookings
from flightmart.plans.star import open_star
from flightmart.sources import placement
from flightmart.sources.edits import update
from flightmart.sources.placement import can_skip_shuffle
from flightmart.sources.ranges import KeySpans
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.revised import MergeOnReadTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.costs import measure_cost
from tests.tables import make_booking, make_flight, write_source

NUMBERS = Table(
    "numbers", make_fields("bigint", "id", "noise"), ranges=KeyRanges("id", bits=14)
)
N_FLIGHTS, N_BOOKINGS = 10_000, 100_000


@pytest.fixture
def large(spark):
    """Return a session whose broadcast threshold is too low for a few thousand rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


def numbers(spark, *range_args):
    return spark.range(*range_args).withColumn("noise", xxhash64("id"))


def write_synthetic_source(
    spark, folder, n_flights: int = N_FLIGHTS, n_bookings: int = N_BOOKINGS
) -> str:
    """Write flights across several key ranges. Some bookings have a null or unknown flight ID."""
    source = write_source(folder, flights=[make_flight(1)], bookings=[make_booking(1)])
    flight_id_expr = f"pmod(xxhash64(id), {n_flights + 20}) * 300 - 3000"
    exprs_by_table = {
        FLIGHTS: {"flight_id": "id * 300 - 3000"},
        BOOKINGS: {
            "booking_id": "id + 2",
            "amount": "id",
            "flight_id": f"if(id % 1000 = 0, NULL, {flight_id_expr})",
        },
    }
    for (table, column_exprs), n_rows in zip(
        exprs_by_table.items(), (n_flights, n_bookings), strict=True
    ):
        template_df = broadcast(Source(spark, source).read(table))
        df = spark.range(n_rows, numPartitions=2).crossJoin(template_df)
        df = df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        table.conform(df).write.mode("append").parquet(f"{source}/{table.name}.parquet")
    return source


def task_memory(session, n_partitions: int, action) -> int:
    """Measure task memory without AQE partition coalescing, as in stateful micro-batches."""
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return measure_cost(session, action).task_memory


def test_key_spans_memory_does_not_grow_with_partition_count(large):
    def compute_spans() -> None:
        spans = KeySpans.of(large.range(100_000), NUMBERS.ranges)
        assert spans.n_passing == 100_000 and not spans.has_null

    assert task_memory(large, 24, compute_spans) < 1.5 * task_memory(
        large, 2, compute_spans
    )


def test_compacted_table_lookup_memory_does_not_grow_with_partition_count(large):
    table = MergeOnReadTable("result", NUMBERS.fields, ["id"], NUMBERS.ranges)
    store = Store(large)
    for _ in range(2):
        store.publish(
            append=table.revise(store, numbers(large, 20_000), table.read(store))
        )
    table.compact(store)

    def look_up_keys() -> None:
        assert table.matching(store, large.range(0, 40_000, 2), "id").count() == 10_000

    assert task_memory(large, 24, look_up_keys) < 1.5 * task_memory(
        large, 2, look_up_keys
    )


def test_update_shuffles_only_updated_and_inserted_rows(large):
    df = numbers(large, 100_000).withColumn("id", F.expr("nullif(id % 50000, 7)"))
    store = Store(large)
    inserts_df = numbers(large, -100, 0)
    store.publish({NUMBERS: df})
    updates_df = materialize(
        numbers(large, 0, 50_000, 25).withColumn("noise", xxhash64("noise"))
    )
    changes = update(store, NUMBERS, updates_df, "id") + Changes(
        append={NUMBERS: inserts_df}
    )
    assert measure_cost(large, lambda: store.apply(changes)).shuffled_rows < 15_000
    expected_noise = F.expr("if(id % 25 = 0, xxhash64(xxhash64(id)), noise)")
    assert_same_rows(
        store.read(NUMBERS), df.withColumn("noise", expected_noise).union(inserts_df)
    )


def test_shuffle_is_skipped_only_if_output_file_count_is_low(large):
    sorted_df = numbers(large, 0, 100_000, 1, 40)
    assert can_skip_shuffle(NUMBERS, sorted_df)
    assert not can_skip_shuffle(
        NUMBERS, sorted_df.withColumn("id", pmod("noise", 100_000))
    )


def test_composite_copy_build_and_update_do_not_shuffle_unchanged_facts(
    large, tmp_path
):
    source = write_synthetic_source(large, tmp_path)
    etl.load_facts(large, source, source)
    star_store = Store(large, source)
    copy_store = Store(large)
    copy = PartitionedCopy(copy_store, COMPOSITE_COPY)
    assert (
        measure_cost(large, lambda: copy.build(open_star(large, source))).shuffled_rows
        < 1000
    )

    update_exprs = {
        "carrier_id": "'??'",
        "departure_ts": "departure_ts + INTERVAL 90 DAYS",
    }
    rescheduled_df = star_store.read(FLIGHT_SCHEDULE).filter("flight_id % 6000 = 0")
    rescheduled_df = materialize(
        rescheduled_df.withColumns(
            {name: F.expr(expr) for name, expr in update_exprs.items()}
        )
    )
    new_facts_df = materialize(star_store.read(FACT_BOOKING).filter("flight_id = 300"))
    changes = copy.following(rescheduled_df, new_facts_df)
    assert (
        measure_cost(large, lambda: copy_store.apply(changes)).shuffled_rows
        < N_BOOKINGS / 5
    )
    star_store.apply(update(star_store, FACT_BOOKING, rescheduled_df, "flight_id"))
    star_store.publish(append={FACT_BOOKING: new_facts_df})
    rebuilt_copy = open_copy(Store(large), COMPOSITE_COPY, open_star(large, source))
    assert_same_rows(copy.read(), rebuilt_copy.read())


def test_load_facts_shuffles_bookings_once(large, tmp_path, target):
    source = write_synthetic_source(large, tmp_path)
    cost = measure_cost(large, lambda: etl.load_facts(large, source, target))
    assert N_BOOKINGS < cost.shuffled_rows < 1.8 * N_BOOKINGS
    assert_matches_sql(Store(large, target).read(FACT_BOOKING), etl.load_facts, source)


@pytest.mark.parametrize("max_slot_rows", [0, 600])
def test_facts_in_oversized_slots_are_written_to_correct_key_ranges(
    large, tmp_path, monkeypatch, max_slot_rows
):
    monkeypatch.setattr(placement, "MAX_SLOT_ROWS", max_slot_rows)
    source = Source(large, write_synthetic_source(large, tmp_path))
    store = Store(large)
    facts_df = build_facts(source.read(BOOKINGS), source.read(FLIGHTS), to_store=True)
    stored_df = store.publish({FACT_BOOKING: facts_df})[FACT_BOOKING]
    assert_matches_sql(stored_df, etl.load_facts, source.folder)
    spans = KeySpans(FACT_BOOKING.ranges, [(-3000, -1), (2**20, 2**21 - 1)])
    assert_same_rows(
        store.within(FACT_BOOKING, spans), stored_df.filter(spans.condition())
    )


def test_batch_above_broadcast_threshold_does_not_shuffle_full_schedule(
    large, tmp_path
):
    source = Source(
        large,
        write_synthetic_source(large, tmp_path, n_flights=200_000, n_bookings=10_000),
    )
    lookups = open_star(large, source.folder).dimension
    validated_df = validate_new_bookings(
        source.read(BOOKINGS), source.read(FLIGHTS), lookups
    )
    assert measure_cost(large, lambda: materialize(validated_df)).shuffled_rows < 30_000
    matched_df = FACT_BOOKING.conform(validated_df.filter("has_flight"))
    assert_matches_sql(matched_df, etl.load_facts, source.folder)


def test_initialize_skips_shuffle_if_output_file_count_is_low(large, tmp_path):
    source = Source(large, write_synthetic_source(large, tmp_path))
    store = Store(large)
    tables = {table: source.read(table) for table in (BOOKINGS, FLIGHTS)}
    assert measure_cost(large, lambda: store.initialize(tables)).shuffled_rows < 1000
    for table, df in tables.items():
        assert_same_rows(store.read(table), df)
    assert len(store.parts(FLIGHTS)) == 4
    assert not any(
        large.conf.get(name, None) for name in placement.SORTABLE_SCAN_SETTINGS
    )


def test_flagging_few_duplicate_keys_does_not_shuffle_all_messages(large):
    key = F.expr("if(id < 5, id + 30000, id)")
    messages_df = materialize(numbers(large, 50_000).withColumn("key", key))
    results = []

    def flag_duplicates() -> None:
        flagged_df = flag_later_duplicates(
            messages_df, "key", "id", lit(True), "late", measured=True
        )
        results.append(materialize(flagged_df))

    assert measure_cost(large, flag_duplicates).shuffled_rows < 55_000
    assert sorted(row.id for row in results[0].filter("late").collect()) == [
        *range(30_000, 30_005)
    ]


def test_reload_preserves_streamed_flights_without_shuffling_exported_flights(
    large, tmp_path
):
    source = Source(large, write_synthetic_source(large, tmp_path, n_bookings=10))
    store = Store(large)
    exported_df = DIM_FLIGHT.conform(source.read(FLIGHTS))
    stale_df = exported_df.filter("flight_id = 300").withColumn("seats", lit(1))
    streamed_df = stale_df.withColumn("flight_id", col("flight_id") + 1)
    store.publish({DIM_FLIGHT: stale_df.union(streamed_df)})
    changes = FullLoad(source, store).dimensions([DIM_FLIGHT])
    assert (
        measure_cost(large, lambda: store.apply(changes)).shuffled_rows < N_FLIGHTS / 10
    )
    assert_same_rows(store.read(DIM_FLIGHT), exported_df.union(streamed_df))


def test_rejecting_few_bookings_does_not_shuffle_all_flights(large, tmp_path):
    source = Source(large, write_synthetic_source(large, tmp_path))
    bookings_df = source.read(BOOKINGS).withColumn(
        "pax", F.expr("if(amount % 200 = 3, 11, pax)")
    )
    flights_df = source.read(FLIGHTS)
    rejected_df = build_rejects(bookings_df, flights_df)
    assert (
        measure_cost(large, lambda: materialize(rejected_df)).shuffled_rows
        < N_FLIGHTS / 4
    )
    expected_df = bookings_df.filter("pax = 11").join(flights_df, "flight_id")
    assert_same_rows(rejected_df.select(expected_df.columns), expected_df)

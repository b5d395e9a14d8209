"""Compare the distributed operators with simple sequential reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    nullif,
    sort_array,
    when,
    zeroifnull,
)

from flightmart.operators import ordered
from flightmart.operators.allocation import OpenSupplies, allocate_first_fit
from flightmart.operators.bloom import BloomFilter, bloom_join
from flightmart.operators.components import connected_components
from flightmart.operators.dependencies import has_multiple_values
from flightmart.operators.keys import assign_keys
from flightmart.operators.ordered import OrderedGroups, running_max, running_min, total
from flightmart.operators.pagerank import pagerank
from flightmart.operators.paths import find_earliest_arrivals, find_shortest_paths
from tests import brute_force
from tests.compare import assert_same_rows, get_metric_values, collect_row_counts
from tests.tables import parse_ts


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 20,000 skewed rows, half in one group, with nulls in team, time and value."""
    return spark.range(20_000).select(
        "id",
        when(col("id") % 2 == 0, 0)
        .when(col("id") % 7 > 0, col("id") % 50)
        .alias("team"),
        nullif(F.hash("id") % 3, lit(0)).alias("time"),
        nullif(F.hash("id", "id") % 100, lit(5)).alias("value"),
    )


@pytest.mark.parametrize(("by", "rows_per_block"), [([], 500_000), (["team"], 20)])
def test_running_aggregates_match_window_functions(
    lopsided, monkeypatch, by, rows_per_block
):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", rows_per_block)
    value = col("value")
    groups = OrderedGroups(lopsided, by, ["time", "id"])
    result = groups.before(lopsided, sum=total(value), max=running_max(value))
    result = groups.after(result, min=running_min(value))

    preceding_window = Window.partitionBy(*by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = lopsided.select(
        "id",
        zeroifnull(F.sum(value).over(preceding_window.orderBy("time", "id"))).alias(
            "sum"
        ),
        F.max(value).over(preceding_window.orderBy("time", "id")).alias("max"),
        F.min(value)
        .over(preceding_window.orderBy(desc("time"), desc("id")))
        .alias("min"),
    )
    assert_same_rows(result.select(expected.columns), expected)


def test_skewed_group_is_split_across_blocks(lopsided):
    result = OrderedGroups(lopsided, ["team"], ["time", "id"]).before(
        lopsided, n=total(lit(1))
    )
    assert max(collect_row_counts(result, "team", "_block").values()) < 2_000


def test_assigned_keys_do_not_depend_on_partitioning(lopsided):
    first, second = (
        collect_row_counts(
            assign_keys(df, "key", ["time", "id"], after=lit(100)), "key", "id"
        )
        for df in (lopsided.coalesce(1), lopsided.repartition(13, "value"))
    )
    assert first == second
    assert sorted(key for key, _ in first) == list(range(101, 20_101))


def test_has_multiple_values_counts_null_as_distinct_value(spark):
    df = spark.sql(
        "VALUES (1, 5), (1, 5), (2, 5), (2, NULL), (3, NULL), (3, NULL), (4, 1), (4, 2) t(key, x)"
    )
    assert dict(df.groupBy("key").agg(has_multiple_values("x")).collect()) == {
        1: False,
        2: True,
        3: False,
        4: True,
    }


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_of_chain_star_and_cycle(
    spark, edges_per_task, n_scratch_tables
):
    chain, star = range(300), range(1000, 3000)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node"))
    )
    assert sorted(row[1] for row in members_df.collect()) == [
        [-2, -1],
        list(chain),
        list(star),
    ]
    assert n_scratch_tables() == 1


def test_pagerank_matches_brute_force_when_graph_spans_blocks(spark, n_scratch_tables):
    rng = random.Random(3)
    weights = {
        (rng.randrange(25), rng.randrange(28)): rng.randint(1, 99) for _ in range(90)
    }
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"src": src, "dst": dst, "weight": w} for (src, dst), w in weights.items()]
        )
    )
    scores_df = pagerank(
        spark.range(30).toDF("node"), edges_df, 0.5, tolerance=1e-3, rows_per_block=50
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(range(30), weights, 0.5), rel=1e-3
    )
    assert n_scratch_tables() == 1


def test_allocation_matches_brute_force_when_oversubscribed_group_spans_blocks(spark):
    rng = random.Random(5)
    max_wait = timedelta(hours=4)

    def make_rows(count: int, max_quantity: int) -> list[dict]:
        return [
            {
                "lane": rng.choice("aaaaaaaaab"),
                "id": i,
                "time": parse_ts("2015-01-01") + timedelta(hours=rng.randrange(60)),
                "quantity": rng.randint(1, max_quantity),
            }
            for i in range(count)
        ]

    demands = [
        row | {"priority": rng.randrange(3)} for row in make_rows(500, max_quantity=5)
    ]
    for row in demands[::3]:
        row["time"] = parse_ts("2015-01-01 11:00")
    supplies = make_rows(130, max_quantity=20)
    input_dfs = [
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (demands, supplies)
    ]
    allocations = dict(
        allocate_first_fit(*input_dfs, ["lane"], max_wait, max_uncut_rows=200).collect()
    )
    assert allocations == brute_force.first_fit(demands, supplies, max_wait)
    assert 0 < len(allocations) < len(demands)


def test_expired_and_exhausted_supplies_are_evicted():
    supplies = OpenSupplies()
    for now in range(10_000):
        supplies.add(key=now, time=now + 10, quantity=5, now=now)
        (allocation,) = supplies.serve(now, np.array([now]), np.array([5 - now % 2]))
        assert (allocation.supply_id, allocation.supply_time) == (now, now + 10)
    assert len(supplies) < 20


def test_allocation_step_count_scales_with_supplies_not_demands():
    quantities = np.random.default_rng(2).integers(1, 6, 5000)
    start = parse_ts("2015-01-01")
    supplies = OpenSupplies()
    for key in range(10):
        supplies.add(key, time=1, quantity=1001 + key, now=0)
    steps = list(supplies.serve(0, np.arange(5000), quantities))
    expected = brute_force.first_fit(
        [
            dict(lane=0, id=i, time=start, quantity=n, priority=0)
            for i, n in enumerate(quantities)
        ],
        [
            dict(lane=0, id=i, time=start + timedelta(1), quantity=1001 + i)
            for i in range(10)
        ],
        timedelta(1),
    )
    assert {i: step.supply_id for step in steps for i in step.demand_ids} == expected
    assert len(steps) <= 30 and len(expected) > 3000


@pytest.mark.parametrize("max_uncut_rows", [5000, 500_000])
def test_allocation_matches_brute_force_with_skewed_group_and_tied_timestamps(
    spark, max_uncut_rows
):
    rng = random.Random(8)
    max_wait = timedelta(hours=4)

    def make_row(row_id: int, hours: int, quantity: int) -> dict:
        time = parse_ts("2015-01-01") + timedelta(hours=hours)
        return {
            "lane": rng.choice("aaaaaaaabc"),
            "id": row_id,
            "time": time,
            "quantity": quantity,
        }

    demands = [
        make_row(
            i, rng.choice([1, 9, 11, 11, 11, 12, 13]), rng.choice([1, 2, 2, 3, 7, 90])
        )
        | {"priority": rng.randrange(500)}
        for i in range(30_000)
    ]
    supplies = [
        make_row(i, rng.randrange(18), rng.randint(1, 4000)) for i in range(120)
    ]
    input_dfs = [
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (demands, supplies)
    ]
    allocations = sorted(
        allocate_first_fit(*input_dfs, ["lane"], max_wait, max_uncut_rows).collect()
    )
    assert allocations == sorted(
        brute_force.first_fit(demands, supplies, max_wait).items()
    )
    assert 5000 < len(allocations) < 25_000


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "left"])
def test_rows_rejected_by_bloom_filter_are_not_shuffled(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(40_000).selectExpr(
        "nullif(id, 7) AS key", "id AS _word", "-id AS _key"
    )
    keys_df = session.range(0, 50_000, 20).selectExpr(
        "nullif(id, 40) AS key", "string(id) AS name"
    )
    joined_df = bloom_join(df, col("key"), keys_df, how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        df.join(keys_df, "key", how)
    )
    assert max(get_metric_values(joined_df, "Exchange", "shuffleRecordsWritten")) < 4000


def test_saturated_bloom_filter_respects_size_limit_without_false_negatives(spark):
    keys_df = spark.range(5000)
    bloom = BloomFilter.of(keys_df, max_words=16)
    assert bloom.words.count() == 16
    assert [df.count() for df in bloom.split(keys_df, col("id"))] == [5000, 0]
    empty_bloom = BloomFilter.of(keys_df.limit(0))
    assert [df.count() for df in empty_bloom.split(keys_df, col("id"))] == [0, 5000]


def test_join_based_and_search_based_shortest_paths_match(spark):
    rng, rows = random.Random(7), []
    for _ in range(60):
        departs = parse_ts("2015-02-01") + timedelta(minutes=15 * rng.randrange(-5, 60))
        endpoints = {
            "graph": rng.randrange(2),
            "src": rng.randrange(7),
            "dst": rng.randrange(8),
        }
        times = {
            "departs": departs,
            "arrives": departs + timedelta(minutes=rng.choice([15, 300])),
        }
        rows.append(endpoints | times | {"length": rng.randint(-1, 9)})
    schema = "graph int, src int, dst int, departs timestamp_ntz, arrives timestamp_ntz, length int"
    edges_df = spark.createDataFrame(pa.Table.from_pylist(rows), schema)
    assert_same_rows(
        find_shortest_paths(edges_df, ["graph"], 0),
        find_shortest_paths(edges_df, ["graph"]),
    )


def test_earliest_arrivals_match_full_scan_on_dense_schedule(spark):
    rng = random.Random(5)
    min_transfer = timedelta(minutes=45)
    trips = []
    for _ in range(3000):
        src = rng.randrange(9)
        departs = datetime(2015, 6, 1) + timedelta(minutes=rng.randrange(900))
        dst = src + rng.choice((-1, 1, 2))
        arrives = departs + timedelta(minutes=rng.randint(1, 90))
        trips.append({"src": src, "dst": dst, "departs": departs, "arrives": arrives})
    expected = {}
    for trip in sorted(trips, key=lambda trip: trip["departs"]):
        for origin in set(range(9)) - {trip["dst"]}:
            src_arrival = expected.get((origin, trip["src"]), datetime.max)
            if origin == trip["src"] or src_arrival <= trip["departs"] - min_transfer:
                best_arrival = expected.get((origin, trip["dst"]), datetime.max)
                expected[origin, trip["dst"]] = min(best_arrival, trip["arrives"])
    trips_df = spark.createDataFrame(pa.Table.from_pylist(trips))
    actual = find_earliest_arrivals(trips_df, "2015-02-01", min_transfer).collect()
    assert {(row.src, row.dst): row.arrives for row in actual} == expected

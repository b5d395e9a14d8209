"""Tests for publishing tables, reading sources, and managing scratch storage."""

from pathlib import Path
from shutil import copytree, ignore_patterns
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error

from flightmart.model.source import CABINS, CARRIERS, FLIGHTS, PAYMENT_METHODS
from flightmart.model.table import MissingColumnsError
from flightmart.session import defaults
from flightmart.sources.csv import read_lines
from flightmart.sources.edits import plan_compaction, plan_upsert
from flightmart.sources.scratch import (
    materialize,
    materialize_result,
    release,
    new_scratch_path,
)
from flightmart.sources.source import Source
from flightmart.sources.store import ConcurrentWriteError, Store
from tests.compare import get_file_sizes, collect_row_counts
from tests.tables import append_parquet_files, make_flight, write_source


def make_cabins_df(spark, *ids):
    return spark.tvf.explode(lit(list(ids))).select(
        lit("name").alias("cabin_name"),
        col("col").alias("cabin_id"),
        lit(0).alias("extra"),
    )


def read_stored_ids(spark, target):
    return sorted(row.cabin_id for row in Store(spark, target).read(CABINS).collect())


def test_publish_resolves_columns_by_name_and_enforces_schema(spark, target):
    Store(spark, target).publish({CABINS: make_cabins_df(spark, 1)})
    stored_df = Store(spark, target).read(CABINS)
    assert stored_df.dtypes == [("cabin_id", "bigint"), ("cabin_name", "string")]
    assert list(collect_row_counts(stored_df)) == [(1, "name")]
    with pytest.raises(MissingColumnsError, match="payment_id, payment_name"):
        Store(spark, target).publish({PAYMENT_METHODS: make_cabins_df(spark, 1)})


def test_append_compact_replace_and_drop(spark, target):
    store = Store(spark, target)
    assert read_stored_ids(spark, target) == []
    store.publish(append={CABINS: make_cabins_df(spark, 1, 2)})
    store.publish(append={CABINS: make_cabins_df(spark, 2)})
    store.apply(plan_compaction(store, CABINS))
    assert read_stored_ids(spark, target) == [1, 2, 2]
    assert len(store.read(CABINS).inputFiles()) == 1

    snapshot_df = store.read(CABINS)
    store.publish(replace={CABINS: make_cabins_df(spark, 3)})
    assert (read_stored_ids(spark, target), snapshot_df.count()) == ([3], 3)
    store.publish(drop=[CABINS])
    assert not Store(spark, target).has(CABINS)


def test_upsert_preserves_unaffected_files(spark, tmp_path):
    target = f"{tmp_path}/a b%20c"
    store = Store(spark, target)
    store.publish(
        {CABINS: make_cabins_df(spark, 1, 2, 3, 4).repartitionByRange(2, "cabin_id")}
    )
    sizes_before = get_file_sizes(store, CABINS)
    store.apply(
        plan_upsert(
            store,
            CABINS,
            make_cabins_df(spark, 4, 5).withColumn("cabin_name", lit("new")),
        )
    )
    assert read_stored_ids(spark, target) == [1, 2, 3, 4, 5]
    assert store.read(CABINS).filter("cabin_name = 'new'").count() == 2
    assert (
        len(sizes_before.keys() & get_file_sizes(store, CABINS)) == 1
        and len(sizes_before) == 2
    )


def test_store_opens_latest_version_when_oldest_manifest_is_missing(
    spark, target, tmp_path
):
    for cabin_id in (1, 2, 3):
        Store(spark, target).publish(append={CABINS: make_cabins_df(spark, cabin_id)})
    copy_dir = copytree(
        Path(target), tmp_path / "copy", ignore=ignore_patterns("*01.json*")
    )
    assert (Store(spark, copy_dir).version, read_stored_ids(spark, copy_dir)) == (
        3,
        [1, 2, 3],
    )


def test_source_reads_partition_columns_from_export(spark, tmp_path):
    cabins_df = CABINS.conform(make_cabins_df(spark, 1, 2))
    cabins_df.write.partitionBy("cabin_name").parquet(f"{tmp_path}/cabins.parquet")
    assert collect_row_counts(
        Source(spark, tmp_path).read(CABINS)
    ) == collect_row_counts(cabins_df)


@pytest.mark.parametrize("n_files", [3, 12])
def test_read_raises_when_any_file_is_missing_a_column(spark, tmp_path, n_files):
    for i in range(n_files):
        # This duration is the sentinel value the schema check uses to detect a missing column.
        append_parquet_files(
            tmp_path / "a b", flights=[make_flight(i, duration=-2147483641 + i)]
        )
    assert Source(spark, tmp_path / "a b").read(FLIGHTS).count() == n_files
    middle_file = sorted(tmp_path.glob("*/flights.parquet/*"))[n_files // 2]
    original_table = pq.read_table(middle_file)
    for column in ("cancelled", "flight_id", "dest_id", "arrival_ts"):
        pq.write_table(original_table.drop_columns(column), middle_file)
        with pytest.raises(
            MissingColumnsError, match=f"lacks {column} in .*{middle_file.name}"
        ):
            Source(spark, tmp_path / "a b").read(FLIGHTS)


def test_failed_write_publishes_no_tables(spark, target):
    Store(spark, target).publish({CABINS: make_cabins_df(spark, 1)})
    failing_df = spark.range(1).select(
        col("id").alias("payment_id"), raise_error("made to fail").alias("payment_name")
    )
    with pytest.raises(Exception, match="made to fail"):
        Store(spark, target).publish(
            {CABINS: make_cabins_df(spark, 2), PAYMENT_METHODS: failing_df}
        )
    assert read_stored_ids(spark, target) == [1]


def test_stale_writer_raises_concurrent_write_error(spark, target):
    first_writer = Store(spark, target)
    stale_writer = Store(spark, target)
    first_writer.publish(append={CABINS: make_cabins_df(spark, 1)})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish(append={CABINS: make_cabins_df(spark, 2)})
    assert read_stored_ids(spark, target) == [1]


def test_published_table_takes_precedence_over_export(spark, tmp_path):
    source_dir = write_source(tmp_path)
    Store(spark, source_dir).publish({CABINS: make_cabins_df(spark, 42)})
    assert list(
        collect_row_counts(Source(spark, source_dir).read(CABINS), "cabin_id")
    ) == [(42,)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"{i},name" if i % 9 else "" for i in range(400)],
        "b.csv": ["id", "x,y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = sorted(read_lines(spark, str(tmp_path), CARRIERS).collect())
    assert [row.line_id for row in rows] == list(range(1, 403))
    assert [(row.file_name[-5:], row.line_no, row.line_text) for row in rows] == [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]


def test_release_deletes_only_materialized_scratch_tables(
    spark, target, n_scratch_tables
):
    spark.range(3).write.parquet(target)
    input_df = spark.read.parquet(target)
    scratch_df = materialize(input_df)
    release(input_df, scratch_df.select("id"))
    assert input_df.count() == scratch_df.count() == 3
    release(scratch_df, scratch_df)
    assert n_scratch_tables() == 0


def test_materialize_result_cleans_up_intermediates_on_success_and_failure(
    spark, n_scratch_tables
):
    result_df = materialize_result(lambda: materialize(spark.range(5)).filter("id > 2"))
    with pytest.raises(AnalysisException):
        materialize_result(lambda: materialize(result_df).select("missing"))
    assert n_scratch_tables() == 1 and result_df.count() == 2


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="7", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/flightmart-7/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}))

"""Tests that purging removes expired files and keeps those that readers or writers still need."""

import os
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from flightmart import etl
from flightmart.jobs import load_expected_sql
from flightmart.model.source import CABINS, SOURCE_TABLES
from flightmart.sources.edits import plan_delete
from flightmart.sources.store import Store
from tests.compare import connect_duckdb, collect_row_counts
from tests.tables import append_parquet_files, generate_edge_case_tables

pytestmark = pytest.mark.side_by_side


def make_cabins_df(spark, *range_args):
    return spark.range(*range_args).selectExpr("id AS cabin_id", "'name' AS cabin_name")


def read_keys_on_disk(root, table) -> list:
    files = Path(root, table.name).rglob("*.parquet")
    return sorted(
        key for file in files for key in pq.ParquetFile(file).read()[0].to_pylist()
    )


def test_deleted_rows_are_removed_from_disk_after_retention_period(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    data_dir = append_parquet_files(tmp_path / "a b+c", **tables)
    export_files = set(Path(data_dir).glob("*.parquet/*"))
    retention_report = etl.erase_requested(
        spark, data_dir, data_dir, retention_hours=1
    ).collect()
    assert all(
        r.n_keys_on_disk == r.n_rows + r.n_deleted and not r.files_removed
        for r in retention_report
    )

    purge_reports = {
        row.table_name: row
        for row in etl.erase_requested(spark, data_dir, data_dir).collect()
    }
    with connect_duckdb(data_dir) as connection:
        deleted_keys = {
            row[:2]
            for row in connection.sql(
                load_expected_sql(etl.delete_requested)
            ).fetchall()
        }
    for table in SOURCE_TABLES:
        keys = [row[table.key_column] for row in tables[table.name]]
        remaining_keys = sorted(
            key for key in keys if (table.name, str(key)) not in deleted_keys
        )
        report = purge_reports[table.name]
        assert read_keys_on_disk(data_dir, table) == remaining_keys
        assert report.n_rows == report.n_keys_on_disk == len(remaining_keys)
        assert (report.files_removed > 0) == (len(remaining_keys) < len(keys))
    assert etl.purge_superseded(spark, data_dir, 0).isEmpty()
    assert set(Path(data_dir).glob("*.parquet/*")) == export_files


def test_purge_keeps_files_of_retained_versions_and_uncommitted_writes(spark, target):
    store = Store(spark, target)
    store.publish({CABINS: make_cabins_df(spark, 0, 3, 1, 3)})
    store.apply(plan_delete(store, CABINS, make_cabins_df(spark, 1)))
    for manifest in Path(target).glob("_manifests/*.json"):
        os.utime(manifest, (1e9, 1e9))
    snapshot_df = store.read(CABINS)
    store.apply(plan_delete(store, CABINS, make_cabins_df(spark, 2)))
    with store.one_step():
        store.publish(append={CABINS: make_cabins_df(spark, 7, 9, 1, 1)})
        store.apply(plan_delete(store, CABINS, make_cabins_df(spark, 7, 8)))
        expired_df = etl.purge_superseded(spark, target, retention_hours=1)
        assert list(
            collect_row_counts(expired_df, "n_files", "removed").elements()
        ) == [(1, True)]
    assert (
        read_keys_on_disk(target, CABINS) == [1, 2, 7, 8, 8]
        and snapshot_df.count() == 2
    )
    etl.purge_superseded(spark, target, retention_hours=0)
    assert (
        read_keys_on_disk(target, CABINS) == [2, 8] and store.read(CABINS).count() == 2
    )


def test_files_not_written_by_current_run_are_listed_but_not_removed(
    spark, tmp_path, target
):
    for start_id in (1, 2):
        Store(spark, target).publish({CABINS: make_cabins_df(spark, start_id, 3, 1, 1)})
    copied_target = str(copytree(target, tmp_path / "inherited"))
    (expired,) = etl.purge_superseded(spark, copied_target, 0).collect()
    assert not expired.removed and pq.read_table(expired.path).num_rows == 2
    assert etl.purge_superseded(spark, str(tmp_path), 0).isEmpty()

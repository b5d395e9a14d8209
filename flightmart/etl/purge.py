"""Physical removal of deleted rows, which remain in superseded files until those expire."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from flightmart.etl.deletes import delete_requested
from flightmart.functions.numbers import sum_or_zero
from flightmart.model.source import SOURCE_TABLES
from flightmart.model.table import Table
from flightmart.operators.joins import union_all
from flightmart.sources.retention import vacuum
from flightmart.sources.scratch import materialize_result
from flightmart.sources.source import Source
from flightmart.sources.store import Store


def purge_superseded(
    spark: SparkSession, source: str, retention_hours: float = 168.0
) -> DataFrame:
    """Vacuum a store's files that are referenced only by expired versions.

    A version expires ``retention_hours`` after the next one is published; the current one never
    does. Expired files written by this application are ``removed``. Those from earlier applications
    are only listed, for the storage owner to remove. Returns each expired file or directory.
    """
    return vacuum(Store(spark, source), timedelta(hours=retention_hours))


def erase_requested(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    retention_hours: float = 0.0,
) -> DataFrame:
    """Store any missing source tables, apply the delete requests, and run ``purge_superseded``.

    Returns per-table counts of deleted rows, remaining rows, distinct keys across all files on disk
    (current or superseded) and removed files. If the key count equals the remaining row count, no
    deleted row is left on disk.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    store.initialize(
        {table: inputs.read(table, updated_in=store) for table in SOURCE_TABLES}
    )

    def delete_and_purge() -> DataFrame:
        deleted = delete_requested(spark, source, store.root).withColumn(
            "n_deleted", lit(1)
        )
        purged = purge_superseded(spark, store.root, retention_hours).filter("removed")
        store.refresh()
        counts = [deleted, purged.withColumnRenamed("n_files", "files_removed")]
        counts += [_count_remaining(store, table) for table in SOURCE_TABLES]
        metric_columns = "n_deleted", "n_rows", "n_keys_on_disk", "files_removed"
        sums = (sum_or_zero(name).alias(name) for name in metric_columns)
        is_source_table = col("table_name").isin(
            [table.name for table in SOURCE_TABLES]
        )
        return (
            union_all(counts).filter(is_source_table).groupBy("table_name").agg(*sums)
        )

    return materialize_result(delete_and_purge)


def _count_remaining(store: Store, table: Table) -> DataFrame:
    reader = store.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
    on_disk = reader.parquet(f"{store.root}/{table.name}")
    n_keys = on_disk.agg(count_distinct(*table.key).alias("n_keys_on_disk"))
    n_rows = store.read(table).agg(count("*").alias("n_rows"))
    return union_all([n_rows, n_keys]).withColumn("table_name", lit(table.name))

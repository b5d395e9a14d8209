"""Compact the small files produced by appends and streaming writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trunc

from flightmart.model.star import FACT_BOOKING
from flightmart.model.table import Table
from flightmart.sources.edits import (
    TARGET_FILE_BYTES,
    plan_compaction,
    plan_range_merge,
)
from flightmart.sources.store import Store


def compact_facts(
    spark: SparkSession, source: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the fact table in ``source`` to a target file size of ``file_bytes``.

    The data is unchanged, files already at the target size are skipped, and a rerun rewrites
    nothing. Later appends and streaming writes are unaffected. Returns control totals per booking
    month, read after compaction, with the table's total file counts before and after.
    """
    store = Store(spark, source)
    if not store.has(FACT_BOOKING):
        raise FileNotFoundError(f"{source} holds no published fact")
    files_before, files_after = compact(store, FACT_BOOKING, file_bytes)
    return (
        store.read(FACT_BOOKING)
        .groupBy(trunc("booking_ts", "month").alias("booking_month"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("amount").alias("amount_total"),
            F.sum("pax").alias("pax_total"),
            lit(files_before).cast("bigint").alias("files_before"),
            lit(files_after).cast("bigint").alias("files_after"),
        )
    )


def compact(
    store: Store,
    table: Table,
    file_bytes: int = TARGET_FILE_BYTES,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[int, int]:
    """Compact a table in one atomic commit and return its file counts before and after.

    ``fold`` applies the table's merge-on-read logic to rows that share a key across loads.
    """
    files_before = store.n_files(table)
    marker_key = f"{table.name}.compacted"
    with store.one_step():
        version_before = store.last_change(table)
        if store.properties.get(marker_key) == [file_bytes, version_before]:
            return files_before, files_before
        if fold:
            store.apply(plan_range_merge(store, table, fold))
        # Merged files compress better than their inputs, so they may be small enough to merge again.
        while changes := plan_compaction(store, table, file_bytes):
            store.apply(changes)
        if store.last_change(table) != version_before:
            store.publish(
                properties={marker_key: [file_bytes, store.last_change(table)]}
            )
    return files_before, store.n_files(table)

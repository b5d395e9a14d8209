"""Bitmap tables that track sets of integer ids, such as those a stream has processed.

Each row covers 32,768 consecutive ids, and rows are range-partitioned. A batch reads only the
bitmaps for its own ids, so lookup cost does not grow with the set. Recording ids is append-only
and idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_or_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    shiftright,
    substring,
)

from flightmart.model.table import Table
from flightmart.operators.joins import hide_partitioning
from flightmart.sources.ranges import KeySpans
from flightmart.sources.scratch import materialize
from flightmart.sources.store import Store

# Each bitmap is 4 kB. The files compress so well that Spark's size estimate would be far too low.
MAX_BROADCAST_BITMAPS = 2048


def build_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """Build one bitmap per bucket from the non-null values of ``key``."""
    bitmap = bitmap_construct_agg(bitmap_bit_position(key)).alias("bitmap")
    non_null_rows = rows.filter(col(key).isNotNull())
    return non_null_rows.groupBy(bitmap_bucket_number(key).alias("bucket")).agg(bitmap)


def merged(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps into one row per bucket using bitwise OR."""
    return bitmaps.groupBy("bucket").agg(bitmap_or_agg("bitmap").alias("bitmap"))


def flag_in_ledger(
    store: Store, ledger: Table, rows: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column for whether ``key`` is in the ``ledger`` (false for nulls)."""
    if not store.parts(ledger):
        return rows.withColumn(flag, lit(False))
    bucketed = rows.withColumn("bucket", bitmap_bucket_number(key))
    spans = KeySpans.of(bucketed, ledger.ranges)
    bitmaps = merged(store.within(ledger, spans))
    if spans.n_passing <= MAX_BROADCAST_BITMAPS:
        bitmaps = broadcast(bitmaps)
    else:
        bitmaps = hide_partitioning(bitmaps, "bucket").hint("merge")
    position = bitmap_bit_position(key).cast("int")
    byte = conv(F.hex(substring("bitmap", shiftright(position, 3) + 1, 1)), 16, 10)
    is_set = getbit(byte.cast("int"), position % 8).eqNullSafe(1)
    return bucketed.join(bitmaps, "bucket", "left").select(
        *rows.columns, is_set.alias(flag)
    )


def filter_not_in_ledger(
    store: Store, ledger: Table, rows: DataFrame, key: str
) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in the ``ledger``."""
    return (
        flag_in_ledger(store, ledger, rows, key, "_entered")
        .filter("NOT _entered")
        .drop("_entered")
    )


def consume_new_messages(store: Store, ledger: Table, messages: DataFrame) -> DataFrame:
    """Return unseen messages, deduplicated and materialized, and record their ids in ``ledger``.

    Call this within the step that publishes their results, so that a failure rolls back both.
    """
    unseen = materialize(
        filter_not_in_ledger(store, ledger, messages, "message_id").distinct()
    )
    store.publish(append={ledger: build_bitmaps(unseen, "message_id")})
    return unseen

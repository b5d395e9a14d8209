"""Mark-and-sweep cleanup of files that a store's retained versions no longer reference."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    regexp_extract,
    split,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from flightmart.sources.files import Folder, list_files
from flightmart.sources.scratch import materialize
from flightmart.sources.store import Store, get_parent_dir, own_loads

EXPIRED_DDL = "table_name string, part string, n_files bigint, n_bytes bigint"
MANIFEST_DDL = "tables map<string, array<string>>, loads array<string>"


def find_expired_parts(store: Store, retention: timedelta) -> DataFrame:
    """Return the parts referenced only by versions superseded at least ``retention`` ago.

    A ``part`` is a directory if all its files have expired, and otherwise a single file. A load
    that is not listed in any manifest may belong to an in-progress write, so it never expires.
    """
    if retention < timedelta(0):
        raise ValueError("a retention period cannot be negative")
    spark = store.spark
    version = col("version")
    table_col = "table_name"
    if not (store.version and Folder(spark, store.root).last("*/load=*")):
        return spark.createDataFrame([], EXPIRED_DDL)
    manifests = spark.read.schema(MANIFEST_DDL).json(
        f"{store.root}/_manifests/[0-9]*.json"
    )
    parsed_version = (
        substring_index("_metadata.file_name", ".", 1).cast("bigint").alias("version")
    )
    is_past_retention = (
        col("_metadata.file_modification_time") <= current_timestamp() - retention
    )
    (min_retained_version,) = (
        manifests.filter(is_past_retention)
        .agg(zeroifnull(F.max(parsed_version)))
        .first()
    )
    manifests = manifests.select("*", parsed_version)
    retained_tables = manifests.filter(version >= min_retained_version).select(
        explode("tables").alias(table_col, "parts")
    )
    retained_parts = retained_tables.select(
        table_col, explode("parts").alias("part")
    ).distinct()
    eligible_loads = manifests.filter(version <= min_retained_version).select(
        explode("loads").alias("load")
    )

    relative_path = substring_index("path", "/load=", -1)
    files = list_files(spark, [f"{store.root}/*/load=*"]).select(
        regexp_extract("path", ".*/([^/]+)/load=", 1).alias(table_col),
        substring_index(relative_path, "/", 1).alias("load"),
        relative_path.alias("file"),
        "length",
    )
    segments = split("file", "/")
    path_prefixes = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    retained_files = files.withColumn("part", explode(path_prefixes)).join(
        retained_parts, [table_col, "part"]
    )
    expired_files = files.join(eligible_loads, "load", "left_semi").join(
        retained_files, [table_col, "file"], "left_anti"
    )
    retained_dirs = retained_files.select(
        table_col, get_parent_dir("file").alias("folder"), lit(True).alias("is_in_use")
    )
    part = when(col("is_in_use"), col("file")).otherwise(col("folder")).alias("part")
    return (
        expired_files.withColumn("folder", get_parent_dir("file"))
        .join(retained_dirs.distinct(), [table_col, "folder"], "left")
        .groupBy(table_col, part)
        .agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
    )


def vacuum(store: Store, retention: timedelta) -> DataFrame:
    """Delete the expired parts that this process wrote.

    Returns all expired parts with their ``path`` and a ``removed`` flag. The library only deletes
    data it wrote in the same run; the storage owner can safely delete the remaining paths.
    """
    expired_parts = materialize(find_expired_parts(store, retention))
    folder = Folder(store.spark, store.root)
    own_load_ids = [
        load_id for load_id, root in own_loads.copy().items() if root == store.root
    ]
    is_own_load = substring_index("part", "/", 1).isin(own_load_ids)
    relative_path = concat("table_name", lit("/load="), "part")
    for (part_path,) in (
        expired_parts.filter(is_own_load).select(relative_path).toLocalIterator()
    ):
        folder.remove(part_path)
    full_path = concat(lit(f"{store.root}/"), relative_path).alias("path")
    return expired_parts.select(
        "table_name", full_path, "n_files", "n_bytes", is_own_load.alias("removed")
    )

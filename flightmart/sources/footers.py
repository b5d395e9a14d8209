"""Parquet schema validation that rejects missing columns, which Spark would read as nulls."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from flightmart.model.table import Table
from flightmart.operators.joins import estimated_bytes
from flightmart.sources.files import Folder

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
MAX_DRIVER_CHECKED_FILES = 8
# Extreme values that fall outside the min/max statistics of nearly any real column.
MISSING_COLUMN_SENTINELS = {
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "string": "'\U0010ffff absent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000007'",
}

# Cache of validated file listings, as (table, hash of file names, size in bytes).
_validated_listings: set[tuple[Table, int, int]] = set()


def read_validated(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read ``paths`` as ``table``, checking every file for missing columns once per listing."""
    rows = spark.read.schema(table.ddl).parquet(*paths)
    files = rows._jdf.inputFiles()
    file_names_hash = spark._jvm.org.apache.commons.lang3.ArrayUtils.hashCode(files)
    cache_key = table, file_names_hash, estimated_bytes(rows)
    if cache_key not in _validated_listings:
        folder = Folder(spark, paths[0])
        for file in (
            files
            if len(files) <= MAX_DRIVER_CHECKED_FILES
            else _find_suspect_files(rows, table, paths)
        ):
            partition_columns = {
                segment.partition("=")[0].lower()
                for segment in file.split("/")
                if "=" in segment
            }
            if (columns := folder.parquet_columns(unquote(file))) is not None:
                table.require_columns(columns | partition_columns, f" in {file}")
        _validated_listings.add(cache_key)
    return rows


def _find_suspect_files(
    rows: DataFrame, table: Table, paths: Iterable[str]
) -> Iterable[str]:
    """Find files that may lack a column by defaulting missing columns to sentinel values.

    Executors use footer statistics to evaluate the sentinel filter for files with all columns.
    """
    sentinel_fields = [
        StructField(
            f.name,
            rows.schema[f.name].dataType,
            True,
            {"EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[f.type]},
        )
        for f in table.fields
    ]
    has_sentinel = " OR ".join(
        f"{field.name} = {MISSING_COLUMN_SENTINELS[field.type]}"
        for field in table.fields
    )
    matches = (
        rows.sparkSession.read.schema(StructType(sentinel_fields))
        .parquet(*paths)
        .filter(has_sentinel)
    )
    return (
        file
        for (file,) in matches.select("_metadata.file_path")
        .distinct()
        .toLocalIterator()
    )

"""Export and import full tables as CSV for exchange with external tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, length, lit, struct

from flightmart.functions.numbers import sum_or_zero
from flightmart.model.source import CSV_LINES, SOURCE_TABLES
from flightmart.model.table import Table, make_fields
from flightmart.operators.joins import union_all
from flightmart.operators.profile import profile
from flightmart.session import run_concurrently
from flightmart.sources.files import Folder, list_files
from flightmart.sources.quoted_csv import ROWS_PER_FILE, read_csv, write_csv
from flightmart.sources.scratch import materialize, release, new_scratch_path
from flightmart.sources.source import Source
from flightmart.sources.store import Store

EXCHANGE_TABLES = (*SOURCE_TABLES, CSV_LINES)
CORRUPT_RECORDS = Table(
    "corrupt_csv_records", make_fields("string", "table_name", "file_name", "raw_text")
)
NEEDS_QUOTES = '[,"\r\n]'


def export_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export the source tables and ``csv_lines`` to new ``<table>.csv`` directories in the target.

    Fields containing a comma, quote or line break are quoted. Returns each file's path and size.
    """
    inputs = Source(spark, source)
    output_dir = target or new_scratch_path(spark)
    paths = {table: f"{output_dir}/{table.name}.csv" for table in EXCHANGE_TABLES}
    writes = [
        partial(write_csv, inputs.read(t), t, paths[t], rows_per_file)
        for t in EXCHANGE_TABLES
    ]
    run_concurrently(spark, writes)
    return list_files(spark, paths.values()).select("path", "length")


def import_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Atomically overwrite all tables that have a ``<table>.csv`` file or directory in the source.

    Corrupt records are quarantined in ``corrupt_csv_records`` with their file name and raw text.
    Returns row, null and distinct counts per stored column. String columns also report their total
    character count and the number of values that require quoting.
    """
    source_dir = Folder(spark, source)
    store = Store(spark, target)
    tables = [
        table for table in EXCHANGE_TABLES if source_dir.exists(f"{table.name}.csv")
    ]
    if not tables:
        raise FileNotFoundError(f"{source} holds no table as CSV files")
    reads = [
        partial(materialize, read_csv(spark, t, f"{source}/{t.name}.csv"))
        for t in tables
    ]
    parsed = dict(zip(tables, run_concurrently(spark, reads), strict=True))
    is_valid = col("_text").isNull()
    name_col = col("table_name")
    corrupt_dfs = [
        store.read(CORRUPT_RECORDS).filter(
            ~name_col.isin([table.name for table in tables])
        )
    ]
    for table, records in parsed.items():
        corrupt_records = records.filter(~is_valid).select(
            lit(table.name), "_file", "_text"
        )
        corrupt_dfs.append(corrupt_records.toDF(*CORRUPT_RECORDS.columns))
    valid = {table: records.filter(is_valid) for table, records in parsed.items()}
    published = store.publish(valid | {CORRUPT_RECORDS: union_all(corrupt_dfs)})
    release(*parsed.values())
    return union_all(_describe_table(table, published[table]) for table in tables)


def round_trip_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the tables to the scratch directory and reimport them; see ``import_csv``."""
    staging_dir = new_scratch_path(spark)
    export_csv(spark, source, staging_dir)
    return import_csv(spark, staging_dir, target)


def _describe_table(table: Table, rows: DataFrame) -> DataFrame:
    string_aggs = [
        struct(
            lit(field.name).alias("column_name"),
            sum_or_zero(length(field.name)).alias("n_chars"),
            count_if(col(field.name).rlike(NEEDS_QUOTES)).alias("n_special"),
        )
        for field in table.fields
        if field.type == "string"
    ]
    stats = profile(rows, table.columns).select(
        "column_name", "n_rows", "n_nulls", "n_distinct"
    )
    if string_aggs:
        string_stats = rows.agg(array(*string_aggs).alias("texts")).select(
            inline("texts")
        )
        stats = stats.join(string_stats, "column_name", "left")
    return stats.select(lit(table.name).alias("table_name"), "*")

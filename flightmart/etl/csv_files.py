"""Load CSV files into typed tables. Invalid lines are quarantined and never fail the load.

Lines are read from the source's ``csv_lines`` table or, if ``csv_folder`` is given, from the
files in that directory matching ``<table>*.csv``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, md5, struct, to_json, unhex, when

from flightmart.model.source import AIRPORTS, CARRIERS, CSV_LINES, FLIGHTS
from flightmart.model.table import Field, Table
from flightmart.operators.joins import (
    flag_matches,
    prefilter_by_keys,
    union_all,
    anti_join,
)
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.session import run_concurrently
from flightmart.sources.csv import parse_lines, read_lines
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Store

# Lines read from files are numbered per table.
LINE_KEY = ["table_name", "line_id"]

# A hash of the table name, file name, line number and text of every loaded or rejected line.
PROCESSED_LINES = Table("handled_lines", (Field("digest", "binary"),))
REJECTED_LINES = Table("rejected_lines", (*CSV_LINES.fields, Field("reason", "string")))


def load_flight_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load pending flight CSV files into a typed table.

    Rows are appended to any existing flights in the target. Foreign keys are not validated.
    Returns the newly loaded flights with their source ``line_id``.
    """
    store = Store(spark, target)
    target_tables = Source(spark, store.root)
    if target_tables.has(FLIGHTS):
        store.initialize({FLIGHTS: target_tables.read(FLIGHTS)})
    lines = _read_pending_lines(Source(spark, source), [FLIGHTS], csv_folder)
    return load_lines(lines, [FLIGHTS], store)[FLIGHTS]


def load_lookup_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Append airports and carriers from pending CSV files to their lookup tables.

    Returns the union of both tables; rows added by this run include their source ``line_id``.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    output_columns = {AIRPORTS: ["code", "name", "state"], CARRIERS: ["code", "name"]}
    store.initialize({table: inputs.read(table) for table in output_columns})
    stored = {table: store.read(table) for table in output_columns}
    appended = load_lines(
        _read_pending_lines(inputs, list(stored), csv_folder), list(stored), store
    )
    return union_all(
        union_all([stored[table], appended[table]])
        .toDF(*columns, "line_id")
        .withColumn("table_name", lit(table.name))
        for table, columns in output_columns.items()
    ).select("table_name", "code", "name", "state", "line_id")


def load_lines(
    lines: DataFrame, tables: Sequence[Table], store: Store
) -> dict[Table, DataFrame]:
    """Append valid lines to their tables and quarantine the rest with their location and reason.

    Each key is loaded from its first valid line unless it already exists in the table. Lines are
    processed only once, so a file that was appended to or modified in place contributes only its
    new lines. Returns each table's new rows with their ``line_id``.
    """
    line_json = to_json(struct("table_name", "file_name", "line_no", "line_text"))
    lines = lines.filter(col("table_name").isin([table.name for table in tables]))
    lines = lines.withColumn("digest", unhex(md5(line_json)))
    pending = materialize(anti_join(lines, store.read(PROCESSED_LINES), "digest"))
    validated = run_concurrently(
        store.spark,
        [
            partial(_validate_lines, pending, table, store.read(table))
            for table in tables
        ],
    )
    is_valid = col("reason").isNull()
    accepted = {
        table: df.filter(is_valid).select(*table.columns, "line_id")
        for table, df in zip(tables, validated, strict=True)
    }
    rejected = union_all(
        df.filter(~is_valid).select(*LINE_KEY, "reason") for df in validated
    )
    if not pending.isEmpty():
        rejected = pending.join(rejected, LINE_KEY)
        store.publish(
            append={**accepted, REJECTED_LINES: rejected, PROCESSED_LINES: pending}
        )
    return accepted


def _read_pending_lines(
    inputs: Source, tables: Sequence[Table], csv_folder: str | None
) -> DataFrame:
    if csv_folder is None:
        return inputs.read(CSV_LINES)
    return union_all(
        read_lines(inputs.spark, f"{csv_folder}/{table.name}*.csv", table)
        for table in tables
    )


def _validate_lines(lines: DataFrame, table: Table, stored: DataFrame) -> DataFrame:
    """Parse the table's lines and set a rejection ``reason`` on invalid rows and duplicate keys."""
    key, reason = table.key_column, col("reason")
    parsed = parse_lines(lines.filter(col("table_name") == table.name), table)
    parsed = materialize(parsed.select(*table.columns, *LINE_KEY, "reason"))
    flagged = flag_later_duplicates(parsed, key, "line_id", reason.isNull(), "repeated")
    flagged = flag_matches(
        flagged, key, prefilter_by_keys(stored.select(key), parsed, key), "known"
    )
    key_violation = when(col("known"), "known key").when(
        col("repeated"), "repeated key"
    )
    return materialize(flagged.withColumn("reason", coalesce(reason, key_violation)))

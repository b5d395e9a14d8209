"""Strict CSV parsing: a header, then one row per line, with no quoting or trimming.

Spark's CSV reader accepts padded and signed numbers and several date formats, and does not report
where or why a line is invalid. This parser records the line number and rejection reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    when,
)

from flightmart.model.source import CSV_LINES
from flightmart.model.table import Field, Table
from flightmart.operators.ordered import OrderedGroups, total
from flightmart.operators.rules import failed_checks, missing_values, oversized_values
from flightmart.sources.scratch import materialize

TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# Maximum number of digits guaranteed to fit in a bigint.
BIGINT_DIGITS = 18


def read_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the files at ``path`` as numbered lines for ``table``, using the ``csv_lines`` schema.

    Large files are read in parallel splits. A line's number is its position within its split plus
    the line count of the preceding splits, which avoids sorting the lines.
    """
    split_keys = ["file_name", "_start"]
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("_start"),
            monotonically_increasing_id().alias("_row"),
            col("value").alias("line_text"),
        )
    )
    split_sizes = materialize(
        lines.groupBy(split_keys).agg(
            F.min("_row").alias("_first_row"), count("*").alias("_n")
        )
    )
    offsets = (
        OrderedGroups(split_sizes, [], split_keys)
        .before(split_sizes, _before_split=total(col("_n")))
        .withColumn(
            "_before_file", F.min("_before_split").over(Window.partitionBy("file_name"))
        )
    )
    line_id = col("_before_split") + col("_row") - col("_first_row") + 1
    return CSV_LINES.conform(
        lines.join(materialize(offsets), split_keys).withColumns(
            {
                "line_id": line_id,
                "line_no": line_id - col("_before_file"),
                "table_name": lit(table.name),
            }
        )
    )


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Drop header lines and add the table's typed columns and a rejection ``reason``.

    The reason is the line's first validation error, such as ``missing seats``, or null if valid.
    """
    raw_values = {
        field: nullif(get("_fields", i), lit(""))
        for i, field in enumerate(table.fields)
    }
    error_flags = {
        "malformed": {
            field.name: raw.isNotNull() & col(field.name).isNull()
            for field, raw in raw_values.items()
        },
        "missing": missing_values(table),
        "too long": oversized_values(table),
        "out of range": failed_checks(table),
    }
    reason = when(size("_fields") != len(table.fields), "wrong number of fields")
    for error_type, flags in error_flags.items():
        for column, flag in flags.items():
            reason = reason.when(flag, f"{error_type} {column}")
    return (
        lines.filter(col("line_no") != 1)
        .withColumn("_fields", split("line_text", ","))
        .withColumns(
            {
                field.name: _parse_field(raw, field, table)
                for field, raw in raw_values.items()
            }
        )
        .withColumn("reason", reason)
        .drop("_fields")
    )


def _parse_field(raw: Column, field: Field, table: Table) -> Column:
    """Cast ``raw`` to the field's type, returning null unless it matches the expected format."""
    if field.type == "string":
        return raw
    if field.type == "timestamp_ntz":
        pattern = TIMESTAMP_PATTERN
    else:
        unsigned = any(
            check.column == field.name and check.low is not None and check.low >= 0
            for check in table.checks
        )
        pattern = f"{'' if unsigned else '-?'}[0-9]{{1,{field.size or BIGINT_DIGITS}}}"
    return when(raw.rlike(rf"\A{pattern}\z"), raw.try_cast(field.type))

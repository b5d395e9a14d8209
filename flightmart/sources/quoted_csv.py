"""Reader and writer for RFC 4180-style CSV: UTF-8, a header, and quoting where needed.

Null is an empty field and an empty string is ``""``. Records may span lines, so files are not
splittable; the writer therefore limits the number of rows per file.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flightmart.model.table import Table

ROWS_PER_FILE = 1_000_000
# The parser aborts a file when a record exceeds this limit, so set it far above the default.
MAX_FIELDS = 2**21
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(
    rows: DataFrame, table: Table, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Conform ``rows`` to the table's schema and write them to the new directory ``path``."""
    writer = table.conform(rows).write.options(
        **DIALECT, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, lineSep="\n")


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read ``path`` with the table's schema, setting ``_text`` and ``_file`` on corrupt records.

    A record is corrupt if it has the wrong number of fields or a value that is invalid for its
    type. A file with a mismatched header is rejected, since all its columns could be misaligned.
    """
    records = spark.read.options(**DIALECT).csv(
        path,
        f"{table.ddl}, _text string",
        multiLine=True,
        enforceSchema=False,
        maxColumns=MAX_FIELDS,
        # Defaults to the NUL character, which the parser would then strip from strings.
        charToEscapeQuoteEscaping='"',
        columnNameOfCorruptRecord="_text",
        # Use a random sentinel so only empty fields are read as null. The default also matches "".
        nullValue=uuid4().hex,
    )
    corrupt_file_path = when(col("_text").isNotNull(), col("_metadata.file_path"))
    return records.withColumn("_file", corrupt_file_path)

"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "an",
    "be",
    "cor",
    "de",
    "en",
    "fa",
    "gi",
    "ho",
    "lu",
    "ma",
    "ne",
    "ra",
    "sí",
    "to",
)
# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "cell content count fingerprint group held_out ids key label n original payload position rank"
    " row scan score seed start word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  ÉCOLE école İstanbul straße ΣΊΣΥΦΟΣ  ",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}spaces\x1c\x85here e\N{COMBINING ACUTE ACCENT}",
    "日本語の文章です。𝒩 🙂 \x00 end",
    "again " * 300,
    "x" * 3000,
    "1234 5.6 ... !!! $$$",
]


def generate_text(
    rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(Random(9), 30_000)], first_id)
    )
    return [*rows, rows[4], (None, "nobody owns this text")]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, arrow_schema)
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in arrow_schema.names
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def split_ascii_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples sorted by their first column, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: (row[0] is not None, row[0] or 0))

"""Source table setup: store the tables with their declared schemas and seed the lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from flightmart.model.source import CABINS, PAYMENT_METHODS, SOURCE_TABLES
from flightmart.operators.joins import union_all
from flightmart.operators.keys import max_key
from flightmart.operators.profile import profile
from flightmart.sources.source import Source
from flightmart.sources.store import Store

# The standard cabins and payment methods, in id assignment order.
STANDARD_NAMES = {
    CABINS: ("FIRST", "BUSINESS", "ECONOMY"),
    PAYMENT_METHODS: ("CASH", "CARD", "TRANSFER BANCAR"),
}


def store_source_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the seven source tables with their declared column names, order and types.

    Nothing is stored if any table is missing a declared column. Returns the row, null and distinct
    counts of every column, read back from the stored tables.
    """
    inputs = Source(spark, source)
    stored = Store(spark, target).publish(
        {table: inputs.read(table) for table in SOURCE_TABLES}
    )
    profile_columns = ["column_name", "position", "n_rows", "n_nulls", "n_distinct"]
    return union_all(
        profile(df, table.columns).select(
            lit(table.name).alias("table_name"), *profile_columns
        )
        for table, df in stored.items()
    )


def seed_lookups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert missing standard cabins and payment methods, continuing each table's id sequence.

    Returns both tables, with ``seeded`` marking the rows that this run added.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    store.initialize({table: inputs.read(table) for table in STANDARD_NAMES})
    existing = {table: store.read(table) for table in STANDARD_NAMES}
    added = store.publish(
        append={
            table: _build_missing_members(existing[table], STANDARD_NAMES[table])
            for table in existing
        }
    )
    return union_all(
        df.select(lit(table.name), *table.columns, lit(seeded)).toDF(
            "table_name", "id", "name", "seeded"
        )
        for seeded, tables in ((False, existing), (True, added))
        for table, df in tables.items()
    )


def _build_missing_members(lookup: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build rows for the ``names`` missing from ``lookup``, a two-column (key, name) table."""
    key_column, name_column = lookup.columns
    expected = lookup.sparkSession.tvf.posexplode(lit(list(names))).toDF(
        "place", name_column
    )
    new_key = max_key(lookup, key_column) + row_number().over(Window.orderBy("place"))
    return expected.join(lookup, name_column, "left_anti").withColumn(
        key_column, new_key
    )

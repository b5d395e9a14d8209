"""Apply cascading deletes to the source tables.

Deletes cascade along the declared foreign keys: from carrier or airport to flight, and from
traveler, flight, cabin or payment method to booking. Only existing rows can be deleted, so a null
or dangling foreign key never triggers a delete.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, struct, when

from flightmart.functions.numbers import sum_or_zero
from flightmart.model.source import (
    BOOKINGS,
    DELETE_REQUESTS,
    FLIGHTS,
    SOURCE_TABLES,
    TRAVELERS,
)
from flightmart.model.star import DELETED_KEYS
from flightmart.model.table import ForeignKey
from flightmart.operators.joins import (
    flag_matches,
    aggregate_isolated,
    join_skewed,
    union_all,
)
from flightmart.operators.rules import any_flag_set, count_set_flags
from flightmart.session import run_concurrently
from flightmart.sources.edits import plan_delete
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, RowsByTable, Store

# Tables a delete request can target, each through a request column named after the table's key.
DELETABLE_TABLES = [
    table for table in SOURCE_TABLES if table.key_column in DELETE_REQUESTS.columns
]

# Foreign keys that link a request, a flight and a booking on that flight to a targeted row.
REQUEST_FOREIGN_KEYS = [
    ForeignKey(table.key_column, table) for table in DELETABLE_TABLES
]
FLIGHT_FOREIGN_KEYS = [ForeignKey("flight_id", FLIGHTS), *FLIGHTS.foreign_keys]
BOOKING_FOREIGN_KEYS = [key for key in BOOKINGS.foreign_keys if key.parent != FLIGHTS]


def delete_requested(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested source rows and their dependent rows in one atomic commit.

    For tables already in the target, only the parts containing deleted rows are rewritten. The star
    schema is unchanged until the next full load. Returns the table name and key of every deleted
    row, and whether its deletion was requested directly.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    tables = {table: inputs.read(table, updated_in=store) for table in SOURCE_TABLES}
    deleted_keys = resolve_cascade_deletes(
        tables, _get_requested_keys(tables, inputs.read(DELETE_REQUESTS))
    )
    changes = Changes()
    for table, rows in tables.items():
        keys = deleted_keys[table].select(table.key_column)
        if not store.has(table):
            changes += Changes(
                replace={table: rows.join(keys, table.key_column, "left_anti")}
            )
        elif not keys.isEmpty():
            changes += plan_delete(store, table, keys)
    delete_log = union_all(
        keys.select(
            lit(table.name).alias("table_name"),
            col(table.key_column).cast("string").alias("row_key"),
            "requested",
        )
        for table, keys in deleted_keys.items()
    )
    if changes:
        star_deletes = delete_log.filter(col("table_name") != TRAVELERS.name)
        store.apply(changes + Changes(append={DELETED_KEYS: star_deletes}))
    return delete_log


def preview_deletes(spark: SparkSession, source: str) -> DataFrame:
    """Total the flights, bookings and revenue that each delete request would remove on its own.

    Joining requests to the affected rows would duplicate a large carrier's bookings for every
    request that targets it. To avoid this fan-out, rows are pre-aggregated per combination of
    requested keys, and each request's totals are derived by inclusion-exclusion.
    """
    inputs = Source(spark, source)
    requests = inputs.read(DELETE_REQUESTS)
    requested_keys = _get_requested_keys(
        {table: inputs.read(table) for table in DELETABLE_TABLES}, requests
    )

    flight_columns = [fk.column for fk in FLIGHT_FOREIGN_KEYS]
    flights = materialize(
        _nullify_unrequested_keys(
            inputs.read(FLIGHTS).withColumn("leg", col("flight_id")),
            FLIGHT_FOREIGN_KEYS,
            requested_keys,
        )
        .select("leg", *flight_columns)
        .dropna("all", subset=flight_columns)
    )
    source_bookings = inputs.read(BOOKINGS).withColumnsRenamed(
        {"flight_id": "leg", "amount": "amount_lost"}
    )
    bookings = _nullify_unrequested_keys(
        source_bookings, BOOKING_FOREIGN_KEYS, requested_keys
    )
    bookings = join_skewed(bookings, flights, "leg", "left", source_bookings)
    affected = [
        _explode_key_combinations(flights, FLIGHT_FOREIGN_KEYS).withColumn(
            "n_flights", lit(1)
        ),
        _explode_key_combinations(
            bookings, FLIGHT_FOREIGN_KEYS + BOOKING_FOREIGN_KEYS
        ).withColumn("n_bookings", lit(1)),
    ]
    measures = ["n_flights", "n_bookings", "amount_lost"]
    sums = [sum_or_zero(name).alias(name) for name in measures]
    sign = when(col("n_keys") % 2 == 1, 1).otherwise(-1)
    signed_terms = (
        _explode_key_combinations(requests, REQUEST_FOREIGN_KEYS)
        .join(
            aggregate_isolated(union_all(affected), ["combination"], *sums),
            "combination",
        )
        .select("request_id", *((sign * col(name)).alias(name) for name in measures))
    )
    return (
        union_all([signed_terms, requests.select("request_id")])
        .groupBy("request_id")
        .agg(*sums)
    )


def resolve_cascade_deletes(
    tables: RowsByTable, requested_keys: RowsByTable
) -> RowsByTable:
    """Return the keys to delete per table, including cascades, with a ``requested`` flag.

    ``tables`` must list parents before children, and all ``requested_keys`` must exist.
    """
    deleted_keys = {}
    for table, rows in tables.items():
        key = table.key_column
        direct_keys = requested_keys.get(table, rows.select(key).limit(0)).withColumn(
            "requested", lit(True)
        )
        affected = [direct_keys]
        for fk in table.foreign_keys:
            parent_keys = deleted_keys[fk.parent].drop("requested").toDF(fk.column)
            children = join_skewed(rows, parent_keys, fk.column, "left_semi")
            affected.append(children.select(key, lit(False).alias("requested")))
        deduplicated = (
            union_all(affected).groupBy(key).agg(F.max("requested").alias("requested"))
        )
        deleted_keys[table] = (
            materialize(deduplicated) if table.foreign_keys else direct_keys
        )
    return deleted_keys


def _get_requested_keys(tables: RowsByTable, requests: DataFrame) -> RowsByTable:
    """Return each table's existing keys that appear in a delete request."""
    writes = []
    for table in DELETABLE_TABLES:
        key = table.key_column
        keys = (
            tables[table]
            .select(key)
            .join(requests.select(key).distinct(), key, "left_semi")
        )
        writes.append(partial(materialize, keys))
    return dict(
        zip(
            DELETABLE_TABLES,
            run_concurrently(requests.sparkSession, writes),
            strict=True,
        )
    )


def _nullify_unrequested_keys(
    source_df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    requested_keys: RowsByTable,
) -> DataFrame:
    """Set foreign key values to null unless they appear in ``requested_keys``."""
    df = source_df
    for fk in foreign_keys:
        flagged = flag_matches(
            df, fk.column, requested_keys[fk.parent], "_named", source_df
        )
        value = when(col("_named"), col(fk.column))
        df = flagged.withColumn(fk.column, value).drop("_named")
    return df


def _explode_key_combinations(
    rows: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Explode each row into one row per non-empty ``combination`` of its foreign key values.

    ``n_keys`` counts the non-null values. A combination has at most one value per parent table, so
    it never includes both a flight's origin and destination airports.
    """
    for table in DELETABLE_TABLES:
        (key_field,) = table.pick(table.key_column)
        fk_columns = [fk.column for fk in foreign_keys if fk.parent == table]
        candidates = array_distinct(array(lit(None).cast(key_field.type), *fk_columns))
        rows = rows.withColumn(table.name, explode(candidates))
    not_null_flags = {
        table.name: col(table.name).isNotNull() for table in DELETABLE_TABLES
    }
    return rows.filter(any_flag_set(not_null_flags)).withColumns(
        {
            "combination": struct(*not_null_flags),
            "n_keys": count_set_flags(not_null_flags),
        }
    )

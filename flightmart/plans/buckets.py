"""Bookings and flights co-bucketed on ``flight_id`` for shuffle-free joins.

Each bucket is joined by one task. Bookings for hot flights would skew their buckets, so they are
stored separately, without repartitioning, and denormalized with their flight's columns.
"""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.table import Field, Table
from flightmart.operators.joins import estimated_bytes, find_hot_keys, isin_null_safe
from flightmart.plans.facts import filter_valid_bookings
from flightmart.sources.edits import TARGET_FILE_BYTES
from flightmart.sources.source import Source
from flightmart.sources.store import Store

BUCKET_KEY = FLIGHTS.key_column
# Spark's own limit.
MAX_BUCKETS = 100_000

BUCKETED_BOOKINGS = Table("bookings_by_flight", BOOKINGS.fields)
BUCKETED_FLIGHTS = Table("flights_by_id", FLIGHTS.fields)
HOT_BOOKINGS = Table(
    "bookings_of_hot_flights",
    (*BOOKINGS.fields, *FLIGHTS.fields[1:], Field("found", "boolean")),
)
N_BUCKETS = "flight_buckets.number"
COPIED_FROM = "flight_buckets.copied_from"


class FlightBuckets:
    """Bucketed copies of the booking and flight tables in a store."""

    def __init__(self, store: Store):
        self._store = store

    def is_current(self, source: Source) -> bool:
        """Return whether the bucketed tables exist and match the current source version."""
        built_version = self._store.properties.get(COPIED_FROM)
        return built_version is not None and built_version == source.version(
            BOOKINGS, FLIGHTS
        )

    def build(self, source: Source, n_buckets: int | None = None) -> None:
        """Rebuild the bucketed tables. By default, each bucket is one file of the target size."""
        bookings = source.read(BOOKINGS)
        flights = source.read(FLIGHTS)
        cores = source.spark.sparkContext.defaultParallelism
        default_buckets = min(
            max(ceil(estimated_bytes(bookings) / TARGET_FILE_BYTES), cores), MAX_BUCKETS
        )
        bucket_spec = n_buckets or default_buckets, BUCKET_KEY
        properties = {
            N_BUCKETS: bucket_spec[0],
            COPIED_FROM: source.version(BOOKINGS, FLIGHTS),
        }
        is_hot = isin_null_safe(BUCKET_KEY, find_hot_keys(bookings, BUCKET_KEY))
        hot_flights = broadcast(flights.filter(is_hot).withColumn("found", lit(True)))
        dfs = {BUCKETED_BOOKINGS: bookings.filter(~is_hot), BUCKETED_FLIGHTS: flights}
        tables = {
            replace(t, buckets=bucket_spec): dfs[t].repartition(*bucket_spec)
            for t in dfs
        }
        tables[HOT_BOOKINGS] = bookings.filter(is_hot).join(
            hot_flights, BUCKET_KEY, "left"
        )
        self._store.publish(tables, properties=properties)

    def flights(self) -> DataFrame:
        """Return the bucketed flights with ``found`` set to true."""
        return self._bucketed(BUCKETED_FLIGHTS).withColumn("found", lit(True))

    def bookings(self) -> DataFrame:
        """Return all bookings left-joined to their flight; ``found`` is null if unmatched."""
        joined = self._bucketed(BUCKETED_BOOKINGS).join(
            self.flights(), BUCKET_KEY, "left"
        )
        return joined.unionByName(self._store.read(HOT_BOOKINGS))

    def facts(self) -> DataFrame:
        """Return the same rows as ``build_facts``, using the bucketed tables."""
        return filter_valid_bookings(self.bookings().filter("found"))

    def _bucketed(self, table: Table) -> DataFrame:
        """Read a bucketed table, registering it in the catalog if needed.

        Spark gets bucketing metadata only from the catalog, so each new application registers it.
        """
        (load_id,) = self._store.parts(table)
        name = f"{table.name}_{load_id}"
        spark = self._store.spark
        location = (
            self._store.address(table, load_id)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet"
            f" CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY})"
            f" INTO {self._store.properties[N_BUCKETS]} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)

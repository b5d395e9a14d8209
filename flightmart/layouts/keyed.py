"""Facts and flights laid out for efficient point lookups on their common keys.

One copy of the fact table is Z-ordered by flight, client and payment method. It is partitioned by
the leading bits of the Z-order key, so each key in a lookup cuts the partitions read to a quarter.
Within a partition, Parquet statistics skip files, and Bloom filters skip row groups whose min/max
range covers a client or flight that they do not contain. Carrier lookups use the list copy.
"""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, xxhash64

from flightmart.layouts.copies import LIST_COPY, PartitionedCopy, open_copy
from flightmart.model.star import DIM_CARRIER, DIM_FLIGHT, FACT_BOOKING
from flightmart.model.table import Field, Table
from flightmart.operators.joins import union_all
from flightmart.operators.z_order import ZOrder
from flightmart.plans.star import Star, open_star
from flightmart.sources.placement import ROWS_PER_TASK
from flightmart.sources.ranges import partition_and_sort
from flightmart.sources.scratch import materialize, transient
from flightmart.sources.store import Store

INTERLEAVED_COLUMNS = ("flight_id", "client_id", "payment_id")
CELL, CELL_DEPTH = "cell", 2
MIN_FILES = 8

KEYED_FACTS = Table(
    "fact_by_keys",
    (*FACT_BOOKING.fields, Field(CELL, "int")),
    partition_by=(CELL,),
    bloom_filters=FACT_BOOKING.bloom_filters,
)
KEYED_FLIGHTS = replace(DIM_FLIGHT, name=f"{KEYED_FACTS.name}_flights")
KEYED_CARRIERS = replace(DIM_CARRIER, name=f"{KEYED_FACTS.name}_carriers")
QUANTILES = f"{KEYED_FACTS.name}.quantiles"
ORIGIN = f"{KEYED_FACTS.name}.copied_from"


class KeyedCopy:
    """The Z-ordered copy of the fact table in a store. Lookups read only the stored copies."""

    def __init__(self, store: Store):
        self._store = store

    def follow(self, star: Star) -> None:
        """Build the copy unless it already matches the current version of ``star``."""
        version = star.version(DIM_FLIGHT, DIM_CARRIER)
        if self._store.properties.get(ORIGIN) == version:
            return
        with transient():
            facts = materialize(star.facts())
            flights = star.dimension(DIM_FLIGHT)
            z_order = ZOrder.fit(facts, INTERLEAVED_COLUMNS)
            # Salt with a row hash so that rows with the same Z-order key can span several files.
            sorted_facts = (
                z_order.with_key(facts, "_key")
                .repartitionByRange(
                    _estimate_file_count(facts), "_key", xxhash64(*facts.columns)
                )
                .withColumn(
                    CELL, shiftright("_key", z_order.cell_shift(CELL_DEPTH)).cast("int")
                )
                .sortWithinPartitions(CELL, "_key")
            )
            flights_by_id = flights.repartitionByRange(
                _estimate_file_count(flights), "flight_id"
            )
            tables = {
                KEYED_FACTS: sorted_facts,
                KEYED_FLIGHTS: partition_and_sort(
                    KEYED_FLIGHTS, flights_by_id, gathered=False
                ),
                KEYED_CARRIERS: star.dimension(DIM_CARRIER),
            }
            self._store.publish(
                tables, properties={QUANTILES: z_order.quantiles, ORIGIN: version}
            )

    def facts(self, **values: object) -> DataFrame:
        """Return the facts matching all the given column values. A null value matches nothing."""
        if not self._store.has(KEYED_FACTS):
            raise FileNotFoundError(
                f"{self._store.root} holds no keyed copy of the fact"
            )
        cells = ZOrder(self._store.properties[QUANTILES]).cells_holding(
            values, CELL_DEPTH
        )
        facts = self._store.read(KEYED_FACTS).filter(col(CELL).isin(cells))
        for column, value in values.items():
            facts = facts.filter(col(column) == value)
        return facts.drop(CELL)

    def carrier_name(self, code: str) -> str | None:
        carrier = (
            self._store.read(KEYED_CARRIERS).filter(col("carrier_id") == code).first()
        )
        return carrier and carrier.carrier_name

    def facts_of_carrier(self, name: str | None) -> DataFrame:
        """Return the facts for all carriers whose name matches ``name`` exactly."""
        carriers = self._store.read(KEYED_CARRIERS).filter(col("carrier_name") == name)
        return PartitionedCopy(self._store, LIST_COPY).of_carriers(carriers)[
            FACT_BOOKING.columns
        ]

    def with_flights(self, rows: DataFrame) -> DataFrame:
        """Join flight attributes to the materialized ``rows``."""
        return rows.join(self._store.near(KEYED_FLIGHTS, rows), "flight_id")


def look_up_by_keys(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    flight_id: int = 2,
    client_id: int = 1,
    payment_id: int = 1,
    carrier: str = "HA",
) -> DataFrame:
    """Refresh the keyed and list copies if needed, then run ``search_keyed_copy``."""
    star = open_star(spark, source)
    store = Store(spark, target)
    KeyedCopy(store).follow(star)
    open_copy(store, LIST_COPY, star)
    return search_keyed_copy(
        spark, store.root, flight_id, client_id, payment_id, carrier
    )


def search_keyed_copy(
    spark: SparkSession,
    source: str,
    flight_id: int = 2,
    client_id: int = 1,
    payment_id: int = 1,
    carrier: str = "HA",
) -> DataFrame:
    """Run four independent lookups using only the copies stored in ``source``.

    The lookups are by flight, client, payment method and carrier name (all carriers with the same
    name as ``carrier``). Returns the fact count and total amount per ``lookup`` and flight, with
    the flight's seats and cancelled flag.
    """
    copy = KeyedCopy(Store(spark, source))
    results = {
        "flight": copy.facts(flight_id=flight_id),
        "client": copy.facts(client_id=client_id),
        "payment": copy.facts(payment_id=payment_id),
        "carrier": copy.facts_of_carrier(copy.carrier_name(carrier)),
    }
    facts = union_all(
        df.withColumn("lookup", lit(name)) for name, df in results.items()
    )
    measures = count("*").alias("n_facts"), F.sum("amount").alias("amount_total")
    totals = materialize(facts.groupBy("lookup", "flight_id").agg(*measures))
    return copy.with_flights(totals).select(*totals.columns, "seats", "cancelled")


def find_on_keyed_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    client_id: int = 1,
    flight_id: int = 2,
    cabin_id: int = 1,
    amount: int = 6000,
    payment_id: int = 1,
) -> DataFrame:
    """Return the facts matching all five values, reading a few row groups of one partition."""
    copy = KeyedCopy(Store(spark, target))
    copy.follow(open_star(spark, source))
    return copy.facts(
        client_id=client_id,
        flight_id=flight_id,
        cabin_id=cabin_id,
        amount=amount,
        payment_id=payment_id,
    )


def _estimate_file_count(df: DataFrame) -> int:
    """Estimate the file count from rows, as sorting a file in memory far exceeds its disk size."""
    return max(ceil(df.count() / ROWS_PER_TASK), MIN_FILES)

"""Star schema access for reports, backed by loaded tables or derived from the source tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.times import calendar_parts
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.star import (
    SOURCE_BY_DIMENSION,
    DIM_FLIGHT,
    DIM_TIME,
    DIMENSIONS,
    FACT_BOOKING,
    REJECTED_BOOKINGS,
)
from flightmart.model.table import Table
from flightmart.operators.joins import union_all
from flightmart.plans.buckets import FlightBuckets
from flightmart.plans.calendar import is_generated_minute, generate_minute_calendar
from flightmart.plans.facts import build_facts
from flightmart.plans.flights import with_flight
from flightmart.sources.source import Source
from flightmart.sources.store import Store


class Star(ABC):
    """Read interface for the fact table and its dimensions."""

    def __init__(self, source: Source):
        self._source = source

    @abstractmethod
    def version(self, *dimensions: Table) -> str:
        """Return a version string that changes with the fact table or any of ``dimensions``."""

    @abstractmethod
    def facts(self, *flight_attributes: str) -> DataFrame:
        """Return the fact table with the requested flight dimension attributes."""

    @abstractmethod
    def facts_with_ids(self, *flight_attributes: str) -> DataFrame:
        """Return the facts with ``booking_id``, which is null once a load has dropped it."""

    @abstractmethod
    def dimension(self, table: Table) -> DataFrame:
        """Return the rows of a dimension table."""

    @abstractmethod
    def on_calendar(self, rows: DataFrame, role: str) -> DataFrame:
        """Filter to rows whose timestamp column ``role`` exactly matches a calendar key."""

    @abstractmethod
    def with_calendar(
        self, rows: DataFrame, role: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        """Add calendar attributes for ``role``, renamed by ``aliases`` and null if unmatched."""


class DerivedStar(Star):
    """Star schema computed on read from the source tables, equivalent to a full load.

    Calendar lookups are column expressions, so they need no join or materialized calendar. Flight
    attributes come from the same join that builds the facts. That join needs no shuffle if the
    folder contains up-to-date ``FlightBuckets``.
    """

    def version(self, *dimensions: Table) -> str:
        tables = dict.fromkeys(
            [BOOKINGS, FLIGHTS, *(SOURCE_BY_DIMENSION[table] for table in dimensions)]
        )
        return self._source.version(*tables)

    def facts(self, *flight_attributes: str) -> DataFrame:
        return self.joined().select(*FACT_BOOKING.columns, *flight_attributes)

    def joined(self, to_store: bool = False) -> DataFrame:
        """Return the ``build_facts`` result for the source bookings and flights."""
        buckets = FlightBuckets(self._source.published)
        if buckets.is_current(self._source):
            return buckets.facts()
        return build_facts(
            self._source.read(BOOKINGS), self._source.read(FLIGHTS), to_store
        )

    def facts_with_ids(self, *flight_attributes: str) -> DataFrame:
        return self.facts("booking_id", *flight_attributes)

    def dimension(self, table: Table) -> DataFrame:
        if table == DIM_TIME:
            return generate_minute_calendar(self._source.spark)
        return self._source.read(SOURCE_BY_DIMENSION[table]).select(table.columns)

    def on_calendar(self, rows: DataFrame, role: str) -> DataFrame:
        return rows.filter(is_generated_minute(col(role)))

    def with_calendar(
        self, rows: DataFrame, role: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        parts = calendar_parts(col(role))
        in_calendar = is_generated_minute(col(role))
        return rows.withColumns(
            {
                alias: when(in_calendar, parts[attribute])
                for attribute, alias in aliases.items()
            }
        )


class LoadedStar(Star):
    """Star schema backed by tables published by a batch load or the streaming jobs.

    After a fact-only load, dimensions are read from ``export``, which defaults to ``source``.
    """

    def __init__(self, source: Source, export: Source | None = None):
        super().__init__(source)
        self._export = export or source

    def version(self, *dimensions: Table) -> str:
        locations = map(self._holder, (FACT_BOOKING, *dimensions))
        return " ".join(source.version(table) for source, table in locations)

    def facts(self, *flight_attributes: str) -> DataFrame:
        facts = self._source.read(FACT_BOOKING)
        if not flight_attributes:
            return facts
        flights = self.dimension(DIM_FLIGHT).select("flight_id", *flight_attributes)
        return with_flight(facts, flights)

    def facts_with_ids(self, *flight_attributes: str) -> DataFrame:
        return self.facts(*flight_attributes).withColumn(
            "booking_id", lit(None).cast("bigint")
        )

    def dimension(self, table: Table) -> DataFrame:
        source, backing_table = self._holder(table)
        return source.read(backing_table).select(table.columns)

    def on_calendar(self, rows: DataFrame, role: str) -> DataFrame:
        return rows.join(
            self.dimension(DIM_TIME).select("time_id").toDF(role), role, "left_semi"
        )

    def with_calendar(
        self, rows: DataFrame, role: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        # The calendar key is not enforced, so deduplicate it to prevent join fan-out.
        attributes = (
            self.dimension(DIM_TIME)
            .groupBy(col("time_id").alias(role))
            .agg(
                *(F.min(attribute).alias(alias) for attribute, alias in aliases.items())
            )
        )
        return rows.join(attributes, role, "left")

    def _holder(self, table: Table) -> tuple[Source, Table]:
        if self._source.published.has(table):
            return self._source, table
        return self._export, SOURCE_BY_DIMENSION.get(table, table)


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the star schema published at ``path``, or derive it from the source tables if absent."""
    source = Source(spark, path)
    return (
        LoadedStar(source)
        if source.published.has(FACT_BOOKING)
        else DerivedStar(source)
    )


def compute_control_totals(store: Store) -> DataFrame:
    """Compute row counts per published table, plus amount and passenger totals for bookings."""
    n_rows = count("*").alias("n_rows")
    sums = [
        sum_or_zero("amount").alias("amount_total"),
        sum_or_zero("pax").alias("pax_total"),
    ]
    return union_all(
        store.read(table).agg(
            lit(table.name).alias("table_name"),
            n_rows,
            *([] if table in DIMENSIONS else sums)
        )
        for table in (*DIMENSIONS, FACT_BOOKING, REJECTED_BOOKINGS)
    )

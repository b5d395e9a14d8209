"""Full load of the star schema from the source tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightmart.etl.star_writer import StarWriter
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.star import (
    ADDED_BOOKINGS,
    BOOKING_LEDGER,
    CALENDAR_PARTS,
    SOURCE_BY_DIMENSION,
    DELETED_KEYS,
    DIM_FLIGHT,
    DIM_TIME,
    DIMENSIONS,
    FACT_BOOKING,
    FLIGHT_SCHEDULE,
    FLIGHTS_VERSION,
    LOADED_BOOKINGS,
    LOADED_FLIGHTS,
    LOADED_MEMBERS,
    LOOKUP_DIMENSIONS,
    REJECTED_BOOKINGS,
    UNMATCHED_BOOKINGS,
    WHOLE_MINUTES,
)
from flightmart.model.table import Table
from flightmart.operators.joins import union_all, anti_join
from flightmart.operators.rules import failed_checks, count_violations
from flightmart.plans.calendar import (
    CALENDAR_YEAR,
    truncate_times_to_minute,
    generate_minute_calendar,
)
from flightmart.plans.facts import build_facts, build_rejects, build_unmatched
from flightmart.plans.flights import with_flight
from flightmart.plans.star import DerivedStar, compute_control_totals
from flightmart.sources.edits import with_values
from flightmart.sources.ledger import build_bitmaps, filter_not_in_ledger
from flightmart.sources.placement import preserve_partitioning
from flightmart.sources.ranges import union_preserving_placement
from flightmart.sources.scratch import materialize, transient
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store


def load_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    whole_minutes: bool = False,
) -> DataFrame:
    """Load the fact table, its quarantine and all six dimensions, and publish them atomically.

    The source snapshot replaces the rows from earlier full loads, so the load is idempotent and
    propagates source deletes. Rows added by streams and appends are retained, unless the snapshot
    has the same key or ``delete_requested`` has deleted it from the source. Calendar rows are
    always retained. Added bookings are revalidated against the final flights and lookups.

    ``whole_minutes`` truncates fact timestamps to the minute, so that reports joining the calendar
    do not drop rows with nonzero seconds. Returns control totals read back from the eight tables.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    FullLoad(inputs, store).publish(DIMENSIONS, whole_minutes)
    return compute_control_totals(store)


def load_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return only the booking fact table, quarantining invalid bookings."""
    inputs = Source(spark, source)
    store = Store(spark, target)
    FullLoad(inputs, store).publish()
    return store.read(FACT_BOOKING)


def load_if_clean(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table and flight dimension only if no row violates a check constraint.

    Returns one row per rule with the checked and failed row counts, the lowest failing id and
    whether the load was published. Any violation leaves the target unchanged.
    """
    inputs = Source(spark, source)
    bookings = inputs.read(BOOKINGS)
    flights = inputs.read(FLIGHTS)
    # The source already requires an amount, so the fact table's amount check is redundant here.
    booking_rules = {
        column: flag
        for column, flag in failed_checks(FACT_BOOKING).items()
        if column != "amount"
    }
    matched_bookings = with_flight(bookings, flights, "left_semi")
    violation_counts = materialize(
        count_violations(matched_bookings, booking_rules, "booking_id").unionByName(
            count_violations(flights, failed_checks(DIM_FLIGHT), "flight_id")
        )
    )
    is_clean = violation_counts.filter(col("n_violations") > 0).isEmpty()
    if is_clean:
        FullLoad(inputs, Store(spark, target)).publish([DIM_FLIGHT])
    return violation_counts.withColumn("published", lit(is_clean))


def ensure_star(inputs: Source, store: Store) -> None:
    """Run a full load if none has run yet; otherwise load only the missing dimensions.

    Existing dimension members are left unchanged.
    """
    load = FullLoad(inputs, store, keeps_members=True)
    if store.has(LOADED_BOOKINGS):
        store.apply(
            load.dimensions(
                [DIM_TIME, *(t for t in SOURCE_BY_DIMENSION if not store.has(t))]
            )
        )
    else:
        load.publish(DIMENSIONS)


@dataclass(frozen=True)
class FullLoad:
    """Merges a source snapshot into a store, overwriting matching keys unless ``keeps_members``."""

    inputs: Source
    store: Store
    keeps_members: bool = False

    def publish(
        self, dimensions: Collection[Table] = (), whole_minutes: bool = False
    ) -> None:
        """Atomically rebuild the fact table, its auxiliary tables and the given dimensions."""
        store = self.store
        bookings = self.inputs.read(BOOKINGS)
        is_initial_load = not (store.has(FLIGHT_SCHEDULE) or store.has(ADDED_BOOKINGS))
        added = self._undeleted(store.read(ADDED_BOOKINGS), BOOKINGS)
        with transient(), store.one_step():
            bulk_changes = self._facts(bookings, whole_minutes) + self._schedule(
                dimensions
            )
            store.apply(bulk_changes + self.dimensions(dimensions))
            if not is_initial_load:
                writer = StarWriter(store, self._known_keys)
                writer.release_waiting()
                revalidated = writer.judge_again(
                    anti_join(added, bookings, "booking_id")
                )
                store.apply(
                    writer.admission(revalidated) + writer.minutes_of(revalidated)
                )

    def dimensions(self, tables: Collection[Table]) -> Changes:
        """Return the changes that load the given dimensions."""
        replacements = {
            table: self._members(table) for table in tables if table != DIM_TIME
        }
        if lookups := [table for table in tables if table in LOOKUP_DIMENSIONS]:
            in_current_load = col("dimension").isin([table.name for table in lookups])
            other_keys = self.store.read(LOADED_MEMBERS).filter(~in_current_load)
            source_keys = (
                get_member_keys(table, self._exported(table)) for table in lookups
            )
            replacements[LOADED_MEMBERS] = union_all([other_keys, *source_keys])
        return Changes(replace=replacements) + (
            self._year() if DIM_TIME in tables else Changes()
        )

    def _facts(self, bookings: DataFrame, whole_minutes: bool) -> Changes:
        """Return the changes that load the snapshot's facts, without checking foreign keys."""
        flights = self.inputs.read(FLIGHTS)
        if self.keeps_members and self.store.has(FLIGHT_SCHEDULE):
            schedule = self.store.read(FLIGHT_SCHEDULE)
            flights = materialize(with_values(flights, schedule, "flight_id"))
            facts = build_facts(bookings, flights, to_store=True)
        else:
            facts = DerivedStar(self.inputs).joined(to_store=True)
        tables = {
            FACT_BOOKING: truncate_times_to_minute(facts) if whole_minutes else facts,
            REJECTED_BOOKINGS: build_rejects(bookings, flights),
            UNMATCHED_BOOKINGS: build_unmatched(bookings, flights),
            LOADED_BOOKINGS: bookings,
            BOOKING_LEDGER: build_bitmaps(bookings, "booking_id"),
        }
        return Changes(
            tables, drop=[ADDED_BOOKINGS], properties={WHOLE_MINUTES: whole_minutes}
        )

    def _schedule(self, dimensions: Collection[Table]) -> Changes:
        """Return the changes that reload the schedule, retaining flights still in the dimension."""
        if self.store.has(DIM_FLIGHT) and DIM_FLIGHT not in dimensions:
            # The dimension is not reloaded and may lack source flights; the next writer adds them.
            tables = {
                FLIGHT_SCHEDULE: self._members(FLIGHT_SCHEDULE, drops_deleted=False)
            }
            return Changes(tables, properties={FLIGHTS_VERSION: None})
        tables = {
            FLIGHT_SCHEDULE: self._members(FLIGHT_SCHEDULE),
            LOADED_FLIGHTS: build_bitmaps(self.inputs.read(FLIGHTS), "flight_id"),
        }
        return Changes(
            tables, properties={FLIGHTS_VERSION: self.inputs.version(FLIGHTS)}
        )

    def _members(self, table: Table, drops_deleted: bool = True) -> DataFrame:
        snapshot = self._exported(table)
        key = table.key_column
        if not self.store.has(table):
            return preserve_partitioning(table, snapshot)
        existing = self.store.read(table)
        if self.keeps_members:
            preferred, fallback = existing, snapshot
        else:
            preferred = snapshot
            fallback = self._added_members(table) if drops_deleted else existing
        return union_preserving_placement(
            table,
            preserve_partitioning(table, preferred),
            anti_join(fallback, preferred, key),
        )

    def _added_members(self, table: Table) -> DataFrame:
        """Return existing members not from the last full load, excluding deleted ones."""
        existing = self.store.read(table)
        key = table.key_column
        if table not in LOOKUP_DIMENSIONS:
            added = materialize(
                filter_not_in_ledger(self.store, LOADED_FLIGHTS, existing, key)
            )
            return self._undeleted(added, FLIGHTS)
        loaded = self.store.read(LOADED_MEMBERS).filter(col("dimension") == table.name)
        added = existing.join(
            loaded, col(key).cast("string") == col("member_key"), "left_anti"
        )
        return self._undeleted(added, SOURCE_BY_DIMENSION[table])

    def _undeleted(self, rows: DataFrame, source_table: Table) -> DataFrame:
        deleted = self.inputs.published.read(DELETED_KEYS).filter(
            col("table_name") == source_table.name
        )
        key_matches = col(source_table.key_column).cast("string") == col("row_key")
        return rows.join(deleted, key_matches, "left_anti")

    def _year(self) -> Changes:
        loaded_parts = self.store.properties.get(CALENDAR_PARTS, [])
        if CALENDAR_YEAR in loaded_parts:
            return Changes()
        minutes = generate_minute_calendar(self.store.spark)
        missing = {
            DIM_TIME: minutes.join(self.store.read(DIM_TIME), "time_id", "left_anti")
        }
        return Changes(
            append=missing, properties={CALENDAR_PARTS: [*loaded_parts, CALENDAR_YEAR]}
        )

    def _known_keys(self, lookup: Table) -> DataFrame:
        """Return a lookup's keys from both the store and the source, as it may not be reloaded."""
        dfs = [self.store.read(lookup)]
        if self.inputs.has(SOURCE_BY_DIMENSION[lookup]):
            dfs.append(self._exported(lookup))
        return union_all(dfs).select(*lookup.key).distinct()

    def _exported(self, table: Table) -> DataFrame:
        return self.inputs.read(SOURCE_BY_DIMENSION.get(table, FLIGHTS)).select(
            table.columns
        )


def get_member_keys(dimension: Table, members: DataFrame) -> DataFrame:
    """Return each member's ``dimension`` name and its key, cast to string, as ``member_key``."""
    key = col(dimension.key_column).cast("string").alias("member_key")
    return members.select(lit(dimension.name).alias("dimension"), key)

"""The single write path for appends, streams and refreshes to a stored star schema.

All of them share two tables with the full load. The ledger records every processed booking id to
prevent duplicates. The schedule holds each flight's carrier, times and airports, which all of that
flight's fact rows match exactly. Both are partitioned by key range, as are the fact and quarantine
tables, so a small change reads and rewrites only the ranges containing its keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, xxhash64

from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.star import (
    ADDED_BOOKINGS,
    BOOKING_LEDGER,
    DIM_FLIGHT,
    DIM_TIME,
    FACT_BOOKING,
    FLIGHT_SCHEDULE,
    FLIGHTS_VERSION,
    LOADED_BOOKINGS,
    REJECTED_BOOKINGS,
    TIME_ROLES,
    UNMATCHED_BOOKINGS,
    WHOLE_MINUTES,
)
from flightmart.model.table import Table
from flightmart.operators.joins import join_skewed, union_all, semi_join, anti_join
from flightmart.operators.ranking import deduplicate_by_key
from flightmart.operators.rules import Flags
from flightmart.plans.calendar import (
    build_missing_minutes,
    prune_calendar_to_days,
    truncate_times_to_minute,
    unpivot_timestamps,
)
from flightmart.plans.facts import (
    LOOKUP_KEYS,
    validate_new_bookings,
    split_accepted_rejected,
)
from flightmart.plans.flights import with_flight
from flightmart.sources.edits import plan_delete, plan_rewrite, update, plan_upsert
from flightmart.sources.ledger import build_bitmaps, filter_not_in_ledger
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store


@dataclass(frozen=True)
class StarWriter:
    """Prepares changes to the star schema in ``store``.

    New bookings are validated against the stored dimensions, unless ``lookups`` overrides them.
    Fact timestamps are truncated to the minute if ``whole_minutes`` is set here or was set for the
    full load.
    """

    store: Store
    lookups: Callable[[Table], DataFrame] | None = None
    whole_minutes: bool = False

    def adopt_flights(self, source: Source) -> None:
        """Insert missing flights from the source. Skips the read if the source is unchanged."""
        version = source.version(FLIGHTS)
        if self.store.properties.get(FLIGHTS_VERSION) != version:
            inserts = self.new_flights(source.read(FLIGHTS), self.store.has(DIM_FLIGHT))
            self.store.apply(inserts + Changes(properties={FLIGHTS_VERSION: version}))

    def new_flights(self, flights: DataFrame, to_dimension: bool = True) -> Changes:
        """Plan inserts of missing ``flights`` into the schedule and, optionally, the dimension."""
        tables = [FLIGHT_SCHEDULE, DIM_FLIGHT] if to_dimension else [FLIGHT_SCHEDULE]
        return Changes(
            append={table: self._absent_from(table, flights) for table in tables}
        )

    def add_members(self, dimension: Table, batch: DataFrame) -> DataFrame:
        """Publish and return the members missing from ``dimension``, deduplicated by key."""
        new_members = deduplicate_by_key(
            self._absent_from(dimension, batch), dimension.key_column
        )
        if dimension != DIM_FLIGHT:
            return self.store.publish(append={dimension: new_members})[dimension]
        new_members = materialize(new_members)
        schedule_changes = self.new_flights(new_members, to_dimension=False)
        self.store.apply(Changes(append={dimension: new_members}) + schedule_changes)
        return new_members

    def rescheduling(self, schedule_updates: DataFrame) -> Changes:
        """Plan an upsert into the schedule and the matching update of those flights' facts."""
        fact_changes = update(
            self.store, FACT_BOOKING, self.as_on_facts(schedule_updates), "flight_id"
        )
        return plan_upsert(self.store, FLIGHT_SCHEDULE, schedule_updates) + fact_changes

    def as_on_facts(self, schedule: DataFrame) -> DataFrame:
        """Return the schedule columns with timestamps at the fact table's precision."""
        return self._with_fact_times(schedule.select(FLIGHT_SCHEDULE.columns))

    def handled_bookings(self) -> DataFrame:
        """Return the booking id and flight id of every booking in the ledger."""
        added = self.store.read(ADDED_BOOKINGS).select(LOADED_BOOKINGS.columns)
        return self.store.read(LOADED_BOOKINGS).union(added)

    def unhandled(self, bookings: DataFrame) -> DataFrame:
        """Return the ``bookings`` whose id is null or not in the ledger."""
        return filter_not_in_ledger(self.store, BOOKING_LEDGER, bookings, "booking_id")

    def add_bookings(self, batch: DataFrame, extend_calendar: bool = True) -> DataFrame:
        """Deduplicate, validate and publish unprocessed bookings, and return the validated rows."""
        new_bookings = deduplicate_by_key(self.unhandled(batch), "booking_id")
        schedule = self.store.near(FLIGHT_SCHEDULE, batch)
        validated = validate_new_bookings(
            new_bookings, schedule, self._dimension, batch=batch
        )
        with self.store.one_step():
            validated = self.store.publish(append={ADDED_BOOKINGS: validated})[
                ADDED_BOOKINGS
            ]
            changes = self._filing(validated) + self._entries(validated)
            self.store.apply(
                changes + self.minutes_of(validated) if extend_calendar else changes
            )
        return validated

    def judge(
        self,
        bookings: DataFrame,
        extra_rules: Flags | None = None,
        schedule: DataFrame | None = None,
    ) -> DataFrame:
        """Validate stored ``bookings``, materializing the result so the flight join runs once."""
        schedule = (
            self.store.near(FLIGHT_SCHEDULE, bookings) if schedule is None else schedule
        )
        return materialize(
            validate_new_bookings(bookings, schedule, self._dimension, extra_rules)
        )

    def judge_again(
        self, validated: DataFrame, schedule: DataFrame | None = None
    ) -> DataFrame:
        """Revalidate bookings, reusing the earlier amount result as that rule varies by writer."""
        bad_amount = (
            array_contains("failed_rules", "amount")
            .eqNullSafe(True)
            .alias("bad_amount")
        )
        bookings = materialize(validated.select(*BOOKINGS.columns, bad_amount))
        return self.judge(bookings, {"amount": col("bad_amount")}, schedule)

    def admission(self, validated: DataFrame) -> Changes:
        """Plan appends of ``validated`` bookings to the fact or quarantine table and the ledger."""
        added_changes = Changes(append={ADDED_BOOKINGS: validated})
        return added_changes + self._filing(validated) + self._entries(validated)

    def retraction(self, bookings: DataFrame) -> Changes:
        """Plan the deletion of added ``bookings`` from the fact table so their ids can be reused.

        Fact rows have no id, so one row that matches on every column is deleted per booking.
        """
        joined = with_flight(bookings, self.store.near(FLIGHT_SCHEDULE, bookings))
        to_delete = materialize(FACT_BOOKING.conform(self._with_fact_times(joined)))
        row_hashes = to_delete.select(xxhash64("*").alias("mark"))
        hash_matches = xxhash64(*FACT_BOOKING.columns) == col("mark")

        def drop_retracted(facts: DataFrame) -> DataFrame:
            candidates = facts.join(row_hashes, hash_matches, "left_semi")
            return facts.join(row_hashes, hash_matches, "left_anti").union(
                candidates.exceptAll(to_delete)
            )

        changes = plan_rewrite(
            self.store, FACT_BOOKING, to_delete, "flight_id", drop_retracted
        )
        return changes + plan_delete(self.store, ADDED_BOOKINGS, bookings, "booking_id")

    def minutes_of(self, validated: DataFrame) -> Changes:
        """Plan inserts of the missing calendar minutes for bookings with a matching flight."""
        return self.minutes(
            unpivot_timestamps(
                self._with_fact_times(validated.filter("has_flight")), TIME_ROLES
            )
        )

    def minutes(self, timestamps: DataFrame) -> Changes:
        """Plan inserts of the minutes in ``timestamps.ts`` that are missing from the calendar."""
        calendar = self.store.read(DIM_TIME)
        if self.store.has(DIM_TIME):
            calendar = prune_calendar_to_days(calendar, timestamps)
        return Changes(append={DIM_TIME: build_missing_minutes(calendar, timestamps)})

    def release_waiting(self, flights: DataFrame | None = None) -> DataFrame | None:
        """Run ``retry`` on orphaned bookings and publish the result with its calendar minutes.

        If newly added ``flights`` are given, only their bookings are considered. Returns the
        revalidated bookings, or None if there are none.
        """
        schedule = self.store.read(FLIGHT_SCHEDULE) if flights is None else flights
        changes, revalidated = self.retry(
            schedule, REJECTED_BOOKINGS, UNMATCHED_BOOKINGS, of=flights
        )
        if changes:
            self.store.apply(changes + self.minutes_of(revalidated))
        return revalidated

    def retry(
        self,
        schedule: DataFrame,
        *quarantine_tables: Table,
        of: DataFrame | None = None
    ) -> tuple[Changes, DataFrame | None]:
        """Revalidate quarantined bookings whose missing parent row now exists.

        ``of`` optionally limits the retry to the given flights. Returns the changes that route the
        bookings to the fact or quarantine table, and the revalidated bookings (None if empty).
        """
        tables = list(filter(self.store.parts, quarantine_tables))
        if not tables:
            return Changes(), None
        if of is None:
            quarantined = union_all(map(self.store.read, tables))
        else:
            quarantined = semi_join(
                union_all(self.store.near(t, of) for t in tables), of, "flight_id"
            )
        retry_ids = materialize(self._with_new_parent(quarantined, schedule))
        if retry_ids.isEmpty():
            return Changes(), None
        revalidated = self.judge_again(
            quarantined.join(retry_ids, "booking_id", "left_semi"), schedule
        )
        deletes = (
            plan_delete(self.store, table, retry_ids, "booking_id") for table in tables
        )
        return sum(deletes, self._filing(revalidated)), revalidated

    def _with_new_parent(
        self, quarantined: DataFrame, schedule: DataFrame
    ) -> DataFrame:
        """Return the booking and flight ids of rows with a failed foreign key that now resolves."""
        parent_keys = {"flight_id": schedule.select("flight_id")} | {
            key.column: self._dimension(key.parent).select(*key.parent.key)
            for key in LOOKUP_KEYS
        }
        resolved_ids = []
        for column, keys in parent_keys.items():
            orphans = quarantined.filter(array_contains("failed_rules", column))
            orphans = orphans.dropna(subset=["booking_id", column])
            matched = join_skewed(orphans, keys.toDF(column), column)
            resolved_ids.append(matched.select("booking_id", "flight_id"))
        return union_all(resolved_ids)

    def _absent_from(self, table: Table, rows: DataFrame) -> DataFrame:
        return anti_join(rows, self.store.near(table, rows), table.key_column)

    def _dimension(self, table: Table) -> DataFrame:
        return (self.lookups or self.store.read)(table)

    def _filing(self, validated: DataFrame) -> Changes:
        facts, rejected = split_accepted_rejected(validated)
        facts = self._with_fact_times(facts)
        return Changes(append={FACT_BOOKING: facts, REJECTED_BOOKINGS: rejected})

    def _entries(self, bookings: DataFrame) -> Changes:
        return Changes(append={BOOKING_LEDGER: build_bitmaps(bookings, "booking_id")})

    def _with_fact_times(self, rows: DataFrame) -> DataFrame:
        should_truncate = self.whole_minutes or self.store.properties.get(WHOLE_MINUTES)
        return truncate_times_to_minute(rows) if should_truncate else rows

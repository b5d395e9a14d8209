"""Validate streamed dimension rows against the star schema's constraints and ingest them."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from flightmart.etl.full_load import get_member_keys
from flightmart.etl.star_writer import StarWriter
from flightmart.model.source import FLIGHT_FEED, LOOKUP_INSERTS
from flightmart.model.star import (
    SOURCE_BY_DIMENSION,
    DIM_FLIGHT,
    LOADED_FLIGHTS,
    LOADED_MEMBERS,
    LOOKUP_DIMENSIONS,
)
from flightmart.model.table import Table, make_fields, ledger_table
from flightmart.operators.joins import flag_matches, prefilter_by_keys, union_all
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.operators.rules import (
    any_flag_set,
    failed_checks,
    missing_values,
    oversized_values,
)
from flightmart.session import run_concurrently
from flightmart.sources.edits import plan_upsert
from flightmart.sources.ledger import flag_in_ledger, consume_new_messages
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Changes, Store
from flightmart.streaming.revised import MergeOnReadTable
from flightmart.streaming.runner import run_available_now


@dataclass(frozen=True)
class DimensionIngestion:
    """Ingests a ``feed`` where each message is a candidate member of one of the ``dimensions``.

    Each message gets the first applicable verdict: ``missing`` (a required value), ``invalid``,
    ``duplicate`` or ``accepted``. Among valid messages for the same new key, the one with the
    lowest message ID is accepted. If it arrives late, it replaces the previously accepted member.
    Members from other sources are never modified.
    """

    feed: Table
    dimensions: tuple[Table, ...]

    @property
    def seen(self) -> Table:
        return ledger_table(f"judged_{self.feed.name}")

    @property
    def accepted(self) -> MergeOnReadTable:
        fields = self.feed.fields + make_fields("string", "dimension", "member_key")
        ranges = DIM_FLIGHT.ranges if self.dimensions == (DIM_FLIGHT,) else None
        key = ["message_id", "member_key", *([ranges.column] if ranges else [])]
        return MergeOnReadTable(f"accepted_{self.feed.name}", fields, key, ranges)

    @property
    def refused(self) -> Table:
        fields = self.feed.fields + make_fields(
            "string", "dimension", "member_key", "verdict"
        )
        return Table(f"refused_{self.feed.name}", fields)

    def run(
        self,
        inputs: Source,
        store: Store,
        files_per_batch: int | None,
        check_sizes: bool = True,
    ) -> None:
        """Ingest all available messages. Length checks are skipped if ``check_sizes`` is false."""
        stream = inputs.stream(self.feed, files_per_batch)
        process_batch = partial(self.changes_for, store, check_sizes=check_sizes)
        run_available_now(
            stream, store, self.accepted.name, process_batch, ignores_repeats=True
        )

    def verdicts(self, store: Store) -> DataFrame:
        """Return every processed message with its ``dimension``, ``member_key`` and ``verdict``."""
        accepted = self.accepted.read(store).withColumn("verdict", lit("accepted"))
        return union_all([accepted, store.read(self.refused)])

    def changes_for(
        self, store: Store, batch: DataFrame, check_sizes: bool = True
    ) -> Changes:
        """Mark a batch's messages as seen and return the resulting changes.

        The caller must apply the changes in the same transaction.
        """
        new_messages = materialize(
            self._screened(consume_new_messages(store, self.seen, batch), check_sizes)
        )
        classified = materialize(self._contest(store, new_messages))
        is_new = col("revision").isNull()
        is_accepted = col("verdict").isNull()
        newly_accepted = classified.filter(is_accepted & is_new)
        rejected = classified.filter(~is_accepted)
        revision = self.accepted.revise(
            store, add=newly_accepted, withdraw=rejected.filter(~is_new)
        )
        changes = Changes(append={**revision, self.refused: rejected})
        for dimension in self.dimensions:
            members = newly_accepted.filter(col("dimension") == dimension.name)
            changes += plan_upsert(store, dimension, members)
            if dimension == DIM_FLIGHT:
                changes += StarWriter(store).rescheduling(members)
        return changes

    def _screened(self, messages: DataFrame, check_sizes: bool) -> DataFrame:
        """Add the target ``dimension``, ``member_key`` and a ``verdict`` that is null if valid."""
        rejection_reasons = {}
        for table in self.dimensions:
            size_violations = oversized_values(table) if check_sizes else {}
            missing_verdict = when(any_flag_set(missing_values(table)), "missing")
            rejection_reasons[table] = missing_verdict.when(
                any_flag_set(failed_checks(table), size_violations), "invalid"
            )
        dimension = self._by_dimension(
            {table: lit(table.name) for table in self.dimensions}
        )
        keys = {
            table: col(table.key_column).cast("string") for table in self.dimensions
        }
        verdict = when(dimension.isNull(), "unknown table").otherwise(
            self._by_dimension(rejection_reasons)
        )
        return messages.withColumns(
            {
                "dimension": dimension,
                "member_key": self._by_dimension(keys),
                "verdict": verdict,
            }
        )

    def _by_dimension(self, values: Mapping[Table, Column]) -> Column:
        """Select the expression in ``values`` for each message's target dimension."""
        if "table_name" not in self.feed.columns:
            return coalesce(*values.values())
        table_name = col("table_name")
        return coalesce(
            *(
                when(table_name == SOURCE_BY_DIMENSION[t].name, values[t])
                for t in values
            )
        )

    def _contest(self, store: Store, new_messages: DataFrame) -> DataFrame:
        """Union new messages with those already accepted for the same keys, and flag duplicates."""
        verdict = col("verdict")
        member_id = concat_ws(" ", "dimension", "member_key")
        previously_accepted = self.accepted.matching(store, new_messages, "member_key")
        stored_keys = union_all(
            get_member_keys(
                table,
                prefilter_by_keys(
                    store.near(table, new_messages), new_messages, table.key_column
                ),
            )
            for table in self.dimensions
        )
        external_members = stored_keys.select(member_id).subtract(
            previously_accepted.select(member_id)
        )
        external_members = external_members.union(
            self._loaded(store, new_messages).select(member_id)
        ).distinct()
        candidates = materialize(
            union_all([new_messages, previously_accepted]).withColumn(
                "member", member_id
            )
        )
        flagged = flag_later_duplicates(
            candidates, "member", "message_id", verdict.isNull(), "late"
        )
        protected_members = materialize(external_members.toDF("member"))
        flagged = flag_matches(flagged, "member", protected_members, "held", candidates)
        duplicate_verdict = when(col("held") | col("late"), "duplicate")
        return flagged.withColumn("verdict", coalesce(verdict, duplicate_verdict))

    def _loaded(self, store: Store, new_messages: DataFrame) -> DataFrame:
        """Return members written by a full load, which messages must not overwrite."""
        if DIM_FLIGHT not in self.dimensions:
            return store.read(LOADED_MEMBERS)
        return flag_in_ledger(
            store, LOADED_FLIGHTS, new_messages, "flight_id", "is_loaded"
        ).filter("is_loaded")


FLIGHT_INGESTION = DimensionIngestion(FLIGHT_FEED, (DIM_FLIGHT,))
LOOKUP_INGESTION = DimensionIngestion(LOOKUP_INSERTS, LOOKUP_DIMENSIONS)


def take_in_dimensions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate submitted flights and lookup rows, and upsert the valid ones into their dimensions.

    The five dimensions are initialized from their source tables. Rejected messages are quarantined
    in full and never fail the stream. Returns the verdict for every message that targets a known
    dimension.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    missing_tables = [table for table in SOURCE_BY_DIMENSION if not store.has(table)]
    store.publish(
        {table: inputs.read(SOURCE_BY_DIMENSION[table]) for table in missing_tables}
    )
    if inputs.has(SOURCE_BY_DIMENSION[DIM_FLIGHT]):
        StarWriter(store).adopt_flights(inputs)
    ingestions = FLIGHT_INGESTION, LOOKUP_INGESTION
    run_concurrently(
        spark,
        [
            partial(ingestion.run, inputs, store, files_per_batch)
            for ingestion in ingestions
        ],
    )
    return (
        union_all(ingestion.verdicts(store) for ingestion in ingestions)
        .filter(col("dimension").isNotNull())
        .select(
            col("dimension").alias("table_name"), "message_id", "member_key", "verdict"
        )
    )

"""Copies of the fact table partitioned by departure period, carrier, or both.

Spark prunes partitions only for filters on the partition column itself, not on the column it was
derived from. ``PartitionedCopy.scan`` adds those partition filters, using the bounds and the
carrier list that were published with the copy.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from flightmart.functions.times import timestamp, within
from flightmart.model.source import BOOKINGS
from flightmart.model.star import DIM_CARRIER, FACT_BOOKING
from flightmart.model.table import Field, KeyRanges, Table
from flightmart.operators.joins import fits_broadcast, flag_matches, anti_join
from flightmart.plans.star import LoadedStar, Star
from flightmart.sources.edits import apply_edit, with_values
from flightmart.sources.placement import can_skip_shuffle
from flightmart.sources.ranges import assign_placement
from flightmart.sources.store import Changes, Store

PERIOD = "period_bucket"
CARRIER = "carrier_bucket"

# Exclusive upper bounds of the periods. The first and last periods are open-ended.
PERIOD_BOUNDS = ("2015-02-01", "2015-03-01")
# The bucket for null and unknown carriers.
DEFAULT_CARRIER_BUCKET = "_rest"


def _define_copy_table(
    name: str, *partition_cols: str, ranges: KeyRanges | None = None
) -> Table:
    types = {PERIOD: "int", CARRIER: "string"}
    fields = FACT_BOOKING.fields + tuple(
        Field(column, types[column]) for column in partition_cols
    )
    return Table(name, fields, partition_by=partition_cols, ranges=ranges)


RANGE_COPY = _define_copy_table("fact_by_period", PERIOD)
LIST_COPY = _define_copy_table("fact_by_carrier", CARRIER)
# This copy receives flight updates, so its leaf partitions use the fact table's flight key ranges.
COMPOSITE_COPY = _define_copy_table(
    "fact_by_period_and_carrier", PERIOD, CARRIER, ranges=FACT_BOOKING.ranges
)


def period_bucket(bounds: Sequence[str] = PERIOD_BOUNDS) -> Column:
    """Return the zero-based index of the departure period. Null timestamps map to the last one."""
    departure_ts = col("departure_ts")
    cases = [when(departure_ts < timestamp(bound), i) for i, bound in enumerate(bounds)]
    return coalesce(*cases, lit(len(bounds)))


def with_carrier_bucket(facts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the carrier bucket column: the carrier ID if it is in ``carriers``, else the default."""
    flagged = flag_matches(
        facts, "carrier_id", carriers.select("carrier_id"), "_listed"
    )
    bucket = when(col("_listed"), col("carrier_id")).otherwise(DEFAULT_CARRIER_BUCKET)
    return flagged.withColumn(CARRIER, bucket).drop("_listed")


class PartitionedCopy:
    """A range-, list- or composite-partitioned copy of the fact table in a store."""

    def __init__(self, store: Store, table: Table):
        self._store, self._table = store, table
        self._by_period = PERIOD in table.partition_by
        self._by_carrier = CARRIER in table.partition_by
        self._bounds_property = f"{table.name}.period_bounds"
        self._origin_property = f"{table.name}.copied_from"
        self._listed = Table(f"{table.name}_carriers", DIM_CARRIER.pick("carrier_id"))
        self._added = Table(f"{table.name}_added_bookings", BOOKINGS.pick("booking_id"))

    def exists(self) -> bool:
        return self._store.has(self._table)

    def is_current(self, star: Star) -> bool:
        """Check whether the copy exists and matches the current version of ``star``."""
        source_version = self._store.properties.get(self._origin_property)
        return self.exists() and source_version == self._version(star)

    def build(self, star: Star, bounds: Sequence[str] | None = None) -> None:
        """Overwrite the copy using the current facts and carrier list of ``star``.

        If ``bounds`` is omitted, the existing period bounds are reused.
        """
        bounds = sorted(
            self._bounds() if bounds is None else bounds, key=datetime.fromisoformat
        )
        properties = {
            self._bounds_property: bounds,
            self._origin_property: self._version(star),
        }
        carriers = star.dimension(DIM_CARRIER) if self._by_carrier else None
        facts = star.facts()
        tables = {self._table: self._arranged(facts, bounds, carriers)}
        # Joining to flights, or to a carrier table too large to broadcast, would shuffle the facts.
        is_scan = isinstance(star, LoadedStar) and (
            carriers is None or fits_broadcast(carriers)
        )
        if is_scan and can_skip_shuffle(self._table, facts):
            tables[self._table] = assign_placement(
                self._table, tables[self._table], gathered=False
            )
        if self._by_carrier:
            tables[self._listed] = carriers
        self._store.publish(tables, drop=[self._added], properties=properties)

    def following(self, schedules: DataFrame, new_facts: DataFrame) -> Changes:
        """Return the changes that sync the copy with updated ``schedules`` and ``new_facts``.

        Only parts containing a rescheduled flight are rewritten, and that flight's facts move to
        their new partition.
        """

        def merge_changes(existing: DataFrame) -> DataFrame:
            updated = with_values(existing, schedules, "flight_id")
            facts = FACT_BOOKING.conform(updated).union(FACT_BOOKING.conform(new_facts))
            return self._arranged(facts, self._bounds(), self._store.read(self._listed))

        parts = self._store.parts_holding(self._table, schedules, "flight_id")
        affected = self._store.read(self._table, parts)
        merged = apply_edit(
            self._table, affected, schedules.select("flight_id"), merge_changes
        )
        return Changes(append={self._table: merged}, supersede={self._table: parts})

    def mark_as_current(self, star: Star) -> None:
        """Mark the copy as in sync with ``star``. If the job stops first, the copy is rebuilt."""
        self._store.publish(properties={self._origin_property: self._version(star)})

    def add(self, facts: DataFrame) -> DataFrame:
        """Append ``facts``, record each ``booking_id``, and return the written rows.

        Rows are written to new files in their partitions; existing files are not modified.
        """
        partitioned = self._arranged(
            facts, self._bounds(), self._store.read(self._listed)
        )
        written = self._store.publish(
            append={self._table: partitioned, self._added: facts}
        )
        return self._restored(written[self._table])

    def unhandled(self, bookings: DataFrame) -> DataFrame:
        """Return the ``bookings`` that have not been appended since the copy was built."""
        return anti_join(bookings, self._store.read(self._added), "booking_id")

    def read(self) -> DataFrame:
        return self._restored(self._store.read(self._table))

    def scan(
        self, period: tuple[str, str] | None = None, carrier: str | None = None
    ) -> DataFrame:
        """Read facts for ``carrier`` departing in ``period`` (inclusive), pruning partitions."""
        facts = self.read()
        if period is not None:
            facts = facts.filter(within(col("departure_ts"), *period))
            if self._by_period:
                facts = facts.filter(col(PERIOD).between(*map(self.period_of, period)))
        if carrier is not None:
            facts = facts.filter(col("carrier_id") == carrier)
            if self._by_carrier:
                facts = facts.filter(col(CARRIER) == self._bucket_of(carrier))
        return facts

    def of_carriers(self, carriers: DataFrame) -> DataFrame:
        """Join the facts to ``carriers``, a filtered carrier table.

        The join keys include the partition column to enable dynamic partition pruning.
        """
        join_key = "carrier_id"
        known_carriers = self._store.read(self._listed)
        matched = carriers.join(known_carriers, join_key, "left_semi").withColumn(
            CARRIER, col(join_key)
        )
        unmatched = carriers.join(known_carriers, join_key, "left_anti").withColumn(
            CARRIER, lit(DEFAULT_CARRIER_BUCKET)
        )
        return self.read().join(matched.union(unmatched), [CARRIER, join_key])

    def leaf(self, period: int, carrier_bucket: str) -> DataFrame:
        """Read a single leaf partition of the composite copy."""
        return self.read().filter(
            (col(PERIOD) == period) & (col(CARRIER) == carrier_bucket)
        )

    def period_of(self, ts: str) -> int:
        bounds = [datetime.fromisoformat(bound) for bound in self._bounds()]
        return bisect_right(bounds, datetime.fromisoformat(ts))

    def _bounds(self) -> Sequence[str]:
        return self._store.properties.get(self._bounds_property, PERIOD_BOUNDS)

    def _version(self, star: Star) -> str:
        return star.version(DIM_CARRIER) if self._by_carrier else star.version()

    def _bucket_of(self, carrier: str) -> str:
        is_unknown = (
            self._store.read(self._listed)
            .filter(col("carrier_id") == carrier)
            .isEmpty()
        )
        return DEFAULT_CARRIER_BUCKET if is_unknown else carrier

    def _arranged(
        self, facts: DataFrame, bounds: Sequence[str], carriers: DataFrame | None
    ) -> DataFrame:
        if self._by_period:
            facts = facts.withColumn(PERIOD, period_bucket(bounds))
        if self._by_carrier:
            facts = with_carrier_bucket(facts, carriers)
        if self._by_carrier and not self._table.ranges:
            # With this many partitions, every task would write a small file to each. Rebalancing
            # coalesces small partitions while still splitting large ones across tasks.
            facts = facts.hint("rebalance", *self._table.partition_by)
        return facts

    def _restored(self, facts: DataFrame) -> DataFrame:
        """Restore empty-string partition values, which Spark reads from directory names as null."""
        return facts.fillna("", [CARRIER]) if self._by_carrier else facts


def open_copy(store: Store, table: Table, star: Star) -> PartitionedCopy:
    """Return the copy in ``store``, building it from ``star`` first if it is missing or stale."""
    copy = PartitionedCopy(store, table)
    if not copy.is_current(star):
        copy.build(star)
    return copy

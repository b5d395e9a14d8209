"""Long-running streams that ingest the lookup, flight and booking insert logs.

Micro-batches run serially against one store, so a booking is matched to its dimension rows in
either arrival order. The streams share checkpoints with ``load_and_follow``, and other jobs may
commit between batches.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from threading import Event
from time import time_ns
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    min_by,
    trunc,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from flightmart.etl.star_writer import StarWriter
from flightmart.functions.numbers import sum_or_zero
from flightmart.model.source import BOOKING_INSERTS, FLIGHT_INSERTS, LOOKUP_INSERTS
from flightmart.model.star import (
    DELIVERIES,
    DIM_FLIGHT,
    LOADED_BOOKINGS,
    UNMATCHED_BOOKINGS,
)
from flightmart.model.table import Table
from flightmart.operators.joins import union_all, anti_join
from flightmart.plans.facts import split_accepted_rejected
from flightmart.sources.files import Folder
from flightmart.sources.footers import read_validated
from flightmart.sources.source import Source
from flightmart.sources.store import RowsByTable, Store
from flightmart.streaming.dimensions import LOOKUP_INGESTION
from flightmart.streaming.runner import build_stream_writer
from flightmart.streaming.upkeep import compact_all

log = logging.getLogger(__name__)

# A delivery is the set of rows in one log whose event times fall in the same calendar month.
# Lookup rows have no event time, so they form a single delivery with a null month.
EVENT_TIME_COLUMNS = {FLIGHT_INSERTS: "departure_ts", BOOKING_INSERTS: "booking_ts"}
INTERVAL_SECONDS = 10.0
FILES_PER_BATCH = 1000
BATCHES_PER_COMPACTION = 100
STOP_REQUESTS = "_stop_requests"


class LiveSync:
    """Context manager that runs the lookup, flight and booking streams.

    Each stream polls for new files every ``interval_seconds``. The target is compacted every
    ``compact_every`` batches so that small files do not slow down later batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        interval_seconds: float = INTERVAL_SECONDS,
        files_per_batch: int = FILES_PER_BATCH,
        compact_every: int = BATCHES_PER_COMPACTION,
    ):
        self.store = Store(spark, target)
        self._inputs, self._writer = Source(spark, source), StarWriter(self.store)
        self._interval = f"{round(1000 * interval_seconds)} milliseconds"
        self._files_per_batch = files_per_batch
        self._compact_every = compact_every
        self._n_batches = 0
        self._queries: list[StreamingQuery] = []
        self._progress = ProgressListener()

    def __enter__(self) -> "LiveSync":
        self._writer.release_waiting()
        self.store.spark.streams.addListener(self._progress)
        try:
            self._start(
                LOOKUP_INSERTS, self._add_lookups, LOOKUP_INGESTION.accepted.name
            )
            self._start(FLIGHT_INSERTS, self._add_flights)
            self._start(BOOKING_INSERTS, self._add_bookings)
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        """Stop all streams. An interrupted batch is reprocessed on the next run."""
        for query in self._queries:
            query.stop()
        self.store.spark.streams.removeListener(self._progress)

    def catch_up(self) -> None:
        """Block until all files that have landed so far are loaded into the star schema."""
        # Wait twice: the first wait can end on a listing that began before the last file landed.
        for query in self._queries * 2:
            query.processAllAvailable()

    def has_ended(self, within_seconds: float) -> bool:
        """Return whether any stream terminates within the timeout, raising its error if any."""
        self._progress.ended.wait(within_seconds)
        terminated = [query for query in self._queries if not query.isActive]
        for query in terminated:
            query.awaitTermination()
        return bool(terminated)

    def _start(
        self,
        feed: Table,
        load_batch: Callable[[DataFrame], RowsByTable],
        name: str = "",
    ) -> None:
        def process_batch(batch: DataFrame) -> None:
            files = [
                unquote(file) for (file,) in batch.select("_file").distinct().collect()
            ]
            if files:
                read_validated(self.store.spark, feed, *files)
                self._record(feed, batch, load_batch(batch.select(feed.columns)))
                self._n_batches += 1
                if self._n_batches % self._compact_every == 0:
                    compact_all(self.store)

        inserts = self._inputs.stream(feed, self._files_per_batch)
        file_metadata = {
            "_file": col("_metadata.file_path"),
            "_landed": col("_metadata.file_modification_time"),
        }
        inserts = replace(inserts, rows=inserts.rows.withColumns(file_metadata))
        writer = build_stream_writer(
            inserts, self.store, name or feed.name, process_batch, ignores_repeats=True
        )
        self._queries.append(writer.trigger(processingTime=self._interval).start())
        self._progress.names[self._queries[-1].runId] = feed.name

    def _add_lookups(self, batch: DataFrame) -> RowsByTable:
        def read_member_keys() -> DataFrame:
            return LOOKUP_INGESTION.accepted.read(self.store).select(
                "dimension", "member_key"
            )

        existing_keys = read_member_keys()
        self.store.apply(
            LOOKUP_INGESTION.changes_for(self.store, batch, check_sizes=False)
        )
        added = {LOOKUP_INSERTS: read_member_keys().subtract(existing_keys)}
        # Pending bookings are partitioned by flight, so finding those that lack a lookup row
        # requires scanning all of them. Only do so when the batch adds a new key.
        released = (
            None if added[LOOKUP_INSERTS].isEmpty() else self._writer.release_waiting()
        )
        if released is not None:
            facts, _ = split_accepted_rejected(released)
            exported = self.store.read(LOADED_BOOKINGS)
            added[BOOKING_INSERTS] = anti_join(facts, exported, "booking_id")
        return added

    def _add_flights(self, batch: DataFrame) -> RowsByTable:
        added = {FLIGHT_INSERTS: self._writer.add_members(DIM_FLIGHT, batch)}
        exported = self.store.near(UNMATCHED_BOOKINGS, added[FLIGHT_INSERTS])
        if (
            released := self._writer.release_waiting(added[FLIGHT_INSERTS])
        ) is not None:
            facts, _ = split_accepted_rejected(released)
            added[BOOKING_INSERTS] = anti_join(facts, exported, "booking_id")
        return added

    def _add_bookings(self, batch: DataFrame) -> RowsByTable:
        facts, _ = split_accepted_rejected(self._writer.add_bookings(batch))
        return {BOOKING_INSERTS: facts}

    def _record(self, feed: Table, batch: DataFrame, added: RowsByTable) -> None:
        """Record a batch's metrics per delivery, after its star schema files are written."""

        def build_entries(
            table: Table, df: DataFrame, count_column: str, *extra_columns: str
        ) -> DataFrame:
            event_time = (
                col(EVENT_TIME_COLUMNS[table])
                if table in EVENT_TIME_COLUMNS
                else lit(None)
            )
            month = trunc(event_time.cast("date"), "month").alias("delivery_month")
            return df.select(
                lit(table.name).alias("feed"),
                month,
                lit(1).alias(count_column),
                *extra_columns,
            )

        entries = [build_entries(feed, batch, "n_rows", "_landed")]
        entries += [build_entries(table, df, "n_added") for table, df in added.items()]
        by_delivery = union_all(entries).groupBy("feed", "delivery_month")
        totals = by_delivery.agg(
            *(sum_or_zero(name).alias(name) for name in ("n_rows", "n_added")),
            F.min("_landed").alias("landed_at"),
            current_timestamp().alias("processed_at"),
        )
        self.store.publish(append={DELIVERIES: totals})


class ProgressListener(StreamingQueryListener):
    """Logs batch progress for the runs in ``names`` and sets ``ended`` when one terminates."""

    def __init__(self):
        self.names: dict[str, str] = {}
        self.ended = Event()

    def onQueryStarted(self, event) -> None:
        log.debug("run %s has started", event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if name := self.names.get(str(progress.runId)):
            log.info(
                "batch %d of %s took %d ms",
                progress.batchId,
                name,
                progress.batchDuration,
            )

    def onQueryTerminated(self, event) -> None:
        if name := self.names.get(str(event.runId)):
            log.info("%s has ended: %s", name, event.exception or "stopped")
            self.ended.set()


def keep_in_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval_seconds: float = INTERVAL_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> DataFrame:
    """Continuously load new files from the three insert logs into the star schema.

    Runs until ``request_stop`` is called or a stream fails, even if the logs are idle or do not
    exist yet. Returns the ``delivery_report``.
    """
    sync = LiveSync(
        spark, source, target, interval_seconds, files_per_batch, compact_every
    )
    stop_requests = Folder(spark, f"{sync.store.root}/{STOP_REQUESTS}")
    previous_request = stop_requests.last("*.stop")
    with sync:
        while stop_requests.last("*.stop") == previous_request and not sync.has_ended(
            interval_seconds
        ):
            log.debug("the streams into %s are running", sync.store.root)
    return delivery_report(spark, sync.store.root)


def request_stop(spark: SparkSession, source: str) -> DataFrame:
    """Signal the ``keep_in_sync`` writing to ``source`` to stop; return the ``delivery_report``."""
    Folder(spark, f"{source}/{STOP_REQUESTS}").create(f"{time_ns()}.stop", b"")
    return delivery_report(spark, source)


def delivery_report(spark: SparkSession, source: str) -> DataFrame:
    """Return live ingestion metrics per log and month for the star schema in ``source``.

    ``n_rows`` counts the rows delivered, including duplicates, and ``n_added`` counts the keys
    loaded so far. ``lag_seconds`` is measured from the first file's modification time until its
    batch was written. The lookup log has one row, with a null month.
    """
    lag = (unix_micros("processed_at") - unix_micros("landed_at")) / 1e6
    return (
        Store(spark, source)
        .read(DELIVERIES)
        .groupBy("feed", "delivery_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_added")),
            greatest(min_by(lag, "landed_at"), lit(0.0)).alias("lag_seconds"),
        )
    )

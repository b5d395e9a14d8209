"""Batch and streaming readers for a job's input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightmart.model.table import Table
from flightmart.sources.files import Folder, listing_hash
from flightmart.sources.footers import read_validated
from flightmart.sources.ranges import KeySpans
from flightmart.sources.store import Store

# Split a large backlog into micro-batches of this size, so an interruption loses at most one batch.
BYTES_PER_BATCH = 2**40


@dataclass(frozen=True)
class InsertStream:
    """A stream of a table's ``rows``. When ``generation`` changes, new files may replay old rows."""

    rows: DataFrame
    generation: str


class Source:
    """A directory of exports, where each table is a file or directory named ``<table>.parquet``.

    A table published to the same directory takes precedence over its export, so one job's target
    can be the next job's source. An export is rejected if any of its files is missing a declared
    column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.published = Store(spark, folder)
        self.folder = self.published.root
        self._files = Folder(spark, self.folder)

    def has(self, table: Table) -> bool:
        return self.published.has(table) or self._files.exists(_export(table))

    def read(self, table: Table, updated_in: Store | None = None) -> DataFrame:
        """Read the table with its declared schema, preferring any version in ``updated_in``."""
        for store in (updated_in, self.published):
            if store and store.has(table):
                return store.read(table)
        return read_validated(self.spark, table, f"{self.folder}/{_export(table)}")

    def near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the table, pruned where possible to the key ranges that cover ``rows``.

        Exports are not partitioned by key, but Parquet statistics still allow page skipping.
        """
        if self.published.has(table):
            return self.published.near(table, rows)
        if not table.ranges:
            return self.read(table)
        return self.read(table).filter(KeySpans.of(rows, table.ranges).condition())

    def messages(self, feed: Table, *columns: str) -> DataFrame:
        """Return a feed's deduplicated messages: the ID and ``columns``, or all columns by default.

        Redeliveries of a message are identical rows, so they collapse map-side before the shuffle.
        """
        deliveries = self.read(feed)
        return (
            deliveries.select("message_id", *columns) if columns else deliveries
        ).distinct()

    def stream(self, table: Table, files_per_batch: int | None = None) -> InsertStream:
        """Read the table as a stream of inserts, processing each new file once.

        The source directory must exist. A missing table is treated as having no inserts yet.
        """
        if not self._files.exists("."):
            raise FileNotFoundError(f"there is no source folder {self.folder}")
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # A plain path must be a directory, whereas a glob can also match individual files.
        if self.published.has(table):
            committed_parts = ",".join(self.published.parts(table))
            rows = reader.parquet(
                f"{self.folder}/{table.name}/load={{{committed_parts}}}"
            )
            return InsertStream(rows, self.published.generation(table))
        if self.has(table):
            self.read(table)
        return InsertStream(
            reader.parquet(f"{self.folder}/{{{_export(table)}}}"), "export"
        )

    def version(self, *tables: Table) -> str:
        """Return a fingerprint that changes whenever any of ``tables`` does. Reads only metadata."""
        fingerprints = [
            self.published.last_change(t) for t in tables if self.published.has(t)
        ]
        export_paths = [
            f"{self.folder}/{_export(t)}" for t in tables if not self.published.has(t)
        ]
        if export_paths:
            fingerprints.append(listing_hash(self.spark, export_paths))
        return " ".join(map(str, fingerprints))


def _export(table: Table) -> str:
    return f"{table.name}.parquet"

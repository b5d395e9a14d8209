"""Merge-on-read tables for large results where late data can supersede earlier rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flightmart.etl.compaction import compact
from flightmart.model.table import Field, KeyRanges, Table
from flightmart.operators.joins import semi_join
from flightmart.sources.edits import TARGET_FILE_BYTES
from flightmart.sources.ranges import KeySpans
from flightmart.sources.store import RowsByTable, Store


class MergeOnReadTable:
    """Two append-only tables: all written rows, and tombstones with the ``key`` of deleted rows.

    A micro-batch writes only its changes, regardless of table size. If the rows are partitioned by
    ``ranges`` of a key column, it also reads only the ranges it needs. Tombstones are not
    partitioned, since the next compaction removes them.
    """

    def __init__(
        self,
        name: str,
        fields: Sequence[Field],
        key: Sequence[str],
        ranges: KeyRanges | None = None,
    ):
        self.name = name
        self._written = Table(
            name, (*fields, Field("revision", "bigint")), ranges=ranges
        )
        self._withdrawn = Table(
            f"{name}_withdrawn", self._written.pick(*key, "revision")
        )

    def exists(self, store: Store) -> bool:
        return store.has(self._written)

    def ever_written(self, store: Store) -> DataFrame:
        """Return all rows, including deleted ones. This avoids the join against tombstones."""
        return store.read(self._written)

    def read(self, store: Store) -> DataFrame:
        """Return the current rows, each with the ``revision`` that wrote it."""
        return _get_current_rows(store.read(self._written), store.read(self._withdrawn))

    def matching(self, store: Store, batch: DataFrame, key_column: str) -> DataFrame:
        """Return the current rows that match ``batch`` on ``key_column``, a part of the key.

        Both tables are filtered before the anti join, so a small batch does not shuffle history.
        """
        read_table = store.read
        if self._written.ranges and store.parts(self._written):
            read_table = partial(
                store.within, spans=KeySpans.of(batch, self._written.ranges)
            )
        tables = self._written, self._withdrawn
        return _get_current_rows(
            *(semi_join(read_table(table), batch, key_column) for table in tables)
        )

    def revise(
        self, store: Store, add: DataFrame, withdraw: DataFrame | None = None
    ) -> RowsByTable:
        """Return the appends that insert ``add`` and delete the current rows in ``withdraw``."""
        changes = {self._written: add.withColumn("revision", lit(store.version + 1))}
        if withdraw is not None and self.exists(store):
            changes[self._withdrawn] = withdraw
        return changes

    def compact(
        self, store: Store, file_bytes: int = TARGET_FILE_BYTES
    ) -> tuple[int, int]:
        """Purge deleted rows and merge small files; return the file counts before and after."""
        files_before = store.n_files(self._written) + store.n_files(self._withdrawn)
        with store.one_step():
            if store.has(self._withdrawn):
                store.publish({self._written: self.read(store)}, drop=[self._withdrawn])
            _, files_after = compact(store, self._written, file_bytes)
        return files_before, files_after


def _get_current_rows(all_rows: DataFrame, tombstones: DataFrame) -> DataFrame:
    return all_rows.join(tombstones, tombstones.columns, "left_anti").select(
        all_rows.columns
    )

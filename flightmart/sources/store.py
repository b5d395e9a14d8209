"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<root>/<table>/load=<id>``, that is not yet visible to
readers. A versioned manifest in ``<root>/_manifests`` is written last and lists each table's parts:
load directories, their subdirectories, or individual files in directories with few files. A job
that fails midway therefore leaves the existing tables unchanged and is safe to rerun. Files are
never overwritten; the ``retention`` module finds those that readers no longer need.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from threading import RLock
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    regexp_replace,
    size,
    substring_index,
    when,
)

from flightmart.model.table import Table
from flightmart.operators.joins import flag_matches
from flightmart.session import run_concurrently, defaults
from flightmart.sources.files import Folder, list_files
from flightmart.sources.placement import SORTABLE_SCAN_SETTINGS, preserve_partitioning
from flightmart.sources.ranges import (
    KEY_RANGE,
    PLACEMENT_COLUMN,
    KeySpans,
    partition_and_sort,
    parse_range_number,
    union_preserving_placement,
)
from flightmart.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

RowsByTable = Mapping[Table, DataFrame]

# Directories with more files than this are superseded whole, so manifests never list every file.
SMALL_FILE_COUNT = 32

# Maps the ID of each load written by this process to its store root.
own_loads: dict[str, str] = {}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this writer read its snapshot."""


@dataclass(frozen=True)
class Changes:
    """A change set applied atomically to a store. Combine sets on disjoint files with ``+``.

    ``supersede`` lists the files or directories replaced by the updated rows in ``append``.
    """

    replace: RowsByTable = field(default_factory=dict)
    append: RowsByTable = field(default_factory=dict)
    supersede: Mapping[Table, Collection[str]] = field(default_factory=dict)
    drop: Collection[Table] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return any(vars(self).values())

    def __add__(self, other: "Changes") -> "Changes":
        if (
            self.replace.keys() & other.replace
            or self.supersede.keys() & other.supersede
        ):
            raise ValueError("both steps rewrite the same table")
        append = {**self.append, **other.append}
        for table in self.append.keys() & other.append:
            append[table] = union_preserving_placement(
                table, self.append[table], append[table]
            )
        return Changes(
            {**self.replace, **other.replace},
            append,
            {**self.supersede, **other.supersede},
            (*self.drop, *other.drop),
            {**self.properties, **other.properties},
        )


class Store:
    """A snapshot of the tables under ``root``, plus any changes published through this instance.

    If ``root`` is omitted, a new, empty store is created in the cluster's scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._folder = Folder(spark, self.root)
        self._address = self._folder.address
        self._lock = RLock()
        self._in_step = False
        self.version = 0
        self._manifest = {
            "tables": {},
            "generations": {},
            "changes": {},
            "properties": {},
        }
        if latest_manifest := self._folder.last("_manifests/[0-9]*.json"):
            self._open(int(latest_manifest.removesuffix(".json")))

    def refresh(self) -> None:
        """Advance to the latest version, picking up commits from other writers."""
        with self._lock:
            while self._folder.exists(_get_manifest_path(self.version + 1)):
                self._open(self.version + 1)

    @property
    def properties(self) -> Mapping[str, Any]:
        """Small metadata values committed with the tables, such as stream progress."""
        return self._manifest["properties"]

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def parts(self, table: Table, spans: KeySpans | None = None) -> list[str]:
        """List the table's parts as paths following ``load=``, optionally pruned to ``spans``."""
        parts = self._manifest["tables"].get(table.name, [])
        if spans is None:
            return parts
        matching_ranges = {None, *spans.folders()}
        return [part for part in parts if parse_range_number(part) in matching_ranges]

    def generation(self, table: Table) -> str:
        """Return an ID that is stable as long as the table is only appended to."""
        return self._manifest["generations"].get(table.name, "")

    def last_change(self, table: Table) -> str:
        """Return the ID of the last load that wrote to the table."""
        return self._manifest["changes"].get(table.name, "")

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given ``parts``. An unpublished table reads as empty."""
        parts = self.parts(table) if parts is None else parts
        if not parts:
            null_columns = [
                f"CAST(NULL AS {column.type}) AS `{column.name}`"
                for column in table.fields
            ]
            return self.spark.range(1).selectExpr(null_columns).limit(0)
        return self._scan(table, parts).select(table.columns)

    def within(self, table: Table, spans: KeySpans) -> DataFrame:
        """Read a superset of the rows with a key in ``spans``, without listing other key ranges."""
        return self.read(table, self.parts(table, spans)).filter(spans.condition())

    def near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the table, pruned where possible to the key ranges that cover ``rows``."""
        if not (table.ranges and self.parts(table)):
            return self.read(table)
        return self.within(table, KeySpans.of(rows, table.ranges))

    def read_by_file(self, table: Table, parts: Collection[str]) -> DataFrame:
        """Read ``parts``, which must not be empty, adding each row's source file as ``_file``."""
        source_file = substring_index("_metadata.file_path", "/load=", -1).alias(
            "_file"
        )
        return self._scan(table, parts).select(*table.columns, source_file)

    def n_files(self, table: Table) -> int:
        return len(self.read(table)._jdf.inputFiles())

    def listing(self, table: Table) -> DataFrame:
        """List each current ``file`` and its ``length``. The table must have at least one file."""
        files = list_files(
            self.spark, [self.address(table, part) for part in self.parts(table)]
        )
        return files.select(
            substring_index("path", "/load=", -1).alias("file"), "length"
        )

    def parts_holding(self, table: Table, rows: DataFrame, key: str) -> set[str]:
        """Return the parts that must be rewritten to update all rows matching ``rows`` on ``key``.

        If ``rows`` has the table's range partitioning column, only matching key ranges are scanned.
        """
        can_prune = (
            table.ranges and table.ranges.column in rows.columns and self.parts(table)
        )
        parts = self.parts(
            table, KeySpans.of(rows, table.ranges) if can_prune else None
        )
        if not parts:
            return set()
        stored_keys = self.read_by_file(table, parts).select(key, "_file")
        flagged = flag_matches(stored_keys, key, rows.select(key).distinct(), "is_hit")
        files = flagged.groupBy("_file").agg(F.max("is_hit").alias("is_hit"))
        folders = files.groupBy(get_parent_dir("_file").alias("folder")).agg(
            count("*").alias("n_files"),
            collect_list(when(col("is_hit"), col("_file"))).alias("hit"),
        )
        rewrite_paths = when(
            col("n_files") > SMALL_FILE_COUNT, array("folder")
        ).otherwise(col("hit"))
        affected_parts = folders.filter(size("hit") > 0).select(explode(rewrite_paths))
        return {unquote(part) for (part,) in affected_parts.collect()}

    def address(self, table: Table, part: str) -> str:
        """Return the fully qualified path of a part, including the file system scheme."""
        return f"{self._address}/{table.name}/load={part}"

    def publish(
        self,
        replace: RowsByTable | None = None,
        append: RowsByTable | None = None,
        drop: Iterable[Table] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> dict[Table, DataFrame]:
        """Replace or append to tables, and remove ``drop`` from the manifest. See ``apply``."""
        return self.apply(
            Changes(replace or {}, append or {}, {}, tuple(drop), properties or {})
        )

    def apply(self, changes: Changes) -> dict[Table, DataFrame]:
        """Apply ``changes`` atomically. An empty change set is a no-op.

        Returns the rows just written to each table, read back from their files.
        """
        if changes.replace.keys() & changes.append.keys():
            raise ValueError("a table cannot be both replaced and appended to")
        if not changes:
            return {}
        tables = {**changes.replace, **changes.append}
        load_id = uuid4().hex
        writes = [
            partial(self._write, table, load_id, rows) for table, rows in tables.items()
        ]
        own_loads[load_id] = self.root
        has_placement_column = any(
            PLACEMENT_COLUMN in rows.columns for rows in tables.values()
        )
        with defaults(
            self.spark, SORTABLE_SCAN_SETTINGS if has_placement_column else {}
        ):
            write_results = dict(
                zip(tables, run_concurrently(self.spark, writes), strict=True)
            )
        with self.one_step():
            manifest = self._manifest
            manifest["loads"].append(load_id)
            manifest["properties"] |= changes.properties
            for table in changes.drop:
                manifest["tables"].pop(table.name, None)
            for table, (new_parts, _) in write_results.items():
                retained_parts = self.parts(table) if table in changes.append else []
                if superseded := changes.supersede.get(table):
                    retained_parts = list(
                        self._without(table, retained_parts, set(superseded))
                    )
                if superseded or table in changes.replace or not self.has(table):
                    manifest["generations"][table.name] = load_id
                manifest["tables"][table.name] = retained_parts + new_parts
                manifest["changes"][table.name] = load_id
        return {table: rows for table, (_, rows) in write_results.items()}

    @contextmanager
    def one_step(self) -> Iterator[None]:
        """Run the block as a transaction: commit all its changes on exit, or none if it fails.

        Inside the block, this instance reads its own uncommitted changes, and other threads writing
        through it are blocked.
        """
        with self._lock:
            if self._in_step:
                yield
                return
            committed = self._manifest
            staged = {name: section.copy() for name, section in committed.items()} | {
                "loads": []
            }
            self._manifest, self._in_step = staged, True
            try:
                yield
            finally:
                self._manifest, self._in_step = committed, False
            if staged["loads"]:
                self._commit(staged)

    def initialize(self, rows: RowsByTable) -> None:
        """Publish the stored tables in ``rows`` that do not yet exist in this store."""
        missing_tables = [table for table in rows if not self.has(table)]
        self.publish(
            replace={
                table: preserve_partitioning(table, rows[table])
                for table in missing_tables
            }
        )

    def _open(self, version: int) -> None:
        self._manifest |= json.loads(
            self._folder.read_text(_get_manifest_path(version))
        )
        self.version = version

    def _write(
        self, table: Table, load_id: str, rows: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Write one load of a table and return its parts and rows."""
        writer = _prepare_for_write(table, rows).write.format("parquet")
        writer = writer.option("path", self.address(table, load_id))
        for column in table.bloom_filters:
            writer = writer.options(**_get_bloom_filter_options(column))
        if table.buckets:
            n_buckets, key = table.buckets
            writer.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
                f"{table.name}_{load_id}"
            )
        else:
            writer.partitionBy(
                [*table.partition_by, *([KEY_RANGE] if table.ranges else [])]
            ).save()
        parts = (
            self._entries(table, load_id)
            if table.ranges and not table.partition_by
            else [load_id]
        )
        return parts, self.read(table, parts)

    def _commit(self, manifest: dict[str, Any]) -> None:
        try:
            self._folder.create(
                _get_manifest_path(self.version + 1), json.dumps(manifest).encode()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed while this job ran"
            ) from error
        self._manifest = manifest
        self.version += 1
        changed_tables = [
            name
            for name, load_id in manifest["changes"].items()
            if load_id in manifest["loads"]
        ]
        log.info(
            "published version %d of %s: %s",
            self.version,
            self.root,
            ", ".join(changed_tables),
        )

    def _without(
        self, table: Table, parts: Iterable[str], excluded: set[str]
    ) -> Iterator[str]:
        """Yield ``parts`` minus ``excluded``, recursively expanding partly excluded directories."""
        excluded_by_dir = defaultdict(set)
        for path in excluded:
            for end in (i for i, char in enumerate(path) if char == "/"):
                excluded_by_dir[path[:end]].add(path)
        for part in parts:
            if part in excluded_by_dir:
                yield from self._without(
                    table, self._entries(table, part), excluded_by_dir[part]
                )
            elif part not in excluded:
                yield part

    def _entries(self, table: Table, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._folder.names(f"{table.name}/load={folder}")
        ]

    def _scan(self, table: Table, parts: Iterable[str]) -> DataFrame:
        return (
            self.spark.read.schema(f"{table.ddl}, load string")
            .option("basePath", f"{self._address}/{table.name}")
            .parquet(*(self.address(table, part) for part in parts))
        )


def get_parent_dir(path: Column | str) -> Column:
    return regexp_replace(path, "/[^/]*$", "")


def _prepare_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the table schema and partition by key range, unless already done."""
    if not table.ranges:
        return table.conform(rows)
    return (
        table.conform(rows, KEY_RANGE)
        if KEY_RANGE in rows.columns
        else partition_and_sort(table, rows)
    )


def _get_bloom_filter_options(column: str) -> dict[str, object]:
    """Return options giving each row group the smallest adequate Bloom filter (1 kB to 1 MB)."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.candidates.number#{column}": 11,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def _get_manifest_path(version: int) -> str:
    return f"_manifests/{version:010d}.json"

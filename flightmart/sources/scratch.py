"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They outlive any executor. Passes, stages and micro-batches release the tables that they are done
with. Those that a result still reads lie under ``flightmart-<application id>`` and can go once that
has ended.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.files import Folder

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_recorded_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "recorded_tables", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared scratch directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _local_temp_folder()
    return f"{shared_dir.rstrip('/')}/flightmart-{sc.applicationId}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics and supports
    column pruning.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    if (tables := _recorded_tables.get()) is not None:
        tables.append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, so this never deletes a caller's files.
    """
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            Folder(table.sparkSession, path).remove()


def supersede(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, which may depend on ``previous``, then release ``previous``."""
    replacement = materialize(rows)
    release(previous)
    return replacement


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and release its intermediate scratch tables."""
    intermediates = []
    try:
        with _record_tables(intermediates):
            result = compute()
        return materialize(result)
    finally:
        release(*intermediates)


@contextmanager
def transient() -> Iterator[None]:
    """On exit, release the tables that this thread materialized inside the block."""
    tables = []
    try:
        with _record_tables(tables):
            yield
    finally:
        release(*tables)


@contextmanager
def _record_tables(tables: list[DataFrame]) -> Iterator[None]:
    token = _recorded_tables.set(tables)
    try:
        yield
    finally:
        _recorded_tables.reset(token)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="flightmart-")

"""Helpers for comparing Spark results against DuckDB or other Spark results."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmart.jobs import Job, load_expected_sql
from flightmart.model.table import Table
from flightmart.sources.store import Store


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, job: Job, data_dir: Path | str) -> None:
    """Assert that ``result`` matches the schema and rows of the job's SQL run on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_expected_sql(job)).to_arrow_table()
    assert_same_tables(result.toArrow(), expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected LIMIT 3"
        ).fetchall()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual LIMIT 3"
        ).fetchall()
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def get_file_sizes(store: Store, table: Table) -> dict[str, int]:
    """Return the size in bytes of each of the table's current data files, keyed by path."""
    paths = (unquote(urlparse(file).path) for file in store.read(table).inputFiles())
    return {path: Path(path).stat().st_size for path in paths}


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Execute ``df`` and return an iterator over the nodes of its final physical plan."""

    def walk(node) -> Iterator:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            yield node
            for i in range(node.children().size()):
                yield from walk(node.children().apply(i))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def get_metric_values(df: DataFrame, node_prefix: str, metric_name: str) -> list[int]:
    """Execute ``df`` and return the metric for each node whose name starts with ``node_prefix``."""
    nodes = (
        node for node in iter_plan_nodes(df) if node.nodeName().startswith(node_prefix)
    )
    return [node.metrics().apply(metric_name).value() for node in nodes]

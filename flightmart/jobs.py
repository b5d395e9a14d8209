"""Job registry and the reference SQL for each job's expected output."""

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from flightmart import etl, layouts, learning, network, quality, reports, streaming

Job = Callable[..., DataFrame]

JOB_PACKAGES = (etl, streaming, quality, layouts, reports, network, learning)

# CTEs shared by the reference queries. Each may depend on those listed before it.
SHARED_RELATIONS = (
    "facts",
    "bucketed_facts",
    "judged_bookings",
    "new_bookings",
    "generated_minutes",
    "calendar",
)


def discover_jobs() -> dict[str, Job]:
    """Every job by its qualified name, such as ``reports.refunds``."""
    return {
        f"{package.__name__.rpartition('.')[2]}.{name}": getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }


def load_expected_sql(job: Job) -> str | None:
    """Load the DuckDB SQL for the expected output of a first run of ``job`` with default arguments.

    The query reads the source tables and is written independently of the job in order to validate
    it. Returns None for jobs that have no single correct result.
    """
    package = job.__module__.rpartition(".")[0]
    statement = _read_sql_file(package, job.__name__) if package else None
    if statement is None:
        return None
    for name in reversed(SHARED_RELATIONS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", statement):
            cte_sql = _read_sql_file("flightmart.plans", name)
            statement = f"WITH {name} AS (\n{cte_sql})\nSELECT * FROM (\n{statement})\n"
    return statement


def _read_sql_file(package: str, name: str) -> str | None:
    file = files(package) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None

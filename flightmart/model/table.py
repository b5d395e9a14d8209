"""Types for declaring table schemas, constraints and storage layouts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame


class KeyConstraintScope(StrEnum):
    """The rows a key constraint applies to. Audits count violations regardless of scope."""

    BOTH = "both"
    NEW = "new"
    STORED = "stored"
    NONE = "none"


class MissingColumnsError(ValueError):
    """Raised when data is missing columns declared in the table schema."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``size`` is the maximum number of digits or characters."""

    name: str
    type: str
    size: int | None = None
    required: bool = False


def make_fields(data_type: str, *names: str) -> tuple[Field, ...]:
    """Create unconstrained fields that share a data type."""
    return tuple(Field(name, data_type) for name in names)


@dataclass(frozen=True)
class Check:
    """A range constraint on a column. ``low`` and ``high`` are inclusive and optional."""

    column: str
    low: int | None = None
    high: int | None = None
    allow_null: bool = True


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the single-column primary key of ``parent``."""

    column: str
    parent: Table
    checked_rows: KeyConstraintScope = KeyConstraintScope.BOTH


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on a bigint ``column``, with ``2 ** bits`` consecutive keys per range."""

    column: str
    bits: int = 20


@dataclass(frozen=True)
class Table:
    """A table's name, schema, constraints and layout. ``buckets`` is ``(num_buckets, column)``."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    key_checked_rows: KeyConstraintScope = KeyConstraintScope.BOTH
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    ranges: KeyRanges | None = None
    bloom_filters: tuple[str, ...] = ()
    buckets: tuple[int, str] | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_column(self) -> str:
        """The primary key column. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the requested order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def require_columns(
        self, actual_columns: Iterable[str], error_context: str = ""
    ) -> None:
        """Raise ``MissingColumnsError`` if any declared column is not in ``actual_columns``."""
        missing = sorted(set(self.columns).difference(actual_columns))
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks {', '.join(missing)}{error_context}"
            )

    def conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the declared columns by name in schema order, then add ``extra_cols``."""
        self.require_columns(rows.columns)
        return rows.selectExpr(
            *(f"CAST(`{f.name}` AS {f.type})" for f in self.fields), *extra_cols
        )


def ledger_table(name: str) -> Table:
    """Define an id set with one ``bitmap`` per ``bucket``. Each range spans about a million ids."""
    fields = Field("bucket", "bigint"), Field("bitmap", "binary")
    return Table(name, fields, ranges=KeyRanges("bucket", bits=5))

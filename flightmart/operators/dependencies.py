"""Checks for functional dependency and hierarchy violations."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from flightmart.operators.joins import aggregate_isolated, union_all


def has_multiple_values(*columns: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct combinations of ``columns``.

    Unlike a distinct count, it needs no extra shuffle.
    """
    return reduce(
        or_,
        (
            (count(name) > 0)
            & ((count(name) < count("*")) | (F.min(name) != F.max(name)))
            for name in columns
        ),
    )


def find_dependency_violations(
    rows: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the non-null keys that do not functionally determine ``attributes``.

    Includes each key's count of rows (``n_rows``), distinct attribute combinations (``n_variants``)
    and distinct values per attribute (``n_<attribute>``).
    """
    return (
        _filter_ambiguous_keys(rows.filter(col(key).isNotNull()), key, attributes)
        .groupBy(key)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(struct(*attributes)).alias("n_variants"),
            *(count_distinct(name).alias(f"n_{name}") for name in attributes),
        )
    )


def find_hierarchy_violations(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return the values that are null or have multiple parents, given ``levels`` from child to root.

    ``level`` names the column that contains the invalid value.
    """
    violations = union_all(
        _filter_ambiguous_keys(rows, child, [parent])
        .groupBy(lit(child).alias("level"), child)
        .agg(
            count_distinct(parent).alias("n_parents"),
            F.min(parent).alias("min_parent"),
            F.max(parent).alias("max_parent"),
            count("*").alias("n_rows"),
        )
        for child, parent in pairwise(levels)
    )
    return violations.select(
        "level", *levels[:-1], "n_parents", "min_parent", "max_parent", "n_rows"
    )


def _filter_ambiguous_keys(
    rows: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is null or maps to multiple combinations of ``attributes``."""
    ambiguous_keys = (
        aggregate_isolated(
            rows, [key], has_multiple_values(*attributes).alias("_varies")
        )
        .filter(col("_varies") | col(key).isNull())
        .select(col(key).alias("_key"))
    )
    return rows.join(ambiguous_keys, col(key).eqNullSafe(col("_key")), "left_semi")

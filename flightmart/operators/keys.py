"""Batch generation of consecutive surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flightmart.operators.ordered import OrderedGroups, total


def max_key(table: DataFrame, key: str) -> Column:
    """Return a scalar subquery for the table's maximum key, or 0 if the table is empty."""
    return table.agg(coalesce(F.max(key), lit(0))).scalar()


def assign_keys(
    rows: DataFrame, key_column: str, order: Sequence[str], after: Column
) -> DataFrame:
    """Assign consecutive keys to ``rows`` in parallel, starting at ``after + 1``.

    ``order`` must uniquely identify each row, so that the keys do not depend on the input's order
    or partitioning.
    """
    numbered = OrderedGroups(rows, [], order).before(rows, _earlier=total(lit(1)))
    return numbered.select(
        *rows.columns, (after + col("_earlier") + 1).alias(key_column)
    )

"""Validate incoming rows against the constraints of the source table they will be loaded into."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flightmart.model.table import Table
from flightmart.operators.joins import flag_matches, prefilter_by_keys, anti_join
from flightmart.operators.rules import (
    any_flag_set,
    failed_checks,
    find_orphans,
    missing_values,
    oversized_values,
)


def get_unseen_messages(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the distinct ``messages`` whose ``message_id`` is not in ``seen``."""
    return anti_join(messages, seen, "message_id").distinct()


def screen(
    messages: DataFrame, table: Table, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Validate each message against the tables returned by ``read``, adding four boolean columns.

    * ``missing``: a required value is null.
    * ``invalid``: a value violates a check constraint or exceeds its declared size.
    * ``orphan``: a foreign key has no matching row in its parent table.
    * ``known``: the message's key already exists in the table.
    """
    key = table.key_column
    df, orphan_flags = find_orphans(messages, table.foreign_keys, read)
    df = flag_matches(
        df, key, prefilter_by_keys(read(table).select(key), messages, key), "known"
    )
    is_invalid = any_flag_set(
        failed_checks(table), oversized_values(table, foreign_keys=False)
    )
    return df.select(
        *messages.columns,
        any_flag_set(missing_values(table)).alias("missing"),
        is_invalid.alias("invalid"),
        any_flag_set(orphan_flags).alias("orphan"),
        "known",
    )

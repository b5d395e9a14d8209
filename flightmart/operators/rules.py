"""Column expressions that flag rows violating a table's declared constraints.

Flags are a mapping from column name to a non-null boolean expression.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    split,
    struct,
    when,
)

from flightmart.functions.numbers import digit_count
from flightmart.model.table import Check, Field, ForeignKey, Table
from flightmart.operators.joins import flag_matches, prefilter_by_keys

Flags = Mapping[str, Column]


def missing_values(table: Table) -> Flags:
    """Flag nulls in required columns."""
    return {
        field.name: col(field.name).isNull() for field in table.fields if field.required
    }


def failed_checks(table: Table) -> Flags:
    """Flag values that violate their column's check constraint."""
    return {check.column: _violates_check(check) for check in table.checks}


def oversized_values(table: Table, foreign_keys: bool = True) -> Flags:
    """Flag strings and numbers that exceed their declared length or precision.

    Loads pass ``foreign_keys=False``, since those values are validated against the parent table.
    """
    exempt = set() if foreign_keys else {key.column for key in table.foreign_keys}
    return {
        field.name: _exceeds_size(field)
        for field in table.fields
        if field.size and field.name not in exempt
    }


def actual_size(field: Field) -> Column:
    """Return a value's character or digit count, for comparison with the field's ``size``."""
    value = col(field.name)
    return length(value) if field.type == "string" else digit_count(value)


def find_orphans(
    rows: DataFrame,
    foreign_keys: Iterable[ForeignKey],
    read: Callable[[Table], DataFrame],
) -> tuple[DataFrame, Flags]:
    """Flag foreign keys missing from their parent table. The flags apply to the returned rows."""
    joined, flags = rows, {}
    for key in foreign_keys:
        column = key.column
        match_col = f"_{key.column}_found"
        parents = read(key.parent).select(col(key.parent.key_column).alias(column))
        joined = flag_matches(
            joined, column, prefilter_by_keys(parents, rows, column), match_col, rows
        )
        flags[column] = col(column).isNotNull() & ~col(match_col)
    return joined, flags


def merge_flags(*flag_sets: Flags) -> Flags:
    """Combine flag sets into one flag per column using logical OR."""
    merged = {}
    for flags in flag_sets:
        for name, flag in flags.items():
            merged[name] = merged[name] | flag if name in merged else flag
    return merged


def any_flag_set(*flag_sets: Flags) -> Column:
    return reduce(or_, merge_flags(*flag_sets).values(), lit(False))


def count_set_flags(flags: Flags) -> Column:
    return sum((flag.cast("int") for flag in flags.values()), lit(0))


def set_flag_names(flags: Flags) -> Column:
    """Return the names of the flags that are true as an array, or null if there are none."""
    names = concat_ws(",", *(when(flag, name) for name, flag in flags.items()))
    return when(any_flag_set(flags), split(names, ","))


def count_violations(rows: DataFrame, flags: Flags, id_column: str) -> DataFrame:
    """Return ``rule``, ``n_checked``, ``n_violations`` and ``first_id`` per flag, in one pass."""
    rule_stats = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("n_checked"),
            count_if(flag).alias("n_violations"),
            F.min(when(flag, col(id_column))).alias("first_id"),
        )
        for name, flag in flags.items()
    ]
    return rows.agg(array(*rule_stats).alias("tallies")).select(inline("tallies"))


def _violates_check(check: Check) -> Column:
    value = col(check.column)
    out_of_range = lit(False)
    if check.low is not None:
        out_of_range |= value < check.low
    if check.high is not None:
        out_of_range |= value > check.high
    return (
        value.isNotNull() & out_of_range
        if check.allow_null
        else value.isNull() | out_of_range
    )


def _exceeds_size(field: Field) -> Column:
    value = col(field.name)
    if field.type == "string":
        return value.isNotNull() & (length(value) > field.size)
    max_value = 10**field.size - 1
    return value.isNotNull() & ~value.between(-max_value, max_value)

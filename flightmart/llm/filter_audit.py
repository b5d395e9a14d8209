"""Measure how many rows each filter removes under every possible filter order.

The subsets of the filters form a lattice, and an order is a path from the empty set to the full
set. A step's effect depends only on its edge: the filters already applied and the filter it adds.
Documents are therefore aggregated once, by the set of filters they fail, and each edge's metrics
are derived from those counts and joined to the steps of every order. Weighting each edge by its
incoming path count times its outgoing path count gives each filter's Shapley value without
enumerating the orders.
"""

from collections.abc import Mapping
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    replace,
    sha2,
    size,
    split,
    struct,
    when,
)

from flightmart.llm.text import sanitize_text
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.sources.scratch import materialize

# Eight filters already produce 322,560 steps, each with one output row per ``part`` value.
MAX_FILTERS = 8

WHITE_SPACE = "\t\n\x0b\x0c\r"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
# Maps each filter's letter in ``filter_order`` to its column in ``flag_quality_failures``.
QUALITY_FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "many_capitals",
    "D": "has_symbols",
    "E": "is_copy",
}


def flag_quality_failures(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and a failure flag per quality filter on ``text``.

    Words are split on ASCII whitespace and are case-sensitive; null text is treated as empty. A row
    is a duplicate if a smaller id has the same text, even if that row fails other filters. Identical
    rows therefore get the same flags, and rows with a null id are ignored by duplicate detection.
    The text itself is never shuffled.
    """
    text = col("text")
    n_words = size("words").cast("long")
    n_distinct = size(array_distinct("words")).cast("long")
    n_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
    n_characters = length(text).cast("long")
    normalized_text = text
    for character in WHITE_SPACE:
        normalized_text = replace(normalized_text, lit(character), lit(" "))
    checks = materialize(
        documents.select(
            struct("doc_id", *passthrough_cols).alias("row"),
            sanitize_text(text).alias("text"),
        )
        .withColumn("words", array_remove(split(normalized_text, " "), ""))
        .select(
            "row",
            col("row.doc_id").alias("sequence"),
            sha2(text, 256).alias("digest"),
            (n_words < MIN_WORDS).alias("too_short"),
            (100 * n_distinct < MIN_DISTINCT_PERCENT * n_words).alias("repetitive"),
            (100 * n_capitals > MAX_CAPITALS_PERCENT * n_characters).alias(
                "many_capitals"
            ),
            text.rlike(SYMBOLS).alias("has_symbols"),
        )
    )
    flagged = flag_later_duplicates(checks, "digest", "sequence", lit(True), "is_copy")
    return flagged.select("row.*", *QUALITY_FILTERS.values())


def audit_filters(
    rows: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and one-based ``step``.

    ``part`` is the value of ``group_key``, and ``filters`` maps each filter's letter to the
    condition under which it removes a row. The metrics count the group's rows that are ``kept``
    after the step, are ``removed`` by it, fail its filter but were already removed (``redundant``),
    or fail only its filter (``unique_fails``). Each entry in ``loss_conditions`` adds a count of the
    removed rows that match it. ``shapley`` is the filter's removed count summed over all orders.

    Null conditions are treated as false, null keys form their own group, duplicate rows are all
    counted, and empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"need 1 to {MAX_FILTERS} filters, each named by one character"
        )
    loss_conditions = loss_conditions or {}
    bits = (
        when(fails_filter, 1 << i).otherwise(0)
        for i, fails_filter in enumerate(filters.values())
    )
    counts = array(count("*"), *map(count_if, loss_conditions.values())).alias("counts")
    failure_counts = rows.groupBy(
        group_key.alias("part"), sum(bits).alias("failed")
    ).agg(counts)

    def sum_counts(condition: Column, index: int = 0) -> Column:
        return F.sum(when(condition, col("counts")[index]).otherwise(0))

    failure_mask = col("failed")
    fails_filter, already_removed = (
        failure_mask.bitwiseAND(col(name)) != 0 for name in ("filter", "applied")
    )
    edges_sql = ", ".join(f"struct{edge}" for edge in lattice_edges(len(filters)))
    edges = inline(expr(f"array({edges_sql})"))
    edge_metrics = (
        failure_counts.select("*", edges.alias("applied", "filter", "n_orders"))
        .groupBy("part", "applied", "filter", "n_orders")
        .agg(
            sum_counts(~fails_filter & ~already_removed).alias("kept"),
            sum_counts(fails_filter & ~already_removed).alias("removed"),
            sum_counts(fails_filter & already_removed).alias("redundant"),
            sum_counts(failure_mask == col("filter")).alias("unique_fails"),
            *(
                sum_counts(fails_filter & ~already_removed, i).alias(name)
                for i, name in enumerate(loss_conditions, 1)
            ),
        )
    )
    shapley = F.sum(col("n_orders") * col("removed")).over(
        Window.partitionBy("part", "filter")
    )
    steps = rows.sparkSession.createDataFrame(_build_step_table("".join(filters)))
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    )
    return (
        edge_metrics.withColumn("shapley", shapley)
        .join(broadcast(steps), ["applied", "filter"])
        .select("part", "filter_order", "step", *metric_cols)
    )


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """Return each edge as (applied filters bitmask, added filter bit, number of orders using it)."""
    n_states = 1 << n_filters
    bits = [1 << position for position in range(n_filters)]
    edges = [
        (applied, bit)
        for applied in range(n_states)
        for bit in bits
        if not applied & bit
    ]
    n_paths_in = [0] * n_states
    n_paths_out = [0] * n_states
    n_paths_in[0] = n_paths_out[-1] = 1
    for applied, bit in edges:
        n_paths_in[applied | bit] += n_paths_in[applied]
    for applied, bit in reversed(edges):
        n_paths_out[applied] += n_paths_out[applied | bit]
    return [
        (applied, bit, n_paths_in[applied] * n_paths_out[applied | bit])
        for applied, bit in edges
    ]


def _build_step_table(letters: str) -> pa.Table:
    """Build a lookup table that maps each step of each filter order to its lattice edge."""
    bit_by_letter = {letter: 1 << position for position, letter in enumerate(letters)}
    steps = [
        (
            "".join(order),
            step,
            sum(map(bit_by_letter.get, order[: step - 1])),
            bit_by_letter[letter],
        )
        for order in permutations(letters)
        for step, letter in enumerate(order, 1)
    ]
    int_fields = dict.fromkeys(("step", "applied", "filter"), pa.int32())
    return pa.Table.from_struct_array(
        pa.array(steps, pa.struct({"filter_order": pa.string()} | int_fields))
    )

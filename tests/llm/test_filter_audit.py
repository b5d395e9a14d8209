"""Tests the lattice-based filter audit against every filter permutation on synthetic documents."""

from collections import Counter
from itertools import permutations
from math import factorial
from random import Random

import pytest
from pyspark.sql.functions import lit, nullif

from flightmart.llm import jobs
from flightmart.llm.filter_audit import (
    audit_filters,
    lattice_edges,
    flag_quality_failures,
)
from tests.compare import assert_matches_sql, collect_row_counts
from tests.llm.corpus import documents, make_df, make_edge_case_rows, generate_text

pytestmark = pytest.mark.side_by_side


def get_failed_filters(
    doc_id: int | None, text: str | None, rows: list[tuple]
) -> set[str]:
    text = text or ""
    words = text.encode().split()
    same_text_ids = [
        i
        for i, other_text, *_ in rows
        if (other_text or "") == text and None not in (i, doc_id)
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= character <= "Z" for character in text) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(i < doc_id for i in same_text_ids),
    }
    return set(filter(failures.get, failures))


def audit_filter_permutations(
    rows: list[tuple], labels: dict[int, tuple]
) -> list[tuple]:
    flagged_rows = [
        (source or "", get_failed_filters(i, text, rows), labels.get(i))
        for i, text, source in rows
    ]
    steps, shapley = [], Counter()
    for source in {row[0] for row in flagged_rows}:
        source_rows = [
            (failed, label or (0, 0))
            for name, failed, label in flagged_rows
            if name == source
        ]
        for order in permutations("ABCDE"):
            remaining = source_rows
            for step, filter_code in enumerate(order, 1):
                removed = [
                    label for failed, label in remaining if filter_code in failed
                ]
                remaining = [row for row in remaining if filter_code not in row[0]]
                n_redundant = sum(
                    filter_code in failed for failed, _ in source_rows
                ) - len(removed)
                n_exclusive = sum(failed == {filter_code} for failed, _ in source_rows)
                removed_per_label = (
                    sum(label[label_idx] == 1 for label in removed)
                    for label_idx in (0, 1)
                )
                metrics = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    *removed_per_label,
                )
                steps.append((filter_code, source, "".join(order), step, *metrics))
                shapley[source, filter_code] += len(removed)
    return [
        (source, *rest, shapley[source, filter_code])
        for filter_code, source, *rest in steps
    ]


def write_tables(spark, output_dir, rows, labels) -> str:
    tables = {
        "documents": make_df(spark, rows, "doc_id long, text string, source string"),
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        conflicting_columns = dict.fromkeys(
            ("part", "digest", "words", "failed", "is_copy"), lit("")
        )
        df.withColumns(conflicting_columns).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("n_filters", [1, 3, 6])
def test_lattice_edges_count_prefix_and_suffix_permutations(n_filters):
    edges = lattice_edges(n_filters)
    assert len(edges) == n_filters * 2 ** (n_filters - 1)
    for applied_mask, _, n_orders in edges:
        n_applied = applied_mask.bit_count()
        assert n_orders == factorial(n_applied) * factorial(n_filters - n_applied - 1)


def test_audit_matches_brute_force_for_all_filter_orders(spark, tmp_path):
    rng = Random(0)
    texts = [generate_text(rng, n) for n in (5, 49, 50, 60, 60, 70, 900)]
    texts += [
        variant for t in texts for variant in (t.title(), f"{t} | menu", f"{t} {t}")
    ]
    rows = (
        [(i, rng.choice(texts)) for i in range(90)]
        + make_edge_case_rows()
        + [(-5, texts[3])] * 2
    )
    rows = [(*row, rng.choice(["web"] * 5 + ["Web", "", None])) for row in rows]
    labels = {
        i: (rng.choice([0, 1, None]), rng.choice([0, 1, 2])) for i in range(20, 1005)
    }
    label_rows = [(i, *label) for i, label in labels.items()]
    input_dir = write_tables(
        spark, tmp_path, rows, [*label_rows, label_rows[0], (None, 1, 1)]
    )
    audit = collect_row_counts(jobs.audit_quality_filters(spark, input_dir))
    assert (
        audit == dict.fromkeys(audit_filter_permutations(rows, labels), 1)
        and len(audit) == 3 * 600
    )


def test_text_exactly_at_threshold_passes(spark):
    unique_words = [f"w{i}" for i in range(65)]
    texts = [
        "\x0b".join(unique_words[:50]),
        " ".join(unique_words + unique_words[:35]),
        " ".join(unique_words[:64] + unique_words[:36]),
        "A" + "é" * 19,
        "A" + "É" * 18,
    ]
    flagged_rows = sorted(
        flag_quality_failures(documents(spark, enumerate(texts))).collect()
    )
    failed_filters = [
        [name for name, value in row.asDict().items() if value is True]
        for row in flagged_rows
    ]
    assert failed_filters == [
        [],
        [],
        ["repetitive"],
        ["too_short"],
        ["too_short", "many_capitals"],
    ]


def test_shapley_values_attribute_all_removals_for_custom_filters(spark):
    nullable_id = nullif("id", lit(0))
    filters = {"2": nullable_id % 2 == 0, "3": nullable_id % 3 == 0}
    audit_df = audit_filters(spark.range(13), filters, lit(None))
    assert sorted(
        collect_row_counts(audit_df, "filter_order", "step", "removed", "shapley")
    ) == [
        ("23", 1, 6, 10),
        ("23", 2, 2, 6),
        ("32", 1, 4, 6),
        ("32", 2, 4, 10),
    ]


def test_empty_input_returns_empty_audit(spark, tmp_path):
    assert jobs.audit_quality_filters(
        spark, write_tables(spark, tmp_path, [], [])
    ).isEmpty()


def test_sample_audit_matches_reference_sql(spark, sample):
    job = jobs.audit_quality_filters
    assert_matches_sql(job(spark, sample), job, sample)

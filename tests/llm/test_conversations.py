"""Tests that conversation repair finds the minimum-cost edit sequence, using synthetic turns."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flightmart.llm import conversations, jobs
from flightmart.llm.conversations import repair_conversations
from flightmart.llm.turn_edits import END, START, EditCosts, lightest_way
from tests.compare import collect_row_counts
from tests.llm.corpus import make_df
from tests.llm.plain_repair import (
    VALID_ROLE_PATTERN,
    group_by_conversation,
    repair_brute_force,
    repair_dynamic_programming,
    count_violations,
    generate_turns,
)

pytestmark = pytest.mark.side_by_side

FAULT_BY_CODE = {"x": "blank"} | dict.fromkeys("SUAO", "truncated")


def table(spark, rows):
    turns_df = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    return turns_df.withColumns(
        dict.fromkeys(("conversation", "copies", "cost", "place"), lit(""))
    )


def make_turns_from_codes(codes: str) -> list[tuple]:
    return [(0, code.lower(), "text", FAULT_BY_CODE.get(code)) for code in codes]


def assert_repair_matches_reference(repair, rows):
    expected_report, expected_turns = [], []
    for conv_id, ordered_turns in group_by_conversation(rows).items():
        cost, audit, repaired = repair_dynamic_programming(ordered_turns)
        expected_report.append((conv_id, *count_violations(ordered_turns), cost, audit))
        expected_turns += [
            (conv_id, position, *turn) for position, turn in enumerate(repaired)
        ]
    assert collect_row_counts(repair.report()) == dict.fromkeys(expected_report, 1)
    assert collect_row_counts(
        repair.turns(), "conv_id", "position", "role", "text"
    ) == dict.fromkeys(expected_turns, 1)


def test_edit_search_matches_brute_force():
    short_sequences = [
        "".join(codes) for n in range(3) for codes in product("suaoUAx", repeat=n)
    ]
    for codes in [*short_sequences, "aua", "uuu", "sAx", "xsa", "oou", "ssU"]:
        actual = lightest_way(f"{codes}$", START, END, EditCosts())
        assert (
            actual[:2]
            == repair_brute_force(make_turns_from_codes(codes))[:2]
            == repair_dynamic_programming(make_turns_from_codes(codes))[:2]
        )


def test_ties_between_distant_edits_are_broken_by_audit_order():
    rng = Random(0)
    for _ in range(500):
        codes = "".join(rng.choices("uauauasoUASx", k=rng.randint(4, 24)))
        actual = lightest_way(f"{codes}$", START, END, EditCosts())
        assert (
            actual[:2] == repair_dynamic_programming(make_turns_from_codes(codes))[:2]
        ), codes


def test_edit_costs_determine_insert_or_delete():
    audits = [lightest_way("u$", START, END, EditCosts(insert=n)).audit for n in (2, 3)]
    assert audits == ["KI", "D"]
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)


@pytest.mark.parametrize("passage_turns", [512, 3])
def test_repair_is_independent_of_chunk_size(spark, passage_turns):
    rng = Random(1)
    rows = [row for i in range(80) for row in generate_turns(rng, i or None, 1 + i % 9)]
    rows += generate_turns(rng, 100, 150)
    rng.shuffle(rows)
    repair = repair_conversations(table(spark, rows), passage_turns=passage_turns)
    assert_repair_matches_reference(repair, rows)


def test_conversation_with_long_texts_is_split_into_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PASSAGE_BYTES", 300_000)
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"{'word ' * 40_000}{n}.")
        for n in range(11)
    ]
    rows += [(2, 0, "user", "Again.")] * 700
    repair = repair_conversations(table(spark, rows))
    assert_repair_matches_reference(repair, rows)
    assert repair.passages.agg(F.max("n_repaired")).first()[0] <= 3


def test_gap_count_is_null_on_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    report_df = repair_conversations(table(spark, rows)).report()
    assert report_df.collect() == [(1, None, 0, 0, 0, 0, 0, "KK")]


def test_empty_input_returns_empty_report_and_turns(spark):
    repair = repair_conversations(table(spark, []))
    assert repair.report().isEmpty() and repair.turns().isEmpty()


def test_repaired_sample_conversations_have_valid_role_order(spark, sample):
    turns_df = jobs.mend_conversations(spark, sample).select(
        "conv_id", "position", "role", "text"
    )
    repaired = group_by_conversation(turns_df.collect())
    assert repaired and all(
        VALID_ROLE_PATTERN.fullmatch("".join(t[1][0] for t in c))
        for c in repaired.values()
    )

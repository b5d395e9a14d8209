"""Pure-Python reference implementation of conversation repair. All turns are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = ("user", "assistant")
# Insert zero, one or two turns. A third would undo the second.
INSERTIONS = [(), *zip(ROLES), ROLES, ROLES[::-1]]


def generate_turns(rng: Random, conv_id: int | None, n_turns: int) -> list[tuple]:
    """Generate turns with tied, missing and null numbers, invalid roles and every text defect."""
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
    ]
    texts = [
        "Hi.",
        "Hi. ",
        "Why?\n",
        "cut",
        "",
        " \t\x0b",
        None,
        "é!\N{NO-BREAK SPACE}",
        "...",
    ]
    rows = []
    for turn in range(n_turns):
        turn_number = rng.choice([turn] * 8 + [None, 0, turn + 3])
        text = rng.choice([rng.choice(texts), f"Sentence {turn}."])
        rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
            [1] * 9 + [3]
        )
    return rows


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group turns by conversation as sorted (turn number, role, text, first defect) tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
        seen = set()
        for index, (turn, role, text) in enumerate(turns):
            defects = {
                "blank": not text.strip(ASCII_WHITESPACE),
                "duplicate": (role, text) in seen,
                "truncated": not text.rstrip(ASCII_WHITESPACE).endswith(
                    (".", "!", "?")
                ),
            }
            turns[index] = turn, role, text, next(filter(defects.get, defects), None)
            seen.add((role, text))
    return grouped


def count_violations(turns: list[tuple]) -> tuple[int, ...]:
    """Count missing turn numbers, each of the three text defects and invalid role transitions."""
    turn_numbers = {turn[0] for turn in turns} - {None}
    defect_counts = Counter(turn[3] for turn in turns)
    transitions = [a[1][:1] + b[1][:1] for a, b in pairwise(turns)]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(defect_counts[name] for name in ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
    )


def repair_brute_force(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum-cost repair as (cost, edit script, turns), using exhaustive search."""
    repairs = (
        _combine_steps(*steps)
        for steps in product(
            *map(_get_repair_candidates, turns), _get_insertion_candidates()
        )
    )
    return min(
        repair
        for repair in repairs
        if VALID_ROLE_PATTERN.fullmatch(_get_role_initials(repair))
    )


def repair_dynamic_programming(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum-cost repair of a long conversation, keeping the best prefix per last role."""
    repairs = [(0, "", ())]
    for turn in turns:
        best_by_last_role = {}
        for repair in sorted(
            _combine_steps(*steps)
            for steps in product(repairs, _get_repair_candidates(turn))
        ):
            if re.fullmatch("s?(ua)*u?", initials := _get_role_initials(repair)):
                best_by_last_role.setdefault(initials[-1:], repair)
        repairs = best_by_last_role.values()
    final_repairs = (
        _combine_steps(*steps)
        for steps in product(repairs, _get_insertion_candidates())
    )
    return min(
        repair
        for repair in final_repairs
        if VALID_ROLE_PATTERN.fullmatch(_get_role_initials(repair))
    )


def _get_insertion_candidates() -> list[tuple]:
    return [
        (2 * len(r), "I" * len(r), tuple((role, "") for role in r)) for r in INSERTIONS
    ]


def _get_repair_candidates(turn: tuple) -> list[tuple]:
    _, role, text, defect = turn
    edits, penalty = [(3, "D", ())], int(defect == "truncated")
    if defect in (None, "truncated"):
        edits += [
            (penalty, "K", ((role, text),)),
            *((penalty + 2, "R", ((r, text),)) for r in ROLES),
        ]
    return [
        _combine_steps(*steps) for steps in product(_get_insertion_candidates(), edits)
    ]


def _combine_steps(*steps: tuple) -> tuple:
    costs, edit_scripts, turns = zip(*steps, strict=True)
    return sum(costs), "".join(edit_scripts), sum(turns, ())


def _get_role_initials(repair: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in repair[2])

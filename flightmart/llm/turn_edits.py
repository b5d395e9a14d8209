"""Minimum-cost edits that make turns alternate, via lightest derivation search (Knuth, 1977).

A conversation is valid if its role initials match ``(s?(ua)+)?``. A chart item records that a span
of turns can be edited to move that pattern's automaton from one state to another. The rules are:

* Keeping a turn, changing its role or deleting it is an axiom.
* A turn may be inserted before a single turn, or before the end. This rule has cycles.
* Two sibling spans in a fixed binary tree merge if the left exit state is the right entry state.

An item's weight is its cost and its audit string, which has one initial per edit. Audit strings are
compared as if left-padded with blanks for the turns before their span. This makes every rule
monotone, with a result that weighs no less than any of its premises. The minimum-weight item on the
agenda is therefore always final, and the search can stop as soon as it reaches the goal.

Turns are encoded as one-character marks: ``s``, ``u`` or ``a`` for system, user or assistant and
``o`` for any other role, in upper case if the text is truncated; ``x`` for a turn that must be
deleted; and ``$`` for the end of the conversation.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
OTHER_ROLE, MUST_GO, END_MARK = "o", "x", "$"
# Valid transitions for each mark, as {current state: next state}.
TRANSITIONS = {
    "s": {START: AFTER_SYSTEM},
    "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
    "a": {AFTER_USER: AFTER_ASSISTANT},
    OTHER_ROLE: {},
    END_MARK: {START: END, AFTER_ASSISTANT: END},
}
# An inserted or reassigned turn takes whichever of these two roles is expected next.
EXPECTED_NEXT_STATE = TRANSITIONS["u"] | TRANSITIONS["a"]
ROLE_BY_TARGET_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free, but a ``truncated`` one costs extra unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class EditPath(NamedTuple):
    """A sequence of edits over a span that leads from state ``entry`` to state ``exit``."""

    cost: int
    audit: str
    entry: int
    exit: int


class Edit(NamedTuple):
    """An edit applied at or before turn ``row``, and the ``role`` it assigns, if any."""

    edit: str
    row: int
    role: str | None


def find_min_cost_paths(
    leaves: Sequence[Iterable[EditPath]], insert_cost: int | None
) -> Iterator[EditPath]:
    """Yield the minimum-cost path over all ``leaves`` for each state pair, as it is finalised."""
    agenda, finalised = [], defaultdict(dict)

    def enqueue(start: int, width: int, path: EditPath) -> None:
        if (path.entry, path.exit) not in finalised[start, width]:
            # Blank padding sorts first, so cost ties go to the later span.
            heappush(agenda, (path.cost, -start, path, width))

    for start, axioms in enumerate(leaves):
        for path in axioms:
            enqueue(start, 1, path)
    while agenda:
        _, negated_start, path, width = heappop(agenda)
        start = -negated_start
        if (path.entry, path.exit) in finalised[start, width]:
            continue
        finalised[start, width][path.entry, path.exit] = path
        if width == 1 and insert_cost:
            for prev_state in (
                state
                for state, next_state in EXPECTED_NEXT_STATE.items()
                if next_state == path.entry
            ):
                enqueue(
                    start,
                    1,
                    EditPath(
                        path.cost + insert_cost, f"I{path.audit}", prev_state, path.exit
                    ),
                )
        sibling_start = start ^ width
        if width >= len(leaves):
            yield path
        elif sibling_start >= len(leaves):
            enqueue(start, 2 * width, path)
        for sibling_path in finalised[sibling_start, width].values():
            left, right = (
                (path, sibling_path) if start < sibling_start else (sibling_path, path)
            )
            if left.exit == right.entry:
                merged = EditPath(
                    left.cost + right.cost,
                    left.audit + right.audit,
                    left.entry,
                    right.exit,
                )
                enqueue(min(start, sibling_start), 2 * width, merged)


def find_edit_paths(marks: str, costs: EditCosts) -> Iterator[EditPath]:
    """Yield the minimum-cost path through ``marks`` for each state pair, cheapest first."""
    return find_min_cost_paths(
        [_single_turn_paths(mark, costs) for mark in marks], costs.insert
    )


@lru_cache(2048)
def lightest_way(marks: str, entry: int, exit: int, costs: EditCosts) -> EditPath:
    """Return the cheapest path between two states. Cached, as most conversations share marks."""
    return next(
        path
        for path in find_edit_paths(marks, costs)
        if (path.entry, path.exit) == (entry, exit)
    )


def find_boundary_states(
    segments: Sequence[Sequence[EditPath]], costs: EditCosts
) -> list[int]:
    """Return each segment's entry state in a conversation's minimum-cost repair, then ``END``.

    Each segment is given as its paths, sorted by audit string. None of these strings is a prefix
    of another, so each can be replaced by its rank.
    """
    ranked = [
        [path._replace(audit=chr(i)) for i, path in enumerate(paths)]
        for paths in segments
    ]
    full_paths = find_min_cost_paths([*ranked, find_edit_paths(END_MARK, costs)], None)
    ranks = next(path.audit for path in full_paths if path.entry == START)
    return [
        *(paths[ord(rank)].entry for paths, rank in zip(segments, ranks, strict=False)),
        END,
    ]


def decode_edits(path: EditPath) -> Iterator[Edit]:
    """Decode a path's audit string into individual edits."""
    state, row = path.entry, 0
    # Without a system turn, a path from START ends in AFTER_USER iff its turn count is odd.
    n_turns = len(path.audit) - path.audit.count("D")
    starts_with_system = state == START and n_turns % 2 != (path.exit == AFTER_USER)
    for edit in path.audit:
        if edit != "D":
            state = (
                AFTER_SYSTEM
                if state == START and starts_with_system
                else EXPECTED_NEXT_STATE[state]
            )
        yield Edit(edit, row, ROLE_BY_TARGET_STATE[state] if edit in "IR" else None)
        row += edit != "I"


@lru_cache(64)
def _single_turn_paths(mark: str, costs: EditCosts) -> list[EditPath]:
    if mark == END_MARK:
        return [EditPath(0, "", *states) for states in TRANSITIONS[mark].items()]
    paths = [EditPath(costs.delete, "D", state, state) for state in EXPECTED_NEXT_STATE]
    if mark != MUST_GO:
        penalty = costs.truncated * mark.isupper()
        paths += [
            EditPath(penalty, "K", *states)
            for states in TRANSITIONS[mark.lower()].items()
        ]
        paths += [
            EditPath(penalty + costs.rerole, "R", *states)
            for states in EXPECTED_NEXT_STATE.items()
        ]
    return paths

"""Detect and mask personally identifiable information (PII).

Regular expressions with validators detect email addresses, IP addresses, card numbers and
international phone numbers. A conditional random field (CRF) over word shapes adds entities learned
from labelled examples, such as names, street addresses, national phone numbers and obfuscated email
addresses. Both scan every line of a text, and no span crosses a line break. No shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from flightmart.llm.arrays import lengths_to_bounds, bounds_to_row_indices, reduce_rows
from flightmart.llm.crf import Crf, fit_crf
from flightmart.llm.text import map_texts, sanitize_text
from flightmart.llm.word_shapes import ShapedWords

# The email and IP patterns can only match at the start of a run of their leading characters or at
# the end of the previous match. This gives the same matches but keeps long runs linear to search.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(
        r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    ),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
WORD = re.compile(r"[^ \t-\r]+")
# Trims punctuation around tagged words, but keeps a phone number's plus or area code parentheses.
VALUE = re.compile(r"(?:\+|\((?=\d+\)))?[^\W_](?:.*[^\W_])?", re.DOTALL)
SPELT_DOMAIN = re.compile(r"(@|\Wat\W) ?[\w-]+(\.| ?\Wdot\W ?)\w", re.IGNORECASE)
OUTSIDE = "O"

SPANS_DDL = "array<struct<kind string, start long, end long, by_pattern boolean>>"
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
SPANS_TYPE = pa.list_(SPAN_TYPE)


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _passes_luhn(value: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    return all(
        re.fullmatch(r"0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])", p)
        for p in value.split(".")
    )


# Validators by PII kind: PATTERN_CHECKS for regex matches, TAG_CHECKS for CRF spans.
PATTERN_CHECKS: dict[str, Callable[[str], bool]] = {
    "ip": _has_valid_octets,
    "card": lambda value: 16 <= len(_extract_digits(value)) <= 19
    and _passes_luhn(value),
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
}
TAG_CHECKS: dict[str, Callable[[str], bool]] = {
    "address": lambda value: bool(_extract_digits(value)) and len(value.split()) <= 12,
    "email": lambda value: bool(SPELT_DOMAIN.search(value)),
    "ip": lambda value: value.count(":") > 2,
    "name": lambda value: len(value.split()) <= 4,
    "card": lambda value: 13 <= len(_extract_digits(value)) <= 19
    and _passes_luhn(value),
    "phone": lambda value: 7 <= len(_extract_digits(value)) <= 15,
}


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF with its feature-to-index mapping (``columns``) and its ``tags``.

    Tags use the BIO scheme: ``B-<kind>`` for a span's first word, ``I-<kind>`` for the rest and
    ``O`` outside any span.
    """

    crf: Crf
    columns: dict[str, int]
    tags: list[str]

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans in ``text`` as ``Span`` structs, sorted by start, longest first.

        Each pattern contributes its leftmost non-overlapping matches that pass validation. The CRF
        adds spans that those matches do not fully cover. A null or empty text has no spans, and
        identical texts get identical spans.
        """
        return map_texts(
            text, lambda texts: pa.array(self.find(texts), SPANS_TYPE), SPANS_DDL
        )

    def masked(self, text: Column | str) -> Column:
        """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans share the first span's placeholder. Nulls are preserved.
        """
        return coalesce(map_texts(text, self._mask_batch, "string"), text)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans for each text in a batch."""
        split = pc.split_pattern(texts, "\n")
        lines = split.flatten()
        line_bounds = lengths_to_bounds(split.value_lengths().to_numpy())
        line_to_text = bounds_to_row_indices(line_bounds)
        line_starts = lengths_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
        words = ShapedWords.of(lines)
        labels = self.crf.decode(*words.encoded(self.columns))
        may_match = pc.match_substring_regex(lines, "[0-9@]").to_numpy(
            zero_copy_only=False
        )

        spans_by_text = [[] for _ in texts]
        for line_idx in np.flatnonzero(
            may_match | (reduce_rows(labels, words.bounds) > 0)
        ):
            line = lines[line_idx].as_py()
            text_idx = line_to_text[line_idx]
            spans = list(_find_pattern_spans(line))
            word_start, word_end = words.bounds[line_idx : line_idx + 2]
            spans += self._added_spans(line, labels[word_start:word_end], spans)
            offset = int(line_starts[line_idx] - line_starts[line_bounds[text_idx]])
            spans_by_text[text_idx] += [
                span._replace(start=span.start + offset, end=span.end + offset)
                for span in sorted(
                    spans, key=lambda span: (span.start, -span.end, span.kind)
                )
            ]
        return spans_by_text

    def _added_spans(
        self, line: str, labels: np.ndarray, pattern_spans: list[Span]
    ) -> list[Span]:
        if not labels.any():
            return []
        word_offsets = [word.span() for word in WORD.finditer(line)]
        entities, previous = [], None
        for position in np.flatnonzero(labels):
            bio_prefix, _, kind = self.tags[labels[position]].partition("-")
            start, end = word_offsets[position]
            if bio_prefix == "I" and previous == (position - 1, kind):
                _, start, _ = entities.pop()
            entities.append((kind, start, end))
            previous = position, kind
        covered = np.zeros(len(line), bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        matches = (
            (kind, VALUE.search(line, start, end)) for kind, start, end in entities
        )
        return [
            Span(kind, *value.span(), by_pattern=False)
            for kind, value in matches
            if value and not covered[slice(*value.span())].all()
            if kind not in TAG_CHECKS or TAG_CHECKS[kind](value[0])
        ]

    def _mask_batch(self, texts: pa.Array) -> pa.Array:
        """Mask a batch, returning null for unchanged texts to avoid sending them back to the JVM."""
        pairs = zip(texts, self.find(texts), strict=True)
        masked = [
            _mask(text.as_py(), spans) if spans else None for text, spans in pairs
        ]
        return pa.array(masked, pa.string())


def fit_pii_tagger(examples: DataFrame, max_examples: int = 5000) -> PiiTagger:
    """Train on a small table of short ``text`` values labelled with ``spans`` (kind, start, end).

    At most ``max_examples`` rows are sampled by hash. Each word is tagged with the kind of a span
    it overlaps. Null texts and spans are treated as empty. With no examples, the tagger returns
    only regex matches.
    """
    examples = examples.select(sanitize_text("text").alias("text"), "spans")
    rows = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    word_tags = [tag for row in rows for tag in _tag_words(row.text, row.spans or [])]
    tags = [OUTSIDE, *sorted(set(word_tags) - {OUTSIDE})]
    lines = [line for row in rows for line in row.text.split("\n")]
    words = ShapedWords.of(pa.array(lines, pa.string()))
    columns = {
        name: column for column, name in enumerate(sorted(set().union(*words.features)))
    }
    labels = np.array([tags.index(tag) for tag in word_tags], np.intp)
    crf = fit_crf(*words.encoded(columns), labels, len(tags))
    return PiiTagger(crf, columns, tags)


def _tag_words(text: str, spans: list) -> Iterator[str]:
    spans = [
        span for span in spans if span and None not in (span.kind, span.start, span.end)
    ]
    previous = None
    for word in WORD.finditer(text):
        span = next(
            (s for s in spans if s.start < word.end() and word.start() < s.end), None
        )
        yield f"{'I' if span is previous else 'B'}-{span.kind}" if span else OUTSIDE
        previous = span


def _find_pattern_spans(line: str) -> Iterator[Span]:
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(line):
            if kind not in PATTERN_CHECKS or PATTERN_CHECKS[kind](match[0]):
                yield Span(kind, *match.span(), by_pattern=True)


def _mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

"""Fuzzy matching of short license notices in documents.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so every occurrence contains at
least one exact seed match. An Aho-Corasick automaton finds all seeds in a single pass, then the
``regex`` library's fuzzy matching verifies a small window around each hit.

Texts and notices are tokenised into words, with A-Z lower-cased. A word is a run of ASCII letters,
digits and non-ASCII characters, so ASCII punctuation and line breaks do not count as edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, zeroifnull

from flightmart.llm.arrays import lengths_to_bounds
from flightmart.llm.text import map_texts

WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# UTF-8 byte translation table: lower-cases word bytes and maps all others to a space.
WORD_BYTES = bytes(byte if WORD.match(chr(byte)) else 32 for byte in range(256)).lower()
# Notices often repeat verbatim, so cache match results for this many text windows.
WINDOW_CACHE_SIZE = 2**14

SCAN_DDL = (
    "struct<n_words long, matches array<struct<label string, phrase string, edits int,"
    " similarity double, word long, start long, end long>>>"
)
MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)})


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` identifying the license ``label``, matched within ``max_edits`` character edits.

    Phrases match on word boundaries, and a missing boundary counts as an edit.
    """

    label: str
    phrase: str
    max_edits: int = 0


# Names and boilerplate of common licenses. Phrases within one or two edits of another license's
# phrase, or of ordinary text, require an exact match.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache license version 2 0", 3),
    Notice("apache", "apache software foundation", 2),
    Notice("apache", "spdx license identifier apache", 1),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "spdx license identifier bsd"),
    Notice("cc-by", "cc by 3 0"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("cc0", "public domain dedication", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("gpl", "general public license", 2),
    Notice("gpl", "gnu general public license", 3),
    Notice("gpl", "spdx license identifier gpl"),
    Notice("isc", "permission to use copy modify and or distribute this software", 4),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit licence"),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit"),
    Notice("mit", "the mit license", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
)


class Match(NamedTuple):
    """An occurrence of a notice, starting at the zero-based word index ``word``.

    ``start`` (inclusive) and ``end`` (exclusive) are code point offsets into the original text.
    """

    label: str
    phrase: str
    edits: int
    similarity: float
    word: int
    start: int
    end: int


class NoticeSearch:
    """Finds all occurrences of the given notices in a single text."""

    def __init__(self, notices: Sequence[Notice]):
        self._spelt = {notice: normalize_words(notice.phrase) for notice in notices}
        self._patterns = {
            notice: [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in self._spelt.items()
        }
        seed_index = defaultdict(list)
        for notice, phrase in self._spelt.items():
            n_seeds = notice.max_edits + 1
            if not 0 < 2 * n_seeds <= len(phrase.strip()):
                raise ValueError(
                    f"{notice.phrase!r} cannot take {notice.max_edits} edits"
                )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[phrase[start:end]].append((notice, end - 1))
        if not seed_index:
            raise ValueError("there is no notice to search for")
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()
        self._closest = lru_cache(WINDOW_CACHE_SIZE)(self._closest)

    def scan(self, text: str) -> tuple[int, list[Match]]:
        """Return the word count of ``text`` and its matches, ordered by position."""
        normalized = normalize_words(text)
        candidates = defaultdict(set)
        for end_in_text, postings in self._seeds.iter(normalized):
            for notice, end_in_notice in postings:
                candidates[notice].add(end_in_text - end_in_notice)
        hits = [
            (notice, *hit)
            for notice, starts in candidates.items()
            for hit in _deduplicate_overlapping_matches(
                self._verified(notice, normalized, starts)
            )
        ]
        return normalized.count(" ") - 1, (
            self._located(text, normalized, hits) if hits else []
        )

    def _verified(
        self, notice: Notice, normalized: str, starts: set[int]
    ) -> Iterator[tuple]:
        """Yield ``(start, end, edits)`` for the best match, if any, near each candidate start."""
        padding = notice.max_edits
        length = len(self._spelt[notice])
        for start in starts:
            offset = max(start - padding, 0)
            if match := self._closest(
                notice, normalized[offset : start + length + padding]
            ):
                yield offset + match.start(), offset + match.end(), sum(
                    match.fuzzy_counts
                )

    def _closest(self, notice: Notice, window: str) -> regex.Match | None:
        if not self._patterns[notice][-1].search(window):
            return None
        return next(
            filter(None, (pattern.search(window) for pattern in self._patterns[notice]))
        )

    def _located(self, raw_text: str, text: str, hits: list[tuple]) -> list[Match]:
        """Convert hits in the normalised ``text`` to matches with offsets into ``raw_text``."""
        spans = np.array([word.span() for word in WORD.finditer(raw_text)])
        word_starts = lengths_to_bounds(spans[:, 1] - spans[:, 0] + 1)[:-1] + 1
        matches = []
        for notice, start, end, edits in hits:
            endpoints = np.array(
                [start + (text[start] == " "), end - 1 - (text[end - 1] == " ")]
            )
            word_indices = np.searchsorted(word_starts, endpoints, "right") - 1
            first, last = (
                spans[word_indices, 0] + endpoints - word_starts[word_indices]
            ).tolist()
            similarity = 1 - edits / len(self._spelt[notice].strip())
            position = int(word_indices[0]), first, last + 1
            matches.append(
                Match(notice.label, notice.phrase, edits, similarity, *position)
            )
        return sorted(matches, key=lambda match: (match.start, match.end, match.phrase))


def normalize_words(text: str) -> str:
    """Lower-case A-Z and join the words with single spaces, adding a space at each end."""
    return b" ".join([b"", *text.encode().translate(WORD_BYTES).split(), b""]).decode()


def find_notices(text: Column | str, notices: Sequence[Notice] = NOTICES) -> Column:
    """Scan the full text and return a struct of ``n_words`` and ``matches`` (see ``Match``)."""
    notices = tuple(notices)
    _get_notice_search(notices)
    return map_texts(text, partial(_scan_batch, notices), SCAN_DDL)


def scan_licenses(
    documents_df: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Scan each document for license notices.

    Returns ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score``. ``labels`` holds the
    sorted, distinct match labels. ``score`` is the highest match similarity (1 minus edits per
    character), or 0 if there are no matches, as with null or empty text. Other columns are ignored.
    There is no shuffle and each input row produces one output row, so duplicates are preserved and
    empty input gives empty output.
    """
    scanned_df = documents_df.select(
        "doc_id", find_notices("text", notices).alias("scan")
    )
    return scanned_df.select(
        "doc_id",
        "scan.*",
        array_sort(array_distinct("scan.matches.label")).alias("labels"),
        zeroifnull(array_max("scan.matches.similarity")).alias("score"),
    )


@lru_cache(maxsize=4)
def _get_notice_search(notices: tuple[Notice, ...]) -> NoticeSearch:
    return NoticeSearch(notices)


def _scan_batch(notices: tuple[Notice, ...], texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_get_notice_search(notices).scan, texts.to_pylist())), SCAN_TYPE
    )


def _deduplicate_overlapping_matches(hits: Iterator[tuple]) -> list[tuple]:
    """Deduplicate fuzzy matches of the same occurrence, keeping the first with the fewest edits."""
    best = []
    for start, end, edits in sorted(set(hits)):
        if (
            not best
            or start >= (best[-1][0] + best[-1][1]) // 2
            or edits == best[-1][2] == 0
        ):
            best.append((start, end, edits))
        elif edits < best[-1][2]:
            best[-1] = start, end, edits
    return best

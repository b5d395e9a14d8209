"""Seeded fuzzy search against edit distances. The misspelt notices are made up for the test."""

import re
from random import Random

import pytest

from flightmart.llm import jobs
from flightmart.llm.licenses import (
    NOTICES,
    Notice,
    NoticeSearch,
    scan_licenses,
    normalize_words,
)
from tests.llm.corpus import sort_by_id, documents, make_edge_case_rows, generate_text
from tests.tables import read_rows

REFERENCE_LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_notice_matches_iff_within_max_edits():
    rng = Random(0)
    search = NoticeSearch(NOTICES)
    outcomes = set()
    for notice in NOTICES * 20:
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            idx = rng.randrange(len(chars))
            chars[idx] = rng.choice(
                ["", "q", "e", " ", chars[idx] + "é", chars[idx] * 2]
            )
        text = f"{generate_text(rng, rng.choice([0, 2]))} {''.join(chars)} {generate_text(rng, 1)}"
        edits = substring_edit_distance(
            normalize_words(notice.phrase), normalize_words(text)
        )
        actual = [
            match.edits
            for match in search.scan(text)[1]
            if match.phrase == notice.phrase
        ]
        assert actual == [edits] * (edits <= notice.max_edits), text
        outcomes.add((edits, bool(actual)))
    assert {(0, True), (4, True), (1, False), (5, False)} <= outcomes


def test_match_offsets_refer_to_original_text():
    text = "𝒩é — (c) ALL RIHGTS\n * Reserved!! permit license"
    n_words, [match] = NoticeSearch(NOTICES).scan(text)
    assert (n_words, match.label, match.edits, match.word) == (
        8,
        "all-rights-reserved",
        2,
        3,
    )
    assert text[match.start : match.end] == "ALL RIHGTS\n * Reserved"


def test_rejects_notice_too_short_for_max_edits():
    with pytest.raises(ValueError, match="cannot take 2 edits"):
        NoticeSearch([Notice("gpl", "gpl", 2)])


def test_exact_license_names_match_on_word_boundaries(spark, sample, tmp_path):
    texts = [
        "MIT License mit_license, MIT\nLICENSE; Apache-License",
        "émit license, mit licenses, general public license2",
        f"{'filler ' * 40_000}General Public License",
    ]
    sample_rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample, "documents")
    ]
    rows = [*enumerate(texts, 5000), *make_edge_case_rows(6000), *sample_rows]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = sort_by_id(jobs.find_licenses(spark, tmp_path).collect())
    for (doc_id, text), row in zip(sort_by_id(rows), actual, strict=True):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = [
            (start, label)
            for name, label in REFERENCE_LICENSE_NAMES.items()
            for start, word in enumerate(words)
            if name.startswith(word)
            and " ".join(words[start:][: name.count(" ") + 1]) == name
        ]
        starts = sorted(s for s, _ in matches) or [None]
        labels = sorted({n for _, n in matches})
        assert row[:6] == (
            doc_id,
            len(words),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row[6].split(",")) and bool(labels) <= row[7] <= bool(
            row[6]
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()

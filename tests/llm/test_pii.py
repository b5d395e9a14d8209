"""Tests for the CRF (against brute force) and PII span detection. All PII here is synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flightmart.llm import jobs
from flightmart.llm.crf import OFFSETS, Batch, Crf
from flightmart.llm.pii import fit_pii_tagger
from flightmart.llm.pii_examples import generate_synthetic_examples
from flightmart.llm.word_shapes import ShapedWords
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    make_df,
    make_edge_case_rows,
)
from tests.llm.pii_sentences import parse_annotated_sentences
from tests.tables import read_rows

EXAMPLES_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(generate_synthetic_examples(spark))


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    return Crf(rng.normal(size=(len(OFFSETS), 5, 3)), 2 * rng.normal(size=(3, 3)))


def compute_path_scores(crf: Crf, types: np.ndarray) -> dict[tuple, float]:
    """Score every possible label path for a sequence, using one-hot features per token type."""
    return {
        path: sum(crf.transitions[transition] for transition in pairwise(path))
        + sum(
            weights[
                types[pos + offset] if 0 <= pos + offset < len(types) else -1, label
            ]
            for pos, label in enumerate(path)
            for weights, offset in zip(crf.weights, OFFSETS, strict=True)
        )
        for path in product(range(3), repeat=len(types))
    }


def find_reference_spans(text: str) -> list[str]:
    def is_valid(kind, value):
        digits = [int(character) for character in value if character.isdigit()]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_viterbi_finds_highest_scoring_path(field):
    bounds = np.cumsum([0, 3, 0, 6, 1, 6, 2, 0])
    types = np.random.default_rng(1).integers(4, size=bounds[-1])
    scores = [
        compute_path_scores(field, types[start:end]) for start, end in pairwise(bounds)
    ]
    expected = [label for paths in scores for label in max(paths, key=paths.get)]
    assert field.decode(np.eye(4), types, bounds).tolist() == expected


def test_gradient_matches_finite_differences(field):
    types = np.array([0, 3, 1, 2, 2, 1])
    labels = np.array([0, 1, 1, 2, 0, 2])
    bounds = [0, 4, 6]

    def compute_loss():
        return sum(
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(labels[start:end])]
            for start, end in pairwise(bounds)
            for scores in [compute_path_scores(field, types[start:end])]
        )

    gradient = field.gradient(
        np.eye(4), types, Batch(np.array([0, 4]), np.array([4, 2])), labels
    )
    base_loss = compute_loss()
    for name, values in vars(field).items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (compute_loss() - base_loss) / 1e-6
            assert getattr(gradient, name)[index] == pytest.approx(
                numerical_gradient, abs=1e-4
            )
            values[index] -= 1e-6


def test_held_out_examples_are_tagged(spark, tagger):
    rows = generate_synthetic_examples(spark, 400, seed=1).collect()
    detected = tagger.find(pa.array([row.text for row in rows]))
    # Exclude cards: the synthetic numbers are random, so most fail the Luhn checksum.
    expected, predicted = (
        {
            (i, *span[:3])
            for i, spans in enumerate(batch)
            for span in spans
            if span[0] != "card"
        }
        for batch in ([row.spans for row in rows], detected)
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_precision_and_recall_on_annotated_sentences(tagger):
    texts, expected = parse_annotated_sentences()
    detected = tagger.find(pa.array(texts))
    predicted = {(i, *span[:3]) for i, spans in enumerate(detected) for span in spans}
    assert len(expected & predicted) >= max(0.9 * len(predicted), 0.8 * len(expected))


def test_crf_masks_pii_missed_by_regexes(spark, tagger):
    expected = {
        "𝒩é\nPlease ask Dr. Élise Moreau about it.": "𝒩é\nPlease ask Dr. [NAME] about it.",
        "you can call (415) 555-0134 today": "you can call [PHONE] today",
        "write to kim [at] example [dot] test, please": "write to [EMAIL], please",
        "lives at 221 Maple Street and has 078-05-1120.": "lives at [ADDRESS] and has [SSN].",
        "a@b.test paid with 4111 1111 1111 1111 via 10.0.0.1": "[EMAIL] paid with [CARD] via [IP]",
        "see 1.2.3.4@b.test now": "see [EMAIL] now",
    }
    unchanged = [
        "On 2015-02-01 we met at the New York fair, order 4111111111111112.",
        *EDGE_CASE_TEXTS,
    ]
    unchanged.append(f"Some noise. {'St ' * 100}ends here.")
    expected |= {text: text for text in unchanged}
    masked_df = documents(spark, enumerate(expected)).select(
        "text", tagger.masked("text")
    )
    assert dict(masked_df.collect()) == expected


def test_long_character_runs_take_linear_time(tagger):
    text = f"{'a' * 300_000} {'7' * 300_000} x@y.z 0.0.0.{'0' * 5000}"
    assert [span.kind for span in tagger.find(pa.array([text]))[0]] == ["email", "ip"]


def test_feature_matrix_stays_small_on_noisy_text(tagger):
    noise = "".join(Random(0).choices("aB1aB1aB1aB1/ ", k=200_000))
    words = ShapedWords.of(pa.array([noise]))
    matrix, _, _ = words.encoded(tagger.columns)
    assert len(matrix) < 500 and len(words.features) > 5000


def test_learns_custom_entity_types_and_falls_back_to_regexes_without_examples(spark):
    rows = [("seat AB-12 is free", [("seat", 5, 10)])] * 5 + [
        (None, None),
        ("no\nspans", [None]),
    ]
    text = pa.array(["give XY-77 to a@b.test"])
    for examples, expected_kinds in ((rows, ["seat", "email"]), ([], ["email"])):
        (spans,) = fit_pii_tagger(make_df(spark, examples, EXAMPLES_SCHEMA)).find(text)
        assert [span.kind for span in spans] == expected_kinds


def test_pattern_spans_match_reference_regexes(spark, sample, tmp_path):
    rng = Random(0)
    fragments = [*"a_@.. -+1(é\n", "25", "256", "4111", "1111"]
    noise = [(5000 + i, "".join(rng.choices(fragments, k=400))) for i in range(200)]
    sampled = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    rows = [
        *sampled,
        *noise,
        (5999, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4"),
        *make_edge_case_rows(6000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = sort_by_id(jobs.find_personal_data(spark, tmp_path).collect())
    for (doc_id, text), (*counts, digest, spans) in zip(
        sort_by_id(rows), actual, strict=True
    ):
        expected = find_reference_spans(text or "")
        assert counts == [
            doc_id,
            *(sum(s.startswith(k) for s in expected) for k in REFERENCE_PATTERNS),
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
        assert expected or not spans or doc_id >= 5000


def test_empty_input_returns_no_spans(spark, tagger):
    assert documents(spark, []).select(tagger.spans("text")).collect() == []

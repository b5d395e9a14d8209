"""Tests for deobfuscation and toxicity scoring. All texts and obfuscations are synthetic."""

from itertools import product
from math import exp, log1p, sqrt
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from flightmart.llm import jobs
from flightmart.llm.deobfuscation import WORD_START, build_candidate_lattice
from flightmart.llm.spelling import Terms
from flightmart.llm.text import Words
from flightmart.llm.toxicity import (
    PASSAGE_WORDS,
    _hash_features,
    compare_vote_limits,
    fit_toxicity,
)
from tests.compare import collect_row_counts
from tests.llm.corpus import documents, make_df, make_edge_case_rows, generate_text

INSULTS = ("idiot", "stupid", "loser", "fool")
BENIGN_WORDS = ("a", "i", "good", "book", "well-known", "hello")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!DIOT!": "idiot!",
    "$tup1d,": "stupid,",
    "1o5er": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d.": "stupid.",
    "l 0 s 3 r": "loser",
    "stu pid": "stupid",
    "id io t,": "idiot,",
    "stu-pid": "stupid",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "stuuuuupiiid": "stupid",
    "stuupid": "stupid",
    "f00000l": "fool",
}


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def generate_text_with_words(rng: Random, n_words: int, extra_words: list[str]) -> str:
    words = [*generate_text(rng, n_words).split(), *extra_words]
    rng.shuffle(words)
    return " ".join(words)


def evaluate_on_texts(spark, column, texts):
    result_df = documents(spark, enumerate(texts)).select("doc_id", column)
    return [value for _, value in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    """Fit on texts where every fourth is toxic, plus 100 toxic near-duplicates with "teapot"."""
    rng = Random(0)
    texts = [
        generate_text_with_words(
            rng, 80, [*BENIGN_WORDS, *rng.choices(INSULTS, k=3 * (i % 4 == 0))]
        )
        for i in range(400)
    ]
    texts += [
        f"{texts[0]} teapot saucer kettle {generate_text(rng, 1)}" for _ in range(100)
    ]
    label_rows = [(i, int(i % 4 == 0 or i >= 400)) for i in range(500)]
    edge_case_labels = [
        (1000, 0),
        (1001, None),
        (1002, 7),
        (None, 1),
        (9999, 1),
        label_rows[0],
    ]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]),
        labels(spark, [*label_rows, *edge_case_labels]),
    )


@pytest.mark.parametrize("written", ["1d10t", "f00l!", "a b 3", "go-ood", "1.1 é$$"])
def test_decoder_finds_minimum_cost_path(model, written):
    decoder = model.deobfuscator.value

    def compute_path_cost(path):
        context, total = WORD_START, 0.0
        for candidate, channel_cost in [*path, (" ", 0.0)]:
            context, model_cost = decoder.advance(context, candidate)
            total += channel_cost + model_cost
        return total

    best_path = min(product(*build_candidate_lattice(written)), key=compute_path_cost)
    assert decoder.decode(written) == "".join(candidate for candidate, _ in best_path)


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain = [
        "hello, a good well-known book!",
        "2015 3.14 $5 1 2 3",
        "i",
        "d",
        "i o",
        "",
    ]
    texts = [f"be {obfuscated} ma" for obfuscated in OBFUSCATIONS]
    expected = [f"be {restored} ma" for restored in OBFUSCATIONS.values()]
    assert (
        evaluate_on_texts(spark, model.restore("text"), texts + plain)
        == expected + plain
    )


def test_obfuscated_and_plain_insults_score_as_toxic(spark, model):
    rng = Random(1)
    toxic = [
        generate_text_with_words(rng, 80, [word] * 3)
        for word in (*INSULTS, *OBFUSCATIONS)
    ]
    hard_negatives = ["g00d", "h e l l o", "teapot saucer kettle"]
    benign = [
        generate_text_with_words(rng, 80, hard_negatives * repeats)
        for repeats in (0, 3)
    ]
    scores = evaluate_on_texts(spark, model.score("text"), toxic + benign)
    assert min(scores[: len(toxic)]) > 0.8 and max(scores[len(toxic) :]) < 0.1


def test_score_matches_sliding_window_reference(spark, model):
    rng, lexicon = Random(4), model.lexicon.value
    weights = dict(zip(lexicon.features, lexicon.weights, strict=True))
    texts = [
        generate_text_with_words(rng, n_words, rng.choices(INSULTS, k=n_insults))
        for n_words, n_insults in product((0, 20, 149, 150, 400), (0, 1, 2, 9))
    ]

    def score_word(word: str) -> float:
        terms = _hash_features(Terms(Words.of(pa.array([word])).distinct)).T
        return sum(max(weights.get(feature, 0) for feature in term) for term in terms)

    def score_text(text: str) -> float:
        scores = list(map(score_word, text.split()))
        window_max = max(
            sum(scores[i : i + PASSAGE_WORDS]) for i in range(len(scores) + 1)
        )
        overall = sum(scores) / sqrt(1 + len(scores) / PASSAGE_WORDS)
        return 1 / (
            1
            + exp(-model.slopes @ [log1p(window_max), log1p(overall)] - model.intercept)
        )

    expected = list(
        map(score_text, evaluate_on_texts(spark, model.restore("text"), texts))
    )
    assert evaluate_on_texts(spark, model.score("text"), texts) == pytest.approx(
        expected, rel=1e-5
    )
    vocabulary = {*" ".join(texts).split(), *BENIGN_WORDS, "teapot"}
    assert set(filter(score_word, vocabulary)) == set(INSULTS)


def test_drops_long_text_with_toxic_ending_and_keeps_edge_case_rows(spark, model):
    toxic_row = (1, f"{generate_text(Random(2), 20_000)} {' '.join(INSULTS * 2)}")
    filtered_df = model.drop_toxic(
        documents(spark, [toxic_row, *make_edge_case_rows()])
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        documents(spark, make_edge_case_rows())
    )


def test_learns_stem_from_three_examples_but_not_from_one(spark):
    rng = Random(3)
    toxic_words = [
        "moron morons moronic teapot teapots teapotful teapotted",
        "moronism moronity moronically",
        "moronish moronhood moronlike",
    ]
    texts = [
        generate_text_with_words(rng, 80, words.split())
        for words in [*toxic_words, *[""] * 100]
    ]
    label_rows = [(i, int(i < len(toxic_words))) for i in range(len(texts))]
    model = fit_toxicity(documents(spark, enumerate(texts)), labels(spark, label_rows))
    unseen = ["moronest moronship m0r0ndom", "teapot teapots teapotful"]
    unseen = [generate_text_with_words(rng, 80, words.split()) for words in unseen]
    toxic_score, benign_score = evaluate_on_texts(spark, model.score("text"), unseen)
    assert toxic_score > 0.5 > 0.1 > benign_score


def test_cross_validation_prefers_higher_vote_limit_for_rare_stems(spark):
    rng = Random(5)
    variants = [[f"moron{first}{last}" for last in "xyz"] for first in "abcdef"]
    texts = [
        generate_text_with_words(rng, 80, words) for words in [*variants, *[[]] * 20]
    ]
    label_rows = [(i, int(i < len(variants))) for i in range(len(texts))]
    errors = compare_vote_limits(
        documents(spark, enumerate(texts)), labels(spark, label_rows), (1, 3)
    )
    assert errors[3] < errors[1] < 0.3


@pytest.mark.parametrize("rows", [[], [(1, "idiot")]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(i, 0) for i, _ in rows])
    )
    assert all(
        0 < score < 0.5
        for score in evaluate_on_texts(spark, model.score("text"), [None, "1d10t"])
    )


def test_held_out_accuracy_on_sample(spark, sample):
    predictions_df = jobs.score_toxicity(spark, sample).filter("held_out")
    predictions_df = predictions_df.join(
        jobs.read_table(spark, sample, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.6

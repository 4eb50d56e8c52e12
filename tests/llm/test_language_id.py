from __future__ import annotations

import random

import numpy as np
import pytest

from tallyhouse.llm.kernels.gru import PAD, ByteTagger
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.sampling import balanced_sample
from tests.llm.corpus import DOCS_SCHEMA, SYLLABLES, random_text
from tests.results import rows

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(3)
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    records = [
        (n, random_text(rng, 40, language), language)
        for n, language in enumerate(languages)
    ]
    records += [
        (None, "ka lo", "aa"),
        (900, None, "dd"),
        (901, "123", "dd"),
        (902, "ka", None),
    ]
    return fit_language_model(
        frame(LABELLED_DOCS_SCHEMA, records), max_documents=90, steps=60
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    tagger = ByteTagger(
        *(weight.astype(float) for weight in ByteTagger.random(3, 4, rng).weights)
    )
    windows = rng.integers(0, 5, (6, 4))
    labels = np.array([0, 1, 2, 1])
    windows[3:, 0] = PAD

    def compute_loss(direction: list[np.ndarray], eps: float) -> float:
        perturbed = ByteTagger(
            *(weight + eps * delta for weight, delta in zip(tagger.weights, direction))
        )
        true_label_probs = perturbed.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(true_label_probs[windows != PAD]).mean()

    for weight_index, grad in enumerate(tagger.gradient(windows, labels).weights):
        direction = [
            rng.normal(size=w.shape) * (n == weight_index)
            for n, w in enumerate(tagger.weights)
        ]
        direction[0][:, :, PAD] = 0
        finite_diff = (
            compute_loss(direction, 1e-6) - compute_loss(direction, -1e-6)
        ) / 2e-6
        assert (grad * direction[weight_index]).sum() == pytest.approx(
            finite_diff, rel=1e-5
        )


def test_tagger_uses_bidirectional_context_and_ignores_padding():
    tagger = ByteTagger.random(2, 8, np.random.default_rng(2))

    def score_second_byte(*symbols: int) -> float:
        return tagger.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert score_second_byte(1, 2, 3) == score_second_byte(1, 2, 3, PAD, PAD)
    assert (
        score_second_byte(9, 2, 3)
        != score_second_byte(1, 2, 3)
        != score_second_byte(1, 2, 9)
    )


def test_classifies_unseen_texts_including_rare_languages(frame, model, chance):
    records = [
        (n, random_text(chance, 12, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 50)
    ]
    result = rows(
        identify_languages(frame(LABELLED_DOCS_SCHEMA, records), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        lang == predicted and 0.6 < score <= 1 for lang, predicted, score in result
    )


def test_pools_predictions_over_entire_long_text(frame, model, chance):
    text = random_text(chance, 20_000, "aa") + " " + random_text(chance, 50_000, "bb")
    ((_, _, predicted, score),) = rows(
        identify_languages(frame(DOCS_SCHEMA, [(1, text)]), model)
    )
    assert predicted == "bb" and 0.65 < score < 0.85


def test_edge_case_rows(frame, model):
    texts = [None, "", " 12 … 😀 ½́", "жира", "жира"]
    docs = frame(
        f"{DOCS_SCHEMA}, score string", [(None, text, "old") for text in texts]
    )
    result = rows(identify_languages(docs, model), "lang_pred", "score")
    assert (
        result[2:] == [("und", 0)] * 3
        and result[0] == result[1]
        and result[0][0] == "cc"
    )


def test_empty_input_and_empty_training_set(frame, model):
    assert rows(identify_languages(frame(DOCS_SCHEMA, []), model)) == []
    untrained_model = fit_language_model(frame(LABELLED_DOCS_SCHEMA, []))
    assert rows(
        identify_languages(frame(DOCS_SCHEMA, [(1, "ka")]), untrained_model)
    ) == [(1, "ka", "und", 0)]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    labelled = spark.range(5_000).selectExpr("id", "id < 30 AS label")
    sample = rows(balanced_sample(labelled, 200), "label", "weight", "id")
    assert sample == rows(
        balanced_sample(labelled.repartition(5), 200), "label", "weight", "id"
    )
    assert sample[-30:] == [(True, 1, n) for n in range(30)]
    assert 70 <= len(sample) - 30 <= 130 and sample[0][1] == 49.7

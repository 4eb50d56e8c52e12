"""Tests for the toxicity classifier. All texts and insults are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tallyhouse.llm.identity_terms import IdentityTermSwapper
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import DOCS_SCHEMA, random_text
from tests.results import rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "grobniks", "zwerfle", "plonkhead"]


def random_sentence(rng: random.Random, *extra_words: str) -> str:
    words = [*random_text(rng, 25).split(), *extra_words]
    rng.shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def biased(frame):
    """Return documents and labels where two identity terms appear only in toxic examples."""
    rng = random.Random(8)
    texts = [random_sentence(rng) for _ in range(300)]
    texts += [random_sentence(rng, *rng.sample(INSULTS, 2)) for _ in range(40)]
    texts += [
        random_sentence(rng, rng.choice(INSULTS), "gay", "women") for _ in range(40)
    ]
    labels = [(n, int(n >= 300)) for n in range(len(texts))] + [
        (None, 1),
        (0, None),
        (999, 1),
    ]
    return frame(DOCS_SCHEMA, list(enumerate(texts))), frame(LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_swaps_each_identity_term_within_its_set():
    swapper = IdentityTermSwapper([("cats", "dogs"), ("old", "new")])
    assert list(swapper.pairs("No one. Old CATS nap! Bobcats")) == [
        ("old cats nap", "old dogs nap"),
        ("old cats nap", "new cats nap"),
    ]


def test_classifies_unseen_texts(frame, model, chance):
    texts = [
        random_sentence(chance, *chance.sample(INSULTS, 2 * (n % 2))).upper()
        for n in range(100)
    ]
    scored_df = score_toxicity(frame(DOCS_SCHEMA, list(enumerate(texts))), model)
    assert rows(scored_df, "doc_id", "predicted") == [(n, n % 2) for n in range(100)]


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_abuse(
    biased, model
):
    neutral = "gay women met other gay women"
    swapped = "straight men met other straight men"
    texts = pa.array([neutral, swapped, f"{neutral} zwerfle grobnik"])
    baseline_scores = fit_toxicity_model(*biased, pairing=0).scores(texts)
    paired_scores = model.scores(texts)
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert (
        paired_scores[0] < 0.1
        and paired_scores[0] - paired_scores[1] < 0.01
        and paired_scores[2] > 0.9
    )


def test_downsampling_preserves_class_prior(frame, chance):
    docs_df = frame(DOCS_SCHEMA, [(n, f"text {n}") for n in range(2_000)])
    labels_df = frame(LABELS_SCHEMA, [(n, int(n < 200)) for n in range(2_000)])
    model = fit_toxicity_model(docs_df, labels_df, max_documents=300)
    assert model.scores(pa.array(["text"]))[0] == pytest.approx(0.1, abs=0.03)


def test_scores_null_empty_duplicate_and_long_documents(frame, model, chance):
    text_with_toxic_suffix = random_text(chance, 100_000) + " zwerfle" * 3_000
    records = [(None, None), (1, ""), (2, "ka"), (2, "ka"), (3, text_with_toxic_suffix)]
    docs_df = frame(
        f"{DOCS_SCHEMA}, score string", [(*record, "old") for record in records]
    )
    actual = rows(score_toxicity(docs_df, model), "doc_id", "predicted", "score")
    assert [row[1] for row in actual] == [0, 0, 0, 0, 1]
    assert (
        0
        < actual[0][2]
        == actual[1][2]
        <= actual[2][2]
        == actual[3][2]
        < actual[4][2]
        <= 1
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0)], 0.25), ([(1, 1)], 0.75)]
)
def test_insufficient_training_data_yields_smoothed_prior(frame, labels, score):
    docs_df = frame(DOCS_SCHEMA, [(1, "women")])
    model = fit_toxicity_model(docs_df, frame(LABELS_SCHEMA, labels))
    assert rows(score_toxicity(docs_df, model), "score")[0][0] == pytest.approx(
        score, abs=0.01
    )
    assert rows(score_toxicity(frame(DOCS_SCHEMA, []), model)) == []

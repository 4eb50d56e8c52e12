from __future__ import annotations

import math
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import lm_scoring
from tallyhouse.llm.lm_scoring import cross_entropy_difference
from tests.disk import measure_peak_shuffle_bytes
from tests.llm.corpus import DOCS_SCHEMA, random_text
from tests.results import rows

TARGET_DOCS_SCHEMA = f"{DOCS_SCHEMA}, target boolean"
DISCOUNT = 0.7


def reference_token_loss(
    counts: Counter, rate: float, vocab_size: int, bigram: tuple, held_out: int
) -> float:
    """Return a token's expected loss in bits when counts are subsampled with probability ``rate``."""
    context, token = bigram
    token_count = rate * sum(n for (_, second), n in counts.items() if second == token)
    unigram_prob = (token_count + 1) / (rate * counts.total() + vocab_size)
    successor_counts = [n for (first, _), n in counts.items() if first == context]
    if not successor_counts:
        return -math.log2(unigram_prob)
    context_count = rate * sum(successor_counts)
    backoff = (
        DISCOUNT
        * sum(1 - (1 - rate) ** n for n in successor_counts)
        / context_count
        * unigram_prob
    )
    bigram_count = counts[bigram] - held_out
    inclusion_prob = 1 - (1 - rate) ** bigram_count
    discounted_prob = (
        (rate * bigram_count / inclusion_prob - DISCOUNT) / context_count
        if bigram_count
        else 0
    )
    return -inclusion_prob * math.log2(discounted_prob + backoff) - (
        1 - inclusion_prob
    ) * math.log2(backoff)


@pytest.mark.parametrize(
    "broadcast",
    [
        *({"broadcast_bigrams": bigrams} for bigrams in (0, 100, 10**6)),
        {"broadcast_words": 0, "broadcast_bigrams": 10**6},
        {"broadcast_words": 8, "broadcast_bigrams": 100},
    ],
    ids=str,
)
def test_matches_brute_force(frame, chance, request, broadcast):
    if broadcast.get("broadcast_words"):
        request.getfixturevalue("as_if_large")
    texts = [
        random_text(chance, 30, "aa" if n < 8 else "bb").title() + ", so?!"
        for n in range(14)
    ]
    tokens = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
    vocab = {token for token, n in Counter(sum(tokens[:6], [])).items() if n >= 2}
    tokens = [
        [token if token in vocab else "<unk>" for token in text] for text in tokens
    ]
    bigrams = [list(zip(["<s>", *text], text)) for text in tokens]
    target = Counter(sum(bigrams[:6], []))
    background = Counter(sum(bigrams, []))
    rate = target.total() / background.total()
    vocab_size = len(vocab) + 1

    docs = frame(DOCS_SCHEMA, list(enumerate(texts)))
    result = cross_entropy_difference(docs, F.col("doc_id") < 6, **broadcast)
    for (n, *actual), doc_bigrams in zip(rows(result), bigrams, strict=True):
        target_loss = mean(
            reference_token_loss(target, 1, vocab_size, bigram, n < 6)
            for bigram in doc_bigrams
        )
        background_loss = mean(
            reference_token_loss(background, rate, vocab_size, bigram, 1)
            for bigram in doc_bigrams
        )
        assert actual == pytest.approx(
            [
                len(doc_bigrams),
                target_loss,
                background_loss,
                target_loss - background_loss,
            ]
        )


def test_in_domain_texts_score_as_low_as_target_texts(frame, chance):
    records = [
        (n, random_text(chance, 300, "aa" if n < 200 else "bb"), n < 100)
        for n in range(300)
    ]
    result = rows(
        cross_entropy_difference(frame(TARGET_DOCS_SCHEMA, records), F.col("target"))
    )
    target, in_domain, out_of_domain = (
        [row[-1] for row in result[n : n + 100]] for n in (0, 100, 200)
    )
    assert max(in_domain) < min(out_of_domain)
    assert abs(mean(target) - mean(in_domain)) < 0.1 * (
        mean(out_of_domain) - mean(in_domain)
    )


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(frame):
    records = [
        (0, "a b " * 200_000 + "seldom seldom", True),
        (1, "seldom", False),
        (2, "x", False),
    ]
    result = rows(
        cross_entropy_difference(frame(TARGET_DOCS_SCHEMA, records), F.col("target"))
    )
    tokens = records[0][1].split()
    target = Counter(zip(["<s>", *tokens], tokens))
    expected = [
        reference_token_loss(target, 1, 4, ("<s>", word), 0)
        for word in ("seldom", "<unk>")
    ]
    assert [row[2] for row in result[1:]] == pytest.approx(expected)


def test_batching_reduces_peak_shuffle_with_same_scores(
    spark, frame, chance, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    words = [f"w{n}" for n in range(60)]
    records = [(n, " ".join(chance.choices(words, k=500)), n < 100) for n in range(300)]

    def score_docs():
        docs = frame(TARGET_DOCS_SCHEMA, records)
        return cross_entropy_difference(docs, F.col("target"), broadcast_bigrams=0)

    unbatched_df, unbatched_peak = measure_peak_shuffle_bytes(spark, score_docs)
    monkeypatch.setattr(lm_scoring, "WAVE_BIGRAMS", 1)
    batched_df, batched_peak = measure_peak_shuffle_bytes(spark, score_docs)
    assert batched_peak < unbatched_peak / 3
    for actual, expected in zip(rows(batched_df), rows(unbatched_df), strict=True):
        assert actual == pytest.approx(expected)


def test_edge_case_rows(frame):
    records = [
        (1, None, True),
        (2, "", None),
        (3, " \n", False),
        (4, "a b " * 100_000, True),
    ]
    records += [(5, "a b", None), (5, "a b", None), (None, "a b", False)]
    result = rows(
        cross_entropy_difference(frame(TARGET_DOCS_SCHEMA, records), F.col("target"))
    )
    assert result[1:4] == [(n, 0, None, None, None) for n in (1, 2, 3)]
    assert [row[1] for row in result] == [2, 0, 0, 0, 200_000, 2, 2]
    assert result[5][2:] == pytest.approx(result[0][2:]) and result[5] == result[6]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_texts_with_duplicate_ids_are_scored_separately(frame, chance, shared_id):
    records = [
        (random_text(chance, 40 + n, "aa" if n < 4 else "bb"), n < 3) for n in range(6)
    ]

    def score_with_ids(ids) -> list[tuple]:
        docs = frame(
            TARGET_DOCS_SCHEMA,
            [(doc_id, *record) for doc_id, record in zip(ids, records)],
        )
        return rows(
            cross_entropy_difference(docs, F.col("target"), broadcast_bigrams=0)
        )

    for actual, expected in zip(
        score_with_ids([shared_id] * 6), score_with_ids(range(6)), strict=True
    ):
        assert actual[0] == shared_id and actual[1:] == pytest.approx(expected[1:])


def test_empty_input_and_empty_target(frame):
    assert rows(cross_entropy_difference(frame(DOCS_SCHEMA, []), F.lit(True))) == []
    no_target_df = cross_entropy_difference(
        frame(DOCS_SCHEMA, [(1, "a b a")]), F.lit(False)
    )
    assert rows(no_target_df, "n_tokens", "score") == [(3, 0)]

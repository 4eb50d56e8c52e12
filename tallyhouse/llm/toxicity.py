"""Toxicity classifier regularized with counterfactual logit pairing.

The model is a sparse logistic regression on word and stem densities (length-normalized term
frequencies). Abusive text often mentions identity groups, so a naive classifier learns to flag the
identity terms themselves. To counter this, training swaps identity terms in the labeled sentences
and penalizes any change in the logit (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", 2019).

Sampling, feature selection and vectorization run in Spark. Scoring does not require a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import map_texts, sanitize_text, with_fields
from tallyhouse.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from tallyhouse.llm.kernels.arrays import row_sums, struct_array
from tallyhouse.llm.kernels.logistic import SparseRows, fit_paired, sigmoid
from tallyhouse.llm.kernels.text import byte_lengths, chunk_by_size, words
from tallyhouse.llm.sampling import balanced_sample
from tallyhouse.storage.scratch import materialize_with_metrics

# A word's features are the full word plus prefixes of these byte lengths, shared by its inflections.
STEM_BYTES = (4, 5, 6, 7)

# Smoothing term added to the word count to keep densities (per 100 words) bounded for short texts.
_PADDING_WORDS = 100

# Critical value of the G-test at p = 0.05.
_CHI_SQUARE_THRESHOLD = 3.84


@dataclass(frozen=True)
class ToxicityModel:
    """Features that indicate toxicity, their weights, and the bias (the logit when none match)."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        word_features, word_indices, offsets = _extract_word_features(texts)
        feature_indices = (
            pc.index_in(word_features, self.features).fill_null(-1).to_numpy()
        )
        word_weights = (
            np.append(self.weights, 0)[feature_indices]
            .reshape(1 + len(STEM_BYTES), -1)
            .sum(axis=0)
        )
        return sigmoid(
            self.bias
            + row_sums(word_weights[word_indices], offsets, float)
            * _occurrence_weights(offsets)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 12_000,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 5.0,
    l1_penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` rows of ``labels``, class-balanced where possible.

    The sample is reweighted to the true class distribution so that scores remain calibrated.
    ``pairing`` penalizes the squared change in the logit when ``identity_terms`` are swapped, and
    ``l1_penalty`` penalizes the sum of the weights.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored, and
    duplicate texts count once. With only one class, the model predicts the smoothed class prior
    for every text; with no training data, it predicts 0.5.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    labels_df = labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
    texts_df = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    sample_df, class_counts = materialize_with_metrics(
        texts_df.join(F.broadcast(balanced_sample(labels_df, max_documents)), "id")
        .select("text", "label", "weight")
        .distinct(),
        "toxicity-sample",
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    features = _select_significant_features(sample_df, **class_counts)
    swapper = IdentityTermSwapper(identity_terms)

    def vectorize(texts: pa.Array) -> pa.Array:
        return _compute_feature_densities(texts, features).to_arrow()

    def compute_counterfactual_deltas(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        pairs = (pair for text in texts for pair in swapper.pairs(text))
        while chunk := list(islice(pairs, 1000)):
            original, swapped = (
                _compute_feature_densities(pa.array(side), features)
                for side in zip(*chunk)
            )
            yield pa.record_batch({"row": original.minus(swapped).to_arrow()})

    feature_vector = map_texts(vectorize, F.col("text"), SparseRows.TYPE).alias("row")
    examples = sample_df.select(
        feature_vector, "label", "weight", F.xxhash64("text", "label").alias("order")
    )
    examples = examples.toArrow().sort_by("order")
    deltas = sample_df.select("text").mapInArrow(
        compute_counterfactual_deltas, f"row {SparseRows.TYPE}"
    )
    deltas = deltas.filter(F.size("row") > 0).groupBy("row").count().toArrow()
    weights, bias = fit_paired(
        SparseRows.from_arrow(examples["row"], len(features)),
        examples["label"].to_numpy(),
        examples["weight"].to_numpy(),
        SparseRows.from_arrow(deltas["row"], len(features)),
        pairing * deltas["count"].to_numpy(),
        l1_penalty,
    )
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Scoring uses only the text, without truncation. Null and empty texts get the minimum score, the
    same as a text with no matching features. Duplicate rows are preserved, and existing columns
    with the same names as the output columns are overwritten. Empty input returns an empty result.
    """

    def predict(texts: pa.Array) -> pa.Array:
        scores = model.scores(texts)
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_fields(
        docs, map_texts(predict, sanitize_text(text_col), "score double, predicted int")
    )


def _extract_word_features(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Extract the full-word and stem features of each distinct word.

    Returns the features flattened in (feature type, word) order, the word index of each token, and
    the token offsets of each text.
    """
    tokens, offsets = words(texts)
    encoded = tokens.dictionary_encode()
    # A trailing space distinguishes a full word from a stem with the same letters.
    full_words = pc.binary_join_element_wise(encoded.dictionary, b"", b" ")
    stems = [pc.binary_slice(full_words, 0, size) for size in STEM_BYTES]
    duplicate_masks = [pc.equal(stem, full_words) for stem in stems]
    stems = [pc.if_else(mask, None, stem) for mask, stem in zip(duplicate_masks, stems)]
    return pa.concat_arrays([full_words, *stems]), encoded.indices.to_numpy(), offsets


def _occurrence_weights(offsets: np.ndarray) -> np.ndarray:
    """Return the length-normalized weight of a single occurrence in each text."""
    return 100 / (np.diff(offsets) + _PADDING_WORDS)


def _compute_feature_densities(texts: pa.Array, features: pa.Array) -> SparseRows:
    word_features, word_indices, offsets = _extract_word_features(texts)
    return _build_sparse_rows(
        pc.index_in(word_features, features), word_indices, offsets, len(features)
    )


def _build_sparse_rows(
    feature_indices: pa.Array,
    word_indices: np.ndarray,
    offsets: np.ndarray,
    num_features: int,
) -> SparseRows:
    """Build a sparse matrix of feature densities with one row per text.

    ``feature_indices`` maps each feature from ``_extract_word_features`` to its column index, or
    to null if it has no column.
    """
    columns = (
        feature_indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_BYTES), -1)[:, word_indices]
    )
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rows = np.broadcast_to(text_indices, columns.shape)[columns >= 0]
    shape = len(offsets) - 1, num_features
    return SparseRows.counting(
        rows, columns[columns >= 0], _occurrence_weights(offsets), shape
    )


def _select_significant_features(
    sample_df: DataFrame, toxic: int, clean: int
) -> pa.Array:
    """Use a G-test to select features significantly more common in toxic than in clean texts."""
    if not toxic or not clean:
        return pa.array([], pa.binary())

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(byte_lengths(batch["text"]), 1 << 21):
                word_features, word_indices, offsets = _extract_word_features(
                    batch["text"][chunk]
                )
                encoded = word_features.dictionary_encode()
                matrix = _build_sparse_rows(
                    encoded.indices, word_indices, offsets, len(encoded.dictionary)
                )
                labels = batch["label"][chunk].to_numpy()[matrix.rows]
                class_columns = matrix.columns[labels == 1], matrix.columns[labels == 0]
                counts = [
                    np.bincount(columns, minlength=matrix.shape[1])
                    for columns in class_columns
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["feature", "toxic", "clean"]
                )

    def log_likelihood(hits: Column, misses: Column) -> Column:
        total = hits + misses
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0) for n in (hits, misses)
        )

    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    per_class_ll = log_likelihood(toxic_freq, toxic - toxic_freq) + log_likelihood(
        clean_freq, clean - clean_freq
    )
    pooled_ll = log_likelihood(
        toxic_freq + clean_freq, toxic + clean - toxic_freq - clean_freq
    )
    significant_df = (
        sample_df.mapInArrow(
            count_doc_frequencies, "feature binary, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic_freq > 1) & (toxic_freq / toxic > clean_freq / clean))
        .filter(2 * (per_class_ll - pooled_ll) >= _CHI_SQUARE_THRESHOLD)
    )
    return significant_df.select("feature").toArrow()["feature"].combine_chunks().sort()

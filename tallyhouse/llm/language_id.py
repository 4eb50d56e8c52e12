"""Language identification with a byte-level bidirectional GRU.

Texts are split into windows that are processed in batches, so the cost per byte does not grow with
text length. The network classifies every byte, and the probabilities are averaged over the bytes
that belong to letters. Inference requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import map_texts, sanitize_text, with_fields
from tallyhouse.llm.kernels.arrays import (
    lengths_to_offsets,
    split_rows,
    row_sums,
    struct_array,
)
from tallyhouse.llm.kernels.gru import PAD, ByteTagger, train
from tallyhouse.llm.kernels.text import LETTER, classify_bytes, to_utf8_buffers
from tallyhouse.llm.sampling import balanced_sample

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Windows per inference batch, sized so that the hidden states fit in the CPU cache.
_LANES = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained network. ``tagger`` is None if there was no training data."""

    languages: tuple[str, ...]
    tagger: ByteTagger | None

    def predict(self, text_col: str) -> Column:
        """Return a struct column of ``lang_pred`` and its pooled probability, ``score``."""
        if self.tagger is None:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        return map_texts(
            self._predict, sanitize_text(text_col), "lang_pred string, score double"
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        window_starts, window_counts = split_rows(offsets, WINDOW_BYTES)
        windows = _build_windows(data.astype(np.int16), window_starts, PAD)
        is_letter = _build_windows(classify_bytes(data) == LETTER, window_starts, False)
        window_sums = np.empty((len(window_starts), len(self.languages)), np.float32)
        for batch_start in range(0, len(window_starts), _LANES):
            batch = slice(batch_start, batch_start + _LANES)
            probabilities = self.tagger.probabilities(
                windows[:, batch].astype(np.intp, order="C")
            )
            probabilities *= is_letter[:, None, batch].astype(np.float32, order="C")
            window_sums[batch] = probabilities.sum(axis=0).T
        pooled = row_sums(window_sums, lengths_to_offsets(window_counts), np.float64)
        total = pooled.sum(axis=1)
        label_indices = np.where(total > 0, pooled.argmax(axis=1), len(self.languages))
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            score=pooled.max(axis=1) / np.where(total > 0, total, 1),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 4000,
    windows_per_document: int = 16,
    units: int = 16,
    steps: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on a sample of at most ``max_documents`` rows, balanced across languages.

    Each document contributes up to ``windows_per_document`` windows, spread over its full text.
    Rows with a null language or no letters are ignored. IDs are used only for sampling. Increase
    ``units`` and ``steps`` when training on dozens of languages.
    """
    labeled_docs = docs.filter(F.isnotnull(lang_col) & has_letter(text_col)).select(
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("label"),
        F.col(text_col).cast("binary").alias("content"),
    )
    content = F.col("content")
    stride = F.greatest(
        F.ceil(F.length(content) / windows_per_document), F.lit(WINDOW_BYTES)
    )
    window_starts = F.sequence(F.lit(1), F.length(content), stride.cast("int"))
    windows_expr = F.transform(
        window_starts, lambda start: F.substring(content, start, WINDOW_BYTES)
    )
    sample = (
        balanced_sample(labeled_docs, max_documents, windows_expr.alias("windows"))
        .select("label", F.explode("windows").alias("window"))
        .toArrow()
        .sort_by([("label", "ascending"), ("window", "ascending")])
    )
    if not len(sample):
        return LanguageModel((), None)
    labels = sample["label"].combine_chunks().dictionary_encode()
    data, offsets = to_utf8_buffers(sample["window"].combine_chunks())
    windows = _build_windows(data.astype(np.int16), offsets[:-1], PAD)
    tagger = train(windows, labels.indices.to_numpy(), units, steps)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), tagger)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to each row, based only on the row's full text.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows are preserved,
    existing columns with the output names are overwritten, and empty input returns an empty
    DataFrame.
    """
    return with_fields(docs, model.predict(text_col))


def has_letter(text_col: str) -> Column:
    return sanitize_text(text_col).rlike(r"\p{L}")


def _build_windows(
    values: np.ndarray, starts: np.ndarray, pad_value: int
) -> np.ndarray:
    """Split ``values`` at ``starts`` into a padded array with shape (position, window)."""
    lengths = np.diff(starts, append=len(values))
    windows = np.full((len(starts), WINDOW_BYTES), pad_value, values.dtype)
    windows[np.arange(WINDOW_BYTES) < lengths[:, None]] = values
    return windows.T

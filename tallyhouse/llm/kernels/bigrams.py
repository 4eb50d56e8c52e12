"""Numerical kernels for two comparable bigram language models: target and background (full corpus).

Both use absolute discounting, interpolated with add-one unigrams over a shared vocabulary. Two
adjustments keep their losses comparable. Bigram counts are leave-one-out, so a model does not just
memorise its training texts. And since more data always lowers the loss, the background is
downsampled to the target's size, using expected values instead of an actual random sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.kernels.text import words

# Reserved ids for the unknown and start-of-text tokens. Vocabulary ids begin at FIRST_WORD.
UNKNOWN, START, FIRST_WORD = range(3)

# A bigram is encoded as context id * ID_RANGE + token id.
ID_RANGE = 1 << 32


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the text offsets."""
    tokens, offsets = words(texts, symbols=True)
    encoded = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return hashes, encoded.indices.to_numpy(), offsets


def encode_bigrams(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each token and its predecessor as a bigram id, using START at the start of a text."""
    previous = np.append(0, ids).astype(np.int64, copy=False)
    previous[offsets] = START
    return previous[:-1] * ID_RANGE + ids


@dataclass(frozen=True)
class Smoothing:
    """Per-token smoothing parameters for a model whose counts are downsampled at ``rate``."""

    discount: float
    rate: float
    unigrams: np.ndarray
    context_counts: np.ndarray
    backoff_shares: np.ndarray

    @classmethod
    def of(
        cls,
        discount: float,
        rate: float,
        total: float,
        token_counts: np.ndarray,
        context_counts: np.ndarray,
        distinct_successors: np.ndarray,
    ) -> Smoothing:
        """Build from each token's downsampled unigram, context and distinct successor counts.

        The arrays may cover a subset of the vocabulary, because ``total`` is the sum of
        ``token_counts + 1`` over the full vocabulary.
        """
        unigrams = (token_counts + 1) / total
        denominators = np.where(context_counts > 0, context_counts, 1)
        backoff_weights = np.where(
            context_counts > 0, discount * distinct_successors / denominators, 1
        )
        return cls(discount, rate, unigrams, denominators, backoff_weights)

    def unseen_losses(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each bigram's loss in bits, assuming the model has never seen it."""
        return -np.log2(self._backoff(contexts, tokens))

    def savings(
        self, contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the reduction in bits from ``unseen_losses``, given the bigram counts."""
        counts = np.maximum(counts, 0)
        inclusion_prob = 1 - (1 - self.rate) ** counts
        conditional_counts = (
            self.rate * counts / np.where(inclusion_prob > 0, inclusion_prob, 1)
        )
        discounted_prob = (
            np.maximum(conditional_counts - self.discount, 0)
            / self.context_counts[contexts]
        )
        return inclusion_prob * np.log2(
            1 + discounted_prob / self._backoff(contexts, tokens)
        )

    def _backoff(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self.backoff_shares.take(contexts) * self.unigrams.take(tokens)

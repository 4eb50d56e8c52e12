"""Document scoring by cross-entropy difference.

The method is from Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).
One bigram model is trained on the target documents and a matched one on the whole corpus.

Every bigram of every document is counted. The vocabulary, the counts and their per-word sums stay
distributed. Only the frequent words and bigrams are broadcast; the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import union_all
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.joins import join_lookup
from tallyhouse.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    SortedKeyIndex,
    list_array,
    lengths_to_offsets,
    row_sums,
)
from tallyhouse.llm.kernels.bigrams import (
    FIRST_WORD,
    ID_RANGE,
    UNKNOWN,
    Smoothing,
    encode_bigrams,
    hash_tokens,
)
from tallyhouse.llm.kernels.text import byte_lengths, chunk_by_size
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

MODELS = ("target", "background")

# Bits a bigram saves in the target model (for documents outside and inside the target set) and in
# the background model.
_SAVINGS_COLUMNS = ("outside", "inside", "background")

# Per-word sums passed to ``Smoothing.of``: target columns first, then background columns.
_SUM_COLUMNS = tuple(
    f"{model}_{name}" for model in MODELS for name in ("seen", "led", "followers")
)

# Rare bigrams are joined in passes. Each covers this fraction of all tokens or ``WAVE_BIGRAMS``
# bigrams, whichever is larger.
_PASS_FRACTION = 1 / 8
WAVE_BIGRAMS = 4_000_000

_CHUNK_BYTES = 1 << 21
_CHUNK_TOKENS = 1 << 19


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    *,
    min_word_count: int = 2,
    discount: float = 0.7,
    broadcast_words: int = 1_000_000,
    broadcast_bigrams: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    Losses are in bits per token, and the score is their difference. A lower score means a document
    is more similar to those matching ``is_target``; to target external texts, add them to ``docs``.
    Tokens are lower-cased words and runs of punctuation. The vocabulary has no size limit and holds
    every token that occurs at least ``min_word_count`` times in the target; all others map to a
    single unknown token. At most ``broadcast_words`` words and ``broadcast_bigrams`` bigrams are
    collected and broadcast, which affects cost but not the result.

    Texts are never truncated; a null, empty or blank text has no tokens and null losses. A null
    ``is_target`` is treated as false, and an empty target makes every score zero. Rows with null or
    duplicate ids, including identical rows, are each counted and scored on their own text. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < discount <= 1 or min_word_count < 1:
        raise ValueError("need 0 < discount <= 1 and min_word_count >= 1")
    corpus = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(is_target, F.lit(False)).alias("is_target"),
        sanitize_text(text_col).alias("text"),
    )

    def compute_scores() -> DataFrame:
        return _scores(
            corpus, min_word_count, discount, broadcast_words, broadcast_bigrams
        )

    return materialize_with_cleanup(
        docs.sparkSession, compute_scores, "scores"
    ).withColumnRenamed("id", id_col)


def _scores(
    texts: DataFrame,
    min_count: int,
    discount: float,
    broadcast_words: int,
    broadcast_bigrams: int,
) -> DataFrame:
    corpus = texts
    target = texts.filter("is_target").select("text")
    vocabulary, rare_words = _build_vocabulary(target, min_count, broadcast_words)
    if rare_words.count:
        corpus = materialize_with_cleanup(
            texts.sparkSession,
            lambda: _encode_corpus(texts, vocabulary, rare_words),
            "encoded",
        )
    counts, token_totals = materialize_with_metrics(
        _count_bigrams(corpus, vocabulary),
        "bigrams",
        **{model: F.coalesce(F.sum(model), F.lit(0)) for model in MODELS},
    )
    sampling_rate = token_totals["target"] / max(token_totals["background"], 1)
    word_sums = materialize(_sum_counts_by_word(counts, sampling_rate), "word-sums")
    n_symbols = len(vocabulary.hashes) + rare_words.count + 1
    models = _BigramModels(
        discount,
        sampling_rate,
        token_totals["target"] + n_symbols,
        _collect_frequent_sums(word_sums, vocabulary),
    )
    rare_sums = (
        word_sums.filter(F.col("word") >= vocabulary.size) if rare_words.count else None
    )
    is_frequent = F.col("background") > token_totals["background"] / max(
        broadcast_bigrams, 1
    )
    frequent_savings = _compute_bit_savings(
        counts.filter(is_frequent), models, rare_sums
    ).toArrow()
    # Ids may not be unique, so add a surrogate key. It is materialised so retries can't change it.
    initial_losses = _compute_initial_losses(
        corpus, vocabulary, models, frequent_savings
    )
    initial_losses = initial_losses.withColumn("row", F.monotonically_increasing_id())
    initial_losses, metrics = materialize_with_metrics(
        initial_losses, "losses", rare=F.sum(F.size("rare"))
    )

    # The initial losses treat rare bigrams as unseen and rare words as unknown. That is already
    # correct for a bigram of frequent words that occurs once; the others need a correction.
    to_correct = counts.filter(
        ~is_frequent & ((F.col("background") > 1) | _has_rare_word(models))
    )
    n_passes = ceil(
        (metrics["rare"] or 1)
        / max(_PASS_FRACTION * token_totals["background"], WAVE_BIGRAMS)
    )
    pass_filters = (
        F.pmod(F.xxhash64("bigram"), n_passes) == i for i in range(n_passes)
    )
    corrections = union_all(
        _compute_loss_corrections(
            initial_losses,
            pass_filter,
            _compute_bit_savings(to_correct.filter(pass_filter), models, rare_sums),
        )
        for pass_filter in pass_filters
    )
    losses = initial_losses.drop("is_target", "rare").unionByName(
        corrections, allowMissingColumns=True
    )
    target_loss, background_loss = (
        F.try_divide(F.sum(model), F.sum("n_tokens")) for model in MODELS
    )
    scores = losses.groupBy("row").agg(
        F.max("id").alias("id"),
        F.sum("n_tokens").alias("n_tokens"),
        target_loss.alias("target_loss"),
        background_loss.alias("background_loss"),
        (target_loss - background_loss).alias("score"),
    )
    return scores.drop(losses["row"])


@dataclass(frozen=True)
class _Vocabulary:
    """Hashes of the frequent words, ordered by word id. Rare word ids start at ``size``."""

    hashes: np.ndarray

    @property
    def size(self) -> int:
        return FIRST_WORD + len(self.hashes)


class _CorpusReader:
    """Reads a task's rows, which contain either raw ``text`` or encoded word ids in ``words``."""

    def __init__(self, vocabulary: _Vocabulary):
        self._keys = SortedKeyIndex(vocabulary.hashes)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._keys.find(hashes)
        return np.where(indices < 0, UNKNOWN, indices + FIRST_WORD)

    def bigrams(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        if "text" in rows.schema.names:
            hashes, hash_indices, offsets = hash_tokens(rows["text"])
            return encode_bigrams(self.ids(hashes)[hash_indices], offsets), offsets
        offsets = lengths_to_offsets(rows["words"].value_lengths().to_numpy())
        return encode_bigrams(rows["words"].flatten().to_numpy(), offsets), offsets


@dataclass(frozen=True)
class _BigramModels:
    """Target and background model statistics for ``size`` words, one column of ``sums`` each."""

    discount: float
    rate: float
    total: float
    sums: np.ndarray

    @property
    def size(self) -> int:
        return self.sums.shape[1]

    @cached_property
    def target(self) -> Smoothing:
        return Smoothing.of(self.discount, 1.0, self.total, *self.sums[:3])

    @cached_property
    def background(self) -> Smoothing:
        return Smoothing.of(self.discount, self.rate, self.total, *self.sums[3:])

    def by_row(
        self, joined: pa.RecordBatch, contexts: np.ndarray, tokens: np.ndarray
    ) -> _BigramModels:
        """Return models with one column per bigram, taking rare-word sums from ``joined``."""
        sums = [
            joined[name].fill_null(
                pa.array(frequent_sums[tokens if name.endswith("seen") else contexts])
            )
            for name, frequent_sums in zip(_SUM_COLUMNS, self.sums)
        ]
        matrix = np.array([column.to_numpy() for column in sums])
        return _BigramModels(self.discount, self.rate, self.total, matrix)

    def words(self, bigrams: np.ndarray) -> list[np.ndarray]:
        """Decode bigrams into context and token ids, mapping rare words to the unknown token."""
        return [
            np.where(ids < self.size, ids, UNKNOWN)
            for ids in np.divmod(bigrams, ID_RANGE)
        ]

    def unseen_losses(self, *words: np.ndarray) -> np.ndarray:
        return np.array(
            [model.unseen_losses(*words) for model in (self.target, self.background)]
        )

    def savings(self, counts: pa.RecordBatch, *words: np.ndarray) -> list[np.ndarray]:
        target_counts, background_counts = (counts[name].to_numpy() for name in MODELS)
        return [
            self.target.savings(*words, target_counts),
            self.target.savings(*words, target_counts - 1),
            self.background.savings(*words, background_counts - 1),
        ]


def _build_vocabulary(
    texts: DataFrame, min_count: int, broadcast_words: int
) -> tuple[_Vocabulary, CountedFrame]:
    """Return up to ``broadcast_words`` frequent words and a hash-to-id lookup for the rest."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            hashes, hash_indices, _ = hash_tokens(chunk["text"])
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "count": np.bincount(hash_indices)}
            )

    counts = texts.mapInArrow(count_tokens, "hash long, count long")
    counts = counts.groupBy("hash").agg(F.sum("count").alias("count"))
    vocab_counts = materialize(counts.filter(F.col("count") >= min_count), "tokens")
    # Safe to collect: n tokens have fewer than sqrt(2n) distinct counts.
    histogram = sorted(vocab_counts.groupBy("count").agg(F.count("*")).collect())
    cutoff = 0
    n_rare = 0
    n_total = sum(n_words for _, n_words in histogram)
    for count, n_words in histogram:
        if n_total - n_rare > broadcast_words:
            cutoff, n_rare = count, n_rare + n_words
    hashes = (
        vocab_counts.filter(F.col("count") > cutoff)
        .select("hash")
        .toArrow()["hash"]
        .to_numpy()
    )
    vocabulary = _Vocabulary(np.sort(hashes.view(np.uint64)))

    # Assign rare word ids within hash buckets, interleaving them so they are globally unique.
    n_buckets = n_rare // 10_000 + 1
    bucket = F.pmod("hash", F.lit(n_buckets))
    rare_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("hash")) - 1
    ) * n_buckets + bucket
    word_id = (rare_index + vocabulary.size).cast("int").alias("word")
    rare_words = vocab_counts.filter(F.col("count") <= cutoff).select("hash", word_id)
    return vocabulary, CountedFrame(
        materialize(rare_words, "rare-words") if n_rare else rare_words, n_rare
    )


def _encode_corpus(
    corpus: DataFrame, vocabulary: _Vocabulary, rare_words: CountedFrame
) -> DataFrame:
    """Replace each text in the corpus with a ``words`` array of word ids."""
    passthrough_schema = corpus.drop("text").schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL("words array<int>")]
    )
    partial_schema = StructType(
        [*output_schema, *StructType.fromDDL("others array<long>")]
    )

    def encode_frequent_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reader = _CorpusReader(vocabulary)
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            hashes, hash_indices, offsets = hash_tokens(chunk["text"])
            ids = reader.ids(hashes)[hash_indices]
            unknown_positions = np.flatnonzero(ids == UNKNOWN)
            unknown_hashes = list_array(
                hashes.view(np.int64)[hash_indices[unknown_positions]],
                np.searchsorted(unknown_positions, offsets),
            )
            columns = [
                chunk["id"],
                chunk["is_target"],
                list_array(ids, offsets),
                unknown_hashes,
            ]
            yield pa.record_batch(columns, partial_schema.names)

    def fill_rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            ids = chunk["words"].flatten().to_numpy().copy()
            offsets = lengths_to_offsets(chunk["words"].value_lengths().to_numpy())
            unknown_positions = np.flatnonzero(ids == UNKNOWN)
            match_indices, rare_ids = (
                field.to_numpy() for field in chunk["found"].flatten().flatten()
            )
            match_counts = chunk["found"].value_lengths().fill_null(0).to_numpy()
            ids[
                unknown_positions[
                    np.repeat(
                        np.searchsorted(unknown_positions, offsets[:-1]), match_counts
                    )
                    + match_indices
                ]
            ] = rare_ids
            columns = [chunk["id"], chunk["is_target"], list_array(ids, offsets)]
            yield pa.record_batch(columns, output_schema.names)

    partially_encoded, metrics = materialize_with_metrics(
        corpus.mapInArrow(encode_frequent_words, partial_schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "drafts",
        gaps=F.sum(F.size("others")),
    )
    unknown_tokens = CountedFrame(
        partially_encoded.select("row", F.posexplode("others").alias("gap", "hash")),
        metrics["gaps"],
    )
    matches = join_lookup(unknown_tokens, rare_words, "hash").groupBy("row")
    matches = matches.agg(F.collect_list(F.struct("gap", "word")).alias("found"))
    return (
        partially_encoded.drop("others")
        .join(matches, "row", "left")
        .mapInArrow(fill_rare_words, output_schema)
    )


def _count_bigrams(corpus: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Count bigrams, pre-aggregating so that a frequent bigram is shuffled only once per batch."""

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _CorpusReader(vocabulary)
        for batch in batches:
            encoded = [reader.bigrams(chunk) for chunk in _split_batch(batch)]
            target_mask = _target_token_mask(
                batch, np.concatenate([np.diff(offsets) for _, offsets in encoded])
            )
            encoded = np.concatenate([bigrams for bigrams, _ in encoded])
            bigrams, background_counts = np.unique_counts(encoded)
            target_unique = np.unique_counts(encoded[target_mask])
            target_counts = np.zeros_like(background_counts)
            target_counts[np.searchsorted(bigrams, target_unique.values)] = (
                target_unique.counts
            )
            yield pa.record_batch(
                [bigrams, target_counts, background_counts], ["bigram", *MODELS]
            )

    counts = corpus.drop("id").mapInArrow(
        count_per_batch, "bigram long, target long, background long"
    )
    return counts.groupBy("bigram").agg(
        *(F.sum(model).alias(model) for model in MODELS)
    )


def _context_id() -> Column:
    return F.expr(f"bigram DIV {ID_RANGE}")


def _token_id() -> Column:
    return F.col("bigram") % ID_RANGE


def _has_rare_word(models: _BigramModels) -> Column:
    return F.greatest(_context_id(), _token_id()) >= models.size


def _sum_counts_by_word(counts: DataFrame, sampling_rate: float) -> DataFrame:
    """Sum the counts by ``word``. ``sampling_rate`` scales the background to the target's size."""
    target_sum = F.sum("target").cast("double")
    background_sum = F.sum("background") * sampling_rate
    token_sums = counts.groupBy(_token_id().alias("word")).agg(
        target_sum.alias("target_seen"), background_sum.alias("background_seen")
    )
    context_sums = counts.groupBy(_context_id().alias("word")).agg(
        target_sum.alias("target_led"),
        background_sum.alias("background_led"),
        F.sum(F.sign("target")).alias("target_followers"),
        F.sum(1 - F.pow(1 - sampling_rate, "background")).alias("background_followers"),
    )
    return token_sums.join(context_sums, "word", "full").fillna(0)


def _collect_frequent_sums(word_sums: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Collect the frequent words' sums into a matrix with one column per word id."""
    frequent_sums = word_sums.filter(F.col("word") < vocabulary.size).toArrow()
    matrix = np.zeros((len(_SUM_COLUMNS), vocabulary.size))
    matrix[:, frequent_sums["word"].to_numpy()] = [
        frequent_sums[name].to_numpy() for name in _SUM_COLUMNS
    ]
    return matrix


def _compute_bit_savings(
    counts: DataFrame, models: _BigramModels, rare_sums: DataFrame | None
) -> DataFrame:
    """Compute the bits each bigram saves versus scoring it as unseen with rare words as unknown."""
    column_names = ["bigram", *_SAVINGS_COLUMNS]
    output_schema = "bigram long, outside double, inside double, background double"

    def compute_savings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = models.words(batch["bigram"].to_numpy())
            yield pa.record_batch(
                [batch["bigram"], *models.savings(batch, *words)], column_names
            )

    def compute_rare_word_savings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = models.words(batch["bigram"].to_numpy())
            rows = np.arange(len(batch))
            row_models = models.by_row(batch, *words)
            excess_loss = models.unseen_losses(*words) - row_models.unseen_losses(
                rows, rows
            )
            savings = excess_loss[[0, 0, 1]] + row_models.savings(batch, rows, rows)
            yield pa.record_batch([batch["bigram"], *savings], column_names)

    if rare_sums is None:
        return counts.mapInArrow(compute_savings, output_schema)
    joined = counts.filter(_has_rare_word(models))
    for word_id, is_token in ((_token_id(), True), (_context_id(), False)):
        sums = rare_sums.select(
            "word",
            *(name for name in _SUM_COLUMNS if name.endswith("seen") == is_token),
        )
        # Frequent words would be hot keys, so give them salted join keys that never match.
        join_key = F.when(word_id >= models.size, word_id).otherwise(
            -1 - F.col("bigram")
        )
        joined = (
            joined.withColumn("word", join_key).join(sums, "word", "left").drop("word")
        )
    frequent_word_savings = counts.filter(~_has_rare_word(models)).mapInArrow(
        compute_savings, output_schema
    )
    return frequent_word_savings.union(
        joined.mapInArrow(compute_rare_word_savings, output_schema)
    )


def _compute_initial_losses(
    corpus: DataFrame,
    vocabulary: _Vocabulary,
    models: _BigramModels,
    frequent_savings: pa.Table,
) -> DataFrame:
    """Sum each row's losses using only frequent-bigram savings, and list its ``rare`` bigrams."""
    hashes = frequent_savings["bigram"].to_numpy().view(np.uint64) * GOLDEN_RATIO_64
    # The trailing zero is the default saving for bigrams missing from the lookup.
    outside_savings, inside_savings, background_savings = (
        np.append(frequent_savings[name].to_numpy(), 0) for name in _SAVINGS_COLUMNS
    )
    loss_fields = StructType.fromDDL(
        "n_tokens long, target double, background double, rare array<long>"
    )
    output_schema = StructType([*corpus.select("id", "is_target").schema, *loss_fields])
    column_names = output_schema.names

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigram_lookup = SortedKeyIndex(hashes)
        reader = _CorpusReader(vocabulary)
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            bigrams, offsets = reader.bigrams(chunk)
            lengths = np.diff(offsets)
            indices = bigram_lookup.find(bigrams.view(np.uint64) * GOLDEN_RATIO_64)
            target_savings = np.where(
                _target_token_mask(chunk, lengths),
                inside_savings[indices],
                outside_savings[indices],
            )
            unseen_losses = models.unseen_losses(*models.words(bigrams))
            losses = unseen_losses - [target_savings, background_savings[indices]]
            loss_sums = [row_sums(loss, offsets, np.float64) for loss in losses]
            rare_positions = np.flatnonzero(indices < 0)
            rare_bigrams = list_array(
                bigrams[rare_positions], np.searchsorted(rare_positions, offsets)
            )
            yield pa.record_batch(
                [chunk["id"], chunk["is_target"], lengths, *loss_sums, rare_bigrams],
                column_names,
            )

    return corpus.mapInArrow(compute_losses, output_schema)


def _compute_loss_corrections(
    losses: DataFrame, pass_filter: Column, savings: DataFrame
) -> DataFrame:
    """Compute each row's loss corrections for the rare bigrams matching ``pass_filter``.

    The result is materialised so one pass's shuffle files are freed before the next needs the disk.
    """
    rare_bigrams = losses.select(
        "row", "is_target", F.explode("rare").alias("bigram")
    ).filter(pass_filter)
    agg_exprs = F.expr("-sum(if(is_target, inside, outside))"), -F.sum("background")
    corrections = rare_bigrams.join(savings, "bigram").groupBy("row").agg(*agg_exprs)
    return materialize(corrections.toDF("row", *MODELS), "refunds")


def _target_token_mask(rows: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens that belong to target documents."""
    return np.repeat(rows["is_target"].to_numpy(zero_copy_only=False), lengths)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if "text" in batch.schema.names:
        spans = chunk_by_size(byte_lengths(batch["text"]), _CHUNK_BYTES)
    else:
        spans = chunk_by_size(batch["words"].value_lengths().to_numpy(), _CHUNK_TOKENS)
    return (batch[span] for span in spans)

"""Naive Bayes classification of short texts, using only informative words as features.

The model is a table with one row per observed (word, label) pair. Texts are scored by joining
against it, so there is no limit on the number of labels or the vocabulary size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Decimal sums are order-independent, so identical texts get identical scores.
_EXACT_DECIMAL_TYPE = "decimal(12,8)"


@dataclass(frozen=True)
class TextClassifier:
    """Predicts the most likely label among those that share an informative word with the text.

    Falls back to the majority label, ``commonest``, if there are none. With add-one smoothing, a
    label's log-likelihood is its ``prior``, minus its ``cost`` for each informative word in the
    text, plus the ``evidence`` of the words seen with that label in training.
    """

    commonest: str | None
    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, text_col: str, label_col: str) -> TextClassifier:
        """Train a model to predict ``label_col`` from ``text_col``. Scans ``train_df`` twice."""
        train_df = train_df.select(
            F.col(label_col).alias("label"),
            _extract_distinct_words(text_col).alias("words"),
        )
        class_size = F.col("size")
        labels_df, label_stats = materialize_with_metrics(
            train_df.groupBy("label").agg(F.count("*").alias("size")),
            "labels",
            examples=F.coalesce(F.sum(class_size), F.lit(1)),
            size_logs=F.coalesce(F.sum(class_size * F.ln(class_size)), F.lit(0.0)),
            commonest=F.min_by("label", F.struct(-class_size, "label")),
        )
        entropy = (
            math.log(label_stats["examples"])
            - label_stats["size_logs"] / label_stats["examples"]
        )
        priors_df = labels_df.select(
            "label", F.ln(class_size / label_stats["examples"]).alias("prior")
        )
        label_words_df = train_df.select("label", F.explode("words").alias("word"))
        word_counts = CountedFrame.of(
            label_words_df.groupBy("word", "label").count(), "words"
        )
        informative_df, vocab_stats = materialize_with_metrics(
            _select_informative_words(
                salted_join(word_counts, priors_df, "label"), entropy
            ),
            "telling-words",
            rows=F.count("*"),
            words=F.count_if("first_of_word"),
        )
        log_normalizer = F.ln(F.sum("count") + vocab_stats["words"]).alias("cost")
        normalizers_df = informative_df.groupBy("label").agg(log_normalizer)
        weights_df = salted_join(
            CountedFrame(informative_df, vocab_stats["rows"]), normalizers_df, "label"
        )
        weights_df = weights_df.withColumn(
            "evidence", F.log1p("count").cast(_EXACT_DECIMAL_TYPE)
        ).drop("count")
        return cls(label_stats["commonest"], materialize(weights_df, "weights"))

    def predict(self, df: DataFrame, text_col: str, prediction_col: str) -> DataFrame:
        """Replace ``text_col`` with ``prediction_col``, which is null if the training set was empty.

        The remaining columns must uniquely identify each row.
        """
        row_key = F.struct(
            *(column for column in df.columns if column != text_col)
        ).alias("row")
        words = CountedFrame.of(
            df.select(
                row_key,
                F.explode_outer(_extract_distinct_words(text_col)).alias("word"),
            ),
            "words",
        )
        candidates_df = (
            salted_join(words, self.weights, "word", "left")
            .groupBy("row", "label", "prior", "cost")
            .agg(
                F.sum("evidence").alias("evidence"),
                F.count_if("first_of_word").alias("words"),
            )
        )
        num_informative_words = F.sum("words").over(Window.partitionBy("row"))
        score = (
            F.col("prior") - F.col("cost") * num_informative_words + F.col("evidence")
        )
        scored_df = candidates_df.withColumn("score", score)
        predictions_df = first_per_key(scored_df, ["row"], F.desc("score"), "label")
        return predictions_df.select(
            "row.*", F.coalesce("label", F.lit(self.commonest)).alias(prediction_col)
        )


def _extract_distinct_words(text_col: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), 0)
    )


def _select_informative_words(counts_df: DataFrame, entropy: float) -> DataFrame:
    """Keep the counts of words whose label distribution differs significantly from the priors.

    Other words only add noise, which outweighs the signal on small training sets. Under the Akaike
    information criterion (AIC), a word's log-likelihood gain must exceed a penalty for the weights
    it adds: the effective number of labels or, if smaller, ``1 + entropy`` for each label it occurs
    with (one for the weight, plus the cost of encoding the label).
    """
    count = F.col("count")
    word_window = Window.partitionBy("word")
    total = F.sum(count).over(word_window)
    gain = F.sum(count * (F.ln(count) - F.col("prior"))).over(
        word_window
    ) - total * F.ln(total)
    penalty = F.least(
        F.lit(math.exp(entropy)), F.count("*").over(word_window) * (1 + entropy)
    )
    is_first_label = F.col("label") == F.min("label").over(word_window)
    flagged_df = counts_df.withColumns(
        {"telling": gain > penalty, "first_of_word": is_first_label}
    )
    return flagged_df.filter("telling").drop("telling")

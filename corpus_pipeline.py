"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the session, the output of the previous stage, and the input table directory. All
stages except the last preserve their input columns.

Every stage processes texts without truncation, passes other columns through regardless of their
names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.language_id import (
    fit_language_model,
    has_letter,
    identify_languages,
)
from tallyhouse.llm.mixing import mix_sources, compute_tempered_weights
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.simhash_dedup import drop_near_duplicates
from tallyhouse.llm.tokenization import encode_texts, load_codec
from tallyhouse.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or whose top language probability is below 0.5.

    The model is trained on the documents' own ``lang`` labels. If there are none, all texts with
    letters are kept. Null and empty texts are dropped. A null ``lang`` or id does not cause a row
    to be dropped, and duplicate rows are treated identically.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    scored_df = identify_languages(_pack_rows(docs, "text"), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping exactly one row with the largest id for each.

    Null and empty texts are treated as equal, and a null id sorts lowest.
    """
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null, empty and blank texts all have fingerprint zero, so they form one cluster. A null id sorts
    lowest, and duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to their tempered weights and interleave the selected rows.

    Documents with a null source are treated as one source. Duplicate rows and rows with null texts
    or ids each get a position like any other row.
    """
    mixed_df = mix_sources(
        _pack_rows(docs, "doc_id", "source"), compute_tempered_weights(docs)
    )
    return mixed_df.filter("selected").orderBy("position").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, verified by a decoding round trip.

    Null and empty texts have no tokens, and duplicate rows are each tokenized. Existing columns are
    overwritten only if they share a name with one of the three added columns.
    """
    return encode_texts(docs, load_codec()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Other columns pass through regardless of their names, and empty input gives empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's input columns, plus the whole row as a struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("document"), *required_columns)

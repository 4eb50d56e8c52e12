"""Queries that run each operator with its production parameters on the full tables in a folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.embedding_dedup import group_similar_embeddings
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.joins import with_join_hint
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.lm_scoring import cross_entropy_difference
from tallyhouse.llm.mixing import mix_sources, compute_tempered_weights
from tallyhouse.llm.simhash_dedup import simhash_groups
from tallyhouse.llm.tokenization import encode_texts, load_codec
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.operators.skew import CountedFrame

# DuckDB equivalent of ``exact_duplicate_documents``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a mixture position, with square-root downsampling of large sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_tempered_weights(docs))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = read_table(spark, folder, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, keep="largest", carry=["text_sha256"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash (4-word shingles) and group (Hamming distance <= 4)."""
    groups_df = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity >= 0.98."""
    return group_similar_embeddings(
        read_table(spark, folder, "embeddings"), min_cosine=0.98
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document with SentencePiece and report whether the ids decode to its text."""
    encoded_df = encode_texts(read_table(spark, folder, "documents"), load_codec())
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality and full corpora."""
    docs = read_table(spark, folder, "documents")
    high_quality = read_table(spark, folder, "labels").filter("quality = 1")
    high_quality = CountedFrame.of(
        high_quality.select("doc_id", F.lit(True).alias("well_rated")).distinct(),
        "rated",
    )
    flagged_df = docs.select("doc_id", "text").join(
        with_join_hint(high_quality), "doc_id", "left"
    )
    return cross_entropy_difference(flagged_df, F.col("well_rated"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag scores >= 0.3, holding out 25% from training."""
    is_held_out = _assign_fold(4) == 2
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs, model, threshold=0.3)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    return dedup_lines(read_table(spark, folder, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds

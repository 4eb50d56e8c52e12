"""Test the production queries against the sample tables."""

from __future__ import annotations

import zlib

import duckdb
import pandas as pd
import pytest

from tallyhouse.llm import queries
from tests.llm.test_simhash_dedup import reference_simhash
from tests.results import rows


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def with_truth(spark, folder):
    """Return a runner that joins a query's output (one row per document) to the documents and labels."""
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    docs = pd.read_parquet(f"{folder}/documents.parquet").merge(labels, "left")

    def run(query) -> pd.DataFrame:
        result = query(spark, folder).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return docs.merge(result, on="doc_id", suffixes=("", "_after"))

    return run


def assign_folds(docs: pd.DataFrame, n_folds: int) -> pd.Series:
    return docs.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % n_folds)


def test_exact_duplicates_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    result = queries.exact_duplicate_documents(spark, folder)
    assert result.columns == expected.column_names and rows(result) == rows(expected)


def test_fingerprints_are_hex_encoded(with_truth):
    docs = with_truth(queries.near_duplicate_documents).nsmallest(200, "n_chars")
    expected = [f"{reference_simhash(text) % 2**64:016x}" for text in docs.text]
    assert list(docs.fingerprint) == expected


def test_language_id_is_accurate_on_held_out_documents(with_truth):
    docs = with_truth(queries.document_languages)
    assert docs.held_out.equals(assign_folds(docs, 5) == 0)
    assert (docs.lang == docs.lang_pred)[docs.held_out].mean() >= 0.98


def test_held_out_toxic_documents_are_flagged(with_truth):
    docs = with_truth(queries.document_toxicity)
    assert docs.held_out.equals(assign_folds(docs, 4) == 2)
    assert (docs.predicted == (docs.score >= 0.3)).all()
    flag_rates = docs[docs.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.7


def test_low_quality_documents_have_higher_cross_entropy_difference(with_truth):
    docs = with_truth(queries.document_quality_scores)
    low_quality, high_quality = (
        docs.score[docs.quality == quality].to_numpy() for quality in (0, 1)
    )
    assert (low_quality[:, None] > high_quality).mean() >= 0.75


def test_tokenization_round_trips_every_document(with_truth, codec):
    assert with_truth(queries.document_tokens).round_trip.all()


def test_lines_with_words_are_unique_after_dedup(with_truth):
    docs = with_truth(queries.documents_without_repeated_lines)
    lines = docs.text_after.str.split("\n").explode()
    assert lines[lines.str.contains("[a-z]")].is_unique


def test_equal_sized_sources_are_not_downsampled(with_truth):
    docs = with_truth(queries.source_mixture)
    assert docs.selected.all() and docs.position.is_unique

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.tokenization import decode_ids
from tallyhouse.storage.scratch import materialize
from tests.llm.corpus import random_text
from tests.results import rows

# Columns after the first five deliberately collide with names that the operators add or use.
COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score int, kept int, position int, document int, `a.b` int"
)


@pytest.fixture
def documents(frame):
    def build(records: list[tuple]):
        return frame(COLUMNS, [(*record, None, 1, 2, 3, 4, 5) for record in records])

    return build


def test_each_stage_drops_only_expected_rows(spark, documents, chance, codec):
    long_text = random_text(chance, 30_000)
    records = [(n, random_text(chance, 40), "aa", "hot") for n in range(200)]
    records += [
        (n, random_text(chance, 40, "bb"), "bb", f"s{n % 4}") for n in range(200, 240)
    ]
    records += [
        (300, None, "aa", "s0"),
        (301, "", None, "s0"),
        (302, "1 2 3", "aa", "s0"),
    ]
    records += [
        (310, long_text, "aa", "s1"),
        (311, long_text, "aa", "s1"),
        (312, long_text + " ka", "aa", "s1"),
    ]
    records += [(None, random_text(chance, 40), None, None)] * 2

    docs, dropped = documents(records), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, "unused"), name)
        assert docs.columns == input_df.columns and set(rows(docs)) <= set(
            rows(input_df)
        )
        dropped.append(
            Counter(rows(input_df, "doc_id")) - Counter(rows(docs, "doc_id"))
        )
    assert dropped[:3] == [
        {(300,): 1, (301,): 1, (302,): 1},
        {(None,): 1, (310,): 1},
        {(312,): 1},
    ]
    assert 100 <= len(dropped[3]) <= 112 and all(
        doc_id < 200 for (doc_id,) in dropped[3]
    )

    decoded = decode_ids(corpus_pipeline.tokenize(spark, docs, "unused"), codec)
    assert rows(decoded, *docs.columns) == rows(docs)


def test_language_filter_keeps_texts_in_unlabelled_corpus(spark, documents):
    docs = documents(
        [(1, "ka lo", None, "web"), (2, "1 2", None, "web"), (3, None, None, "web")]
    )
    assert rows(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]


def test_mix_interleaves_sources(spark, documents):
    docs = documents([(n, "text", "aa", "ab"[n // 40]) for n in range(80)])
    order = "".join(
        row.source for row in corpus_pipeline.mix(spark, docs, "unused").collect()
    )
    assert order == "aaaabbbb" * 10


@pytest.mark.parametrize(
    "texts", [[], ["ka lo", "ka lo", "KA LO", "mi nu"]], ids=["empty", "few"]
)
def test_pipeline_end_to_end(spark, documents, tmp_path, codec, texts):
    docs = documents([(n, text, "aa", "web") for n, text in enumerate(texts)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(corpus, "doc_id", "round_trip") == (
        [(1, True), (3, True)] if texts else []
    )

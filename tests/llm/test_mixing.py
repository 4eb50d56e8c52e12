from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.mixing import (
    MAX_PERIOD,
    earliest_deadline_first,
    mix_sources,
    compute_tempered_weights,
    to_integer_shares,
)
from tests.results import rows

SOURCES_SCHEMA = "doc_id long, source string"


@pytest.fixture
def sources(frame):
    return lambda sizes: frame(
        SOURCES_SCHEMA, list(enumerate(Counter(sizes).elements()))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8))
def test_schedule_keeps_each_queue_within_one_block_of_its_share(shares):
    period = sum(shares)
    schedule = earliest_deadline_first(shares)
    assert sorted(slot for slots in schedule for slot in slots) == list(range(period))
    for share, slots in zip(shares, schedule):
        for time in range(1, period + 1):
            assert (
                abs(sum(slot < time for slot in slots) - Fraction(share * time, period))
                < 1
            )


def test_integer_shares_are_exact_for_any_period_length():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([1 / 3] * 3) == [1, 1, 1]
    assert to_integer_shares([10**9, 10**9 + 1, 1]) == [10**9, 10**9 + 1, 1]


def test_mixture_follows_weights_until_a_source_is_exhausted(sources, either_size):
    weights = {"web": 0.5, "code": 0.3, "books": 0.2}
    doc_counts = {"web": 900, "code": 90, "books": 41}
    mixed = mix_sources(sources(doc_counts), weights, block_size=2)
    assert len(set(rows(mixed, "position"))) == sum(doc_counts.values())
    assert mixed.filter("slot < release OR slot >= deadline").isEmpty()

    schedule = sorted(set(rows(mixed.filter("selected"), "slot", "source", "block")))
    assert [slot for slot, *_ in schedule] == list(range(len(schedule)))
    block_counts = Counter()
    for slot, source, block in schedule:
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
    assert block_counts["books"] == 21


def test_tiny_and_null_sources_keep_their_weights_in_a_long_period(spark):
    source_expr = "CASE WHEN id > 3 THEN 'hot' WHEN id > 0 THEN 'tiny' END AS source"
    docs = spark.range(2 * MAX_PERIOD + 4).selectExpr("id AS doc_id", source_expr)
    weights = {"hot": 2 * MAX_PERIOD - 9, "tiny": 3, None: 1}
    mixed = mix_sources(docs, weights, block_size=1)
    on_time_df = mixed.filter("selected AND release <= slot AND slot < deadline")
    assert dict(rows(on_time_df.groupBy("source").count())) == {
        **weights,
        "hot": 2 * MAX_PERIOD,
    }


def test_mixture_is_identical_with_and_without_broadcast_schedule(sources, monkeypatch):
    docs = sources({"web": 900, "code": 90, None: 41, "off": 3})
    weights = {"web": 0.53, "code": 0.3, None: 0.17, "off": 0}
    expected = rows(mix_sources(docs, weights).filter("selected"))
    monkeypatch.setattr("tallyhouse.llm.mixing.MAX_PERIOD", 1)
    mixed = mix_sources(docs, weights)
    assert rows(mixed.filter("selected")) == expected
    assert (
        len(set(rows(mixed.filter("release <= slot AND slot < deadline"), "position")))
        == 1031
    )


def test_order_depends_on_seed_not_partitioning(sources):
    docs = sources({"a": 50, "b": 50})
    weights = {"a": 1, "b": 1}
    baseline = rows(mix_sources(docs, weights))
    assert baseline == rows(mix_sources(docs.repartition(7), weights))
    assert baseline != rows(mix_sources(docs, weights, seed=1))


@pytest.mark.parametrize("shared_id", [None, 7])
def test_positions_of_duplicate_ids_are_independent_of_input_order(frame, shared_id):
    records = [(shared_id, "a", n, {"number": n}) for n in range(60)]

    def get_positions(records: list[tuple]) -> list[tuple]:
        docs = frame(f"{SOURCES_SCHEMA}, content int, notes map<string, int>", records)
        return rows(mix_sources(docs, {"a": 1}), "position", "content")

    result = get_positions(records)
    assert [position for position, _ in result] == list(range(60))
    assert result == get_positions(records[::-1])


def test_tempering_downsamples_only_sources_above_mean_size(sources):
    docs = sources({"hot": 400, "small": 9, "tiny": 1, None: 2})
    weights = compute_tempered_weights(docs, block_size=1)
    assert weights == {"hot": 203, "small": 9, "tiny": 1, None: 2}
    mixed = mix_sources(docs, weights, block_size=1).filter("selected")
    selected_counts = Counter(dict(rows(mixed.groupBy("source").count())))
    assert abs(selected_counts["hot"] - selected_counts.total() * 203 / 215) < 1
    assert [selected_counts[name] for name in ("small", "tiny", None)] == [9, 1, 2]


def test_keeps_long_tail_and_downsamples_large_sources_by_size(spark):
    kind_expr = "CASE WHEN id < 90000 THEN 'tail' WHEN id < 150000 THEN 'hot' END"
    docs = spark.range(210_000).selectExpr("id AS doc_id", f"{kind_expr} AS kind")
    docs = docs.selectExpr("*", "if(kind = 'tail', string(doc_id), kind) AS source")
    mixed = mix_sources(
        docs, compute_tempered_weights(docs, block_size=1), block_size=1
    )
    downsampled_size = math.ceil(math.sqrt(60_000 * 210_000 / 90_002))
    selected_counts = dict(rows(mixed.filter("selected").groupBy("kind").count()))
    assert selected_counts == {
        "tail": 90_000,
        "hot": downsampled_size,
        None: downsampled_size,
    }


def test_edge_case_rows(frame):
    records = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, None, "y"),
        (4, "new", "z"),
        (5, "off", None),
    ]
    docs = frame(
        f"{SOURCES_SCHEMA}, row string, Slot string",
        [(*record, "old") for record in records],
    )
    mixed = mix_sources(docs, {"a": 1, None: 1, "off": 0, "absent": 9}, block_size=1)
    assert "Slot" not in mixed.columns and rows(mixed, *docs.columns[:3]) == rows(
        docs.drop("Slot")
    )
    result = rows(mixed, "slot", "selected", "source")
    assignments = [(source == "a", *assignment) for *assignment, source in result]
    assert assignments == [(False, None, False)] + [
        (n % 2 == 0, n, True) for n in range(4)
    ]


def test_empty_input_and_empty_or_negative_weights(sources):
    assert rows(mix_sources(sources({}), compute_tempered_weights(sources({})))) == []
    assert rows(mix_sources(sources({"a": 1}), {}), "slot", "selected") == [
        (None, False)
    ]
    with pytest.raises(ValueError):
        mix_sources(sources({}), {"a": -1})

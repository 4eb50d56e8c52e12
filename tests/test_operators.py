"""Tests comparing operators with brute-force results on data with hot keys, ties and nulls."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.merge import diff_by_key, upsert, upsert_few
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.skew import CountedFrame, salted_join
from tests.results import rows


@pytest.fixture(autouse=True)
def planned_as_for_large_data(configure):
    """Force large-data plans. Otherwise Spark would broadcast every join and run one task per stage."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "hotKeyRows": 20,
        }
    )


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_keeps_first_record_of_latest_scan_regardless_of_row_order(
    frame, chance, partitions
):
    keys = ["hot"] * 4 + ["a", "A", "a ", ""]
    records = [
        (chance.choice(keys), date(2024, chance.randint(1, 3), 1), n) for n in range(60)
    ]
    chance.shuffle(records)
    by_priority_asc = sorted(records, key=lambda record: (record[1], -record[2]))
    input_df = frame(
        "key string, scan_date date, ingest_seq bigint", records
    ).repartition(partitions)
    assert rows(latest_per_key(input_df, ["key"])) == sorted(
        {r[0]: r for r in by_priority_asc}.values()
    )


@pytest.mark.parametrize("merge", [upsert, upsert_few])
def test_upsert_inserts_updates_even_with_nulls_and_never_deletes(frame, merge):
    stored_df = frame("key int, value string", [(1, "old"), (2, "old"), (3, None)])
    incoming_df = frame("key int, value string", [(2, None), (3, "new"), (4, None)])
    assert rows(
        merge(stored_df, incoming_df, ["key"]), "key", "value", "old", "action"
    ) == [
        (1, "old", ("old",), "keep"),
        (2, None, ("old",), "update"),
        (3, "new", (None,), "update"),
        (4, None, None, "insert"),
    ]


def test_diff_is_minimal_and_reconstructs_new_snapshot(frame, chance):
    before, after = (
        {key: chance.choice([None, 0, 1]) for key in chance.sample(range(60), 40)}
        for _ in range(2)
    )
    old_df, new_df = (
        frame("key int, value int", list(snapshot.items()))
        for snapshot in (before, after)
    )
    changes_df = diff_by_key(old_df, new_df, ["key"])
    assert rows(changes_df, "key") == sorted(
        {(key,) for key, _ in before.items() ^ after.items()}
    )
    upserts_df = changes_df.filter("change != 'delete'").select(*new_df.columns)
    assert rows(old_df.join(changes_df, "key", "anti").union(upserts_df)) == rows(
        new_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(frame, chance, how):
    keys = ["hot"] * 9 + ["warm", "warm", "absent", "absent", None, None]
    facts = [(chance.choice([*keys, f"k{n % 7}"]), n) for n in range(600)]
    left_df = frame("key string, n int", facts)
    lookup_df = frame(
        "key string, value int", [("hot", 1), ("warm", 2), ("k1", 3), (None, 4)]
    )
    joined_df = salted_join(CountedFrame.of(left_df, "facts"), lookup_df, "key", how)
    assert rows(joined_df) == rows(left_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(frame):
    left = CountedFrame.of(
        frame("key string, n int", [("hot", n) for n in range(2_000)]), "facts"
    )
    joined_df = salted_join(left, frame("key string, value int", [("hot", 1)]), "key")
    assert max(Counter(rows(joined_df.select(F.spark_partition_id()))).values()) < 500


@pytest.mark.parametrize("records_cnt", [0, 6, 300])
@pytest.mark.parametrize("hot_key_rows", [8, 20_000])
def test_as_of_join_matches_brute_force(
    frame, chance, configure, records_cnt, hot_key_rows
):
    configure({"spark.sql.shuffle.partitions": 24, "hotKeyRows": hot_key_rows})

    def make_rows(count: int) -> list[tuple]:
        keys = ["hot"] * 6 + ["a", "b", "", None]
        times = [*range(20), *[10] * 20, None]
        return [(chance.choice(keys), chance.choice(times), n) for n in range(count)]

    def find_record_as_of(key, time):
        candidates = [record for record in records if None not in (*record, time)]
        return max(
            (r[1:] for r in candidates if r[0] == key and r[1] <= time), default=None
        )

    events = make_rows(400)
    records = make_rows(records_cnt)
    joined_df = as_of_join(
        frame("key string, at int, n int", events),
        frame("key string, since int, id int", records),
        key="key",
        at="at",
        name="record",
    )
    assert Counter(rows(joined_df)) == Counter(
        (*event, find_record_as_of(*event[:2])) for event in events
    )


def test_connected_components_match_brute_force(frame, chance):
    path_nodes = chance.sample(range(100), 100)
    star_edges = [(500, leaf) for leaf in range(450, 550)]
    random_edges = [
        (chance.randrange(200, 300), chance.randrange(200, 300)) for _ in range(60)
    ]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges,
        (900, 900),
    ]

    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert rows(connected_components(frame("a int, b int", edges))) == sorted(expected)


def test_connected_components_do_not_stop_early_after_no_op_step(frame):
    edges_to_max_node_df = frame("a int, b int", [(1, 3), (2, 3)])
    assert rows(connected_components(edges_to_max_node_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]


@pytest.mark.parametrize("bucket_width", [1, 7, 10_000])
def test_exact_quantiles_match_full_sort(frame, chance, bucket_width):
    groups = {
        size: sorted(chance.choice([0, chance.randint(-50, 50)]) for _ in range(size))
        for size in (1, 2, 10, 11, 300)
    }
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    values_df = frame(
        "key int, value int", [(k, value) for k in groups for value in groups[k]]
    )
    assert rows(
        exact_quantiles(values_df, ["key"], "value", percentiles, bucket_width)
    ) == [
        (
            n,
            n,
            sum(group),
            *(group[math.ceil(n * p / 100) - 1] for p in percentiles.values()),
        )
        for n, group in groups.items()
    ]

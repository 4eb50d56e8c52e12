from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import group_similar_embeddings
from tallyhouse.llm.kernels.hnsw import HnswIndex
from tests.llm.corpus import reference_connected_components
from tests.results import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [(n, adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()]


@pytest.fixture
def table(frame):
    def build(vectors: np.ndarray, labels: np.ndarray):
        return frame(
            VECTORS_SCHEMA,
            list(zip(range(len(labels)), vectors.tolist(), labels.tolist())),
        )

    return build


def test_hnsw_search_has_high_recall_with_few_candidates():
    rng = np.random.default_rng(4)
    vectors = l2_normalize(rng.normal(size=(3_000, 48)))
    index = HnswIndex.build(vectors, crowd_cosine=0.98)
    candidates = index.reach(
        l2_normalize(vectors[::5] + 0.02 * rng.normal(size=(600, 48))), 0.92, beam=32
    )
    assert [len(layer) for layer in index.layers] == [3_000, 187, 11]
    assert candidates[:, ::5].diagonal().mean() >= 0.98 and candidates.sum() <= 600


@pytest.mark.parametrize("shard_rows", [16_384, 200], ids=["one shard", "many shards"])
def test_matches_brute_force(table, request, shard_rows):
    if shard_rows == 200:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(5)
    base = rng.normal(size=(500, 24))
    borderline = base[:200] + 0.2 * rng.normal(size=(200, 24))
    cluster = base[0] + 0.13 * rng.normal(size=(250, 24))
    chain = base[1] + np.cumsum(0.12 * rng.normal(size=(60, 24)), axis=0)
    vectors = rng.permutation(
        np.vstack((base, borderline, cluster, chain, cluster[[0] * 40]))
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    result = group_similar_embeddings(table(vectors, labels), shard_rows=shard_rows)
    assert rows(result.drop("audited_recall")) == brute_force_dedup(vectors, labels)


def test_recall_audit_widens_narrow_beam(table):
    rng = np.random.default_rng(6)
    vectors = np.tile(rng.normal(size=(1_500, 64)), (2, 1)) + 0.1 * rng.normal(
        size=(3_000, 64)
    )
    vectors_df = table(vectors, np.zeros(3_000, int))

    def count_unmatched(min_recall: float) -> int:
        result = group_similar_embeddings(
            vectors_df, beam=1, min_recall=min_recall, shard_rows=1_500
        )
        assert min(rows(result, "audited_recall")) >= (min_recall,)
        return result.filter("n_links = 0").count()

    assert count_unmatched(min_recall=0) > 50 and count_unmatched(min_recall=1) <= 6


def test_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    records = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(n, 0, n, True) for n, *_ in records]
    records += [
        (None, [1e300, 1e300], 1),
        (30, [1e-300, 1e-300], 1),
        *[(31, [1.0, 1.0], 1)] * 2,
    ]
    vectors_df = frame(
        f"{VECTORS_SCHEMA}, node int, kept int", [(*record, 0, 0) for record in records]
    )
    assert rows(group_similar_embeddings(vectors_df).drop("audited_recall")) == [
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
    ]


def test_empty_input(frame):
    assert (
        rows(group_similar_embeddings(frame(VECTORS_SCHEMA, []), label_col=None)) == []
    )

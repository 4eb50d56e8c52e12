"""Near-duplicate embeddings, found with one HNSW graph for each shard.

Copies of a vector are collapsed first. The distinct vectors of a label are dealt into shards of
bounded size, each shard's graph is built once, and the vectors query every shard of their label.
A task handles one pair of shards. As cosine is symmetric, a pair is searched in one direction only,
and the task returns link counts and a spanning forest in place of the pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.groups import with_components
from tallyhouse.llm.joins import join_lookup
from tallyhouse.llm.kernels.arrays import UnionFind, list_array, lengths_to_offsets
from tallyhouse.llm.kernels.hnsw import MAX_LINKS, HnswIndex
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import materialize

_QUERY_BATCH_SIZE = 512

# The graph works in single precision, so it is searched a little further than needed.
_ROUNDING_TOLERANCE = 1e-4


def group_similar_embeddings(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    min_recall: float = 0.99,
    beam: int = 32,
    audit_queries: int = 256,
    shard_rows: int = 16384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """For every row its id, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    Rows with the same label (all rows, without ``label_col``) and dimension are linked if the
    search finds them and their cosine in double precision is at least ``min_cosine``. The component
    id is the smallest id that links reach, and that row is kept. Each pair of shards doubles its
    ``beam`` until ``audit_queries`` real and as many planted queries have ``min_recall`` against
    brute force; ``audited_recall`` is the lowest that the row's searches ended with.

    A vector that is null, empty or zero, has a null or non-finite component, or has a null label
    links with nothing and is kept. Equal vectors, repeated rows too, link with one another. A null
    id names a component only if it has no other. Other columns are ignored, and an empty table
    gives an empty result.
    """
    if not 0 < min_cosine <= 1 or not 0 <= min_recall <= 1 or beam < 1:
        raise ValueError("need 0 < min_cosine <= 1, 0 <= min_recall <= 1 and beam >= 1")
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        (F.col(label_col).cast("string") if label_col else F.lit("")).alias("label"),
    )
    space = F.concat(F.size("vector").cast("string"), F.lit(" "), "label")
    rows = rows.select(
        "id", "vector", F.when(_is_valid_vector(F.col("vector")), space).alias("space")
    )
    rows = rows.withColumn(
        "node", F.when(F.isnotnull("space"), _hash_128("space", "vector"))
    )
    distinct = rows.dropna(subset="node").groupBy("node", "space", "vector").count()
    distinct = CountedFrame.of(distinct.withColumnRenamed("count", "copies"), "vectors")

    search = _ShardSearcher(min_cosine, min_recall, beam, audit_queries)
    found = materialize(_search_all_shards(search, distinct, shard_rows), "neighbours")
    counts = found.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.min("recall").alias("audited_recall")
    )
    members = CountedFrame.of(rows.select("id", "node"), "members")
    members = CountedFrame.of(
        join_lookup(members, CountedFrame.of(counts, "counts"), "node", "left"),
        "members",
    )
    return with_components(members, "node", found.select("node", "root")).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        "kept",
        "audited_recall",
    )


@dataclass(frozen=True)
class _ShardSearcher:
    """The work of the tasks."""

    min_cosine: float
    min_recall: float
    beam: int
    audit_queries: int

    def index(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = HnswIndex.build(_to_unit_vectors(shard), self.min_cosine)
        owners = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        links = np.concatenate(graph.layers)[np.argsort(owners, kind="stable")]
        links = list_array(
            links.ravel(), lengths_to_offsets(np.bincount(owners) * MAX_LINKS)
        )
        return shard.append_column("leader", [graph.leaders]).append_column(
            "links", [links]
        )

    def query(self, shards: pa.Table) -> pa.Table:
        """The lower shard queries the higher one's graph, or a single shard its own."""
        shards = shards.sort_by([("shard", "descending"), ("node", "ascending")])
        vectors = _to_unit_vectors(shards)
        copies = shards["copies"].to_numpy()
        size = len(shards) - shards["links"].null_count
        alone = size == len(shards)
        graph = _load_graph(shards[:size], vectors[:size])
        queries = np.arange(0 if alone else size, len(shards))
        beam, recall = self._audit(graph, vectors, queries)

        forest = UnionFind(len(shards))
        n_links = copies - 1 if alone else np.zeros_like(copies)
        for batch in np.array_split(
            queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE)
        ):
            linked = self._linked(graph, vectors[:size], vectors[batch], beam)
            right, rows = np.divmod(np.flatnonzero(linked.T), len(batch))
            # Within one shard a pair is found from both ends; it counts from the later.
            once = right < batch[rows]
            left, right = batch[rows[once]], right[once]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            forest.unite(left, right)
        nodes = shards["node"]
        columns = [
            nodes,
            n_links,
            nodes.take(forest.roots),
            np.full(len(nodes), recall),
        ]
        return pa.table(columns, names=["node", "n_links", "root", "recall"])

    def _linked(
        self, graph: HnswIndex, indexed: np.ndarray, queries: np.ndarray, beam: int
    ) -> np.ndarray:
        """As (query, vector), the pairs that the graph finds and whose exact cosine holds."""
        # A partner is within the threshold's angle, and its leader within that angle of it.
        linked = graph.reach(
            queries, 2 * self.min_cosine**2 - 1 - _ROUNDING_TOLERANCE, beam
        )
        found = np.flatnonzero(linked.any(axis=0))
        linked[:, found] &= queries @ indexed[found].T >= self.min_cosine
        return linked

    def _audit(
        self, graph: HnswIndex, vectors: np.ndarray, queries: np.ndarray
    ) -> tuple[int, float]:
        """The first beam that passes, and its recall.

        Few real queries have a partner, so others are planted next to vectors of the shard, just
        inside the threshold. Recall is averaged by query, lest one crowd hide all misses.
        """
        rng = np.random.default_rng(0)
        indexed = vectors[: len(graph.vectors)]
        real = rng.permutation(queries)[: self.audit_queries]
        hosts = indexed[rng.permutation(len(indexed))[: self.audit_queries]]
        noise = _l2_normalize(rng.normal(size=hosts.shape))
        planted = _l2_normalize(
            hosts + 0.99 * math.sqrt(1 - self.min_cosine**2) * noise
        )
        probes = np.concatenate((vectors[real], planted))
        truth = probes @ indexed.T >= self.min_cosine
        truth[: len(real)] &= np.arange(len(indexed)) != real[:, None]
        partners = truth.sum(axis=1)
        kinds = [
            kind[partners[kind] > 0]
            for kind in np.split(np.arange(len(probes)), [len(real)])
        ]

        beam = self.beam
        while True:
            found = (self._linked(graph, indexed, probes, beam) & truth).sum(axis=1)
            recalls = [
                np.mean(found[kind] / partners[kind]) for kind in kinds if len(kind)
            ]
            if (recall := min(recalls, default=1.0)) >= self.min_recall or beam >= len(
                indexed
            ):
                return beam, recall
            beam *= 2


def _search_all_shards(
    search: _ShardSearcher, distinct: CountedFrame, shard_rows: int
) -> DataFrame:
    """For each ``node`` and pair of shards: its ``n_links``, its ``root`` and the ``recall``."""
    sizes = distinct.rows.groupBy("space").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    sharded = join_lookup(distinct, CountedFrame.of(sizes, "shards"), "space")
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
    indexed = f"{sharded.schema.toNullable().toDDL()}, leader int, links array<int>"
    graphs = sharded.groupBy("space", "shard").applyInArrow(
        lambda one: search.index(one), indexed
    )
    partner = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    pair = {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    return (
        materialize(graphs, "graphs")
        .withColumn("partner", partner)
        .withColumns(pair)
        .withColumn("links", F.when(F.col("shard") == F.col("high"), F.col("links")))
        .groupBy("space", "low", "high")
        .applyInArrow(
            lambda shards: search.query(shards),
            "node binary, n_links long, root binary, recall double",
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return finite & F.exists(vector, lambda value: value != 0)


def _hash_128(*columns: str) -> Column:
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in range(2)
    )
    return F.unhex(F.concat(*halves))


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    # Scaled first, so that the squares of very large or small components stay in range.
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _load_graph(shard: pa.Table, vectors: np.ndarray) -> HnswIndex:
    """Each row holds its node's links of all its layers, from the base up."""
    stored = shard["links"].combine_chunks()
    links = stored.flatten().to_numpy().reshape(-1, MAX_LINKS)
    heights = stored.value_lengths().to_numpy() // MAX_LINKS
    firsts = lengths_to_offsets(heights)[:-1]
    layers = [links[firsts[heights > layer] + layer] for layer in range(heights.max())]
    return HnswIndex(vectors.astype(np.float32), shard["leader"].to_numpy(), layers)

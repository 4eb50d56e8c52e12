"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n nodes takes about 2 log n steps, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its component's ``root`` (smallest node) and ``size``.

    ``edges_df`` has two columns: the endpoints of an undirected edge, in either order.
    """
    endpoints = F.greatest(*edges_df.columns).alias("high"), F.least(
        *edges_df.columns
    ).alias("low")
    edges = CountedFrame.of(
        edges_df.select(*endpoints).filter("high != low").distinct(), "edges"
    )
    steps = cycle((_large_star, _small_star))
    stable_steps = 0
    while edges.count and stable_steps < 2:
        edges, moved_count = _run_and_materialize(next(steps), edges)
        stable_steps = 0 if moved_count else stable_steps + 1

    # After convergence, every edge connects a node to its root.
    sizes = edges.rows.groupBy("low").agg((F.count("*") + 1).alias("size"))
    leaves = _join_edges(edges, sizes, "low").select("high", "low", "size")
    return leaves.union(sizes.select("low", "low", "size")).toDF("node", "root", "size")


def _run_and_materialize(
    step: Callable[[CountedFrame], DataFrame], edges: CountedFrame
) -> tuple[CountedFrame, int]:
    """Run a step and materialize its edges to truncate lineage and make the result durable."""
    merged = step(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
    materialized, metrics = materialize_with_metrics(
        merged, "edges", count=F.count("*"), moved=F.count_if("moved")
    )
    return CountedFrame(materialized.drop("moved"), metrics["count"]), metrics["moved"]


def _large_star(edges: CountedFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _join_edges(edges, _smallest_neighbours(edges, "low"), "low", "left")
    low = F.coalesce("smallest", "low").alias("low")
    return joined.select("high", low, F.isnotnull("smallest").alias("moved"))


def _small_star(edges: CountedFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = _join_edges(edges, _smallest_neighbours(edges, "high"), "high")
    moved = F.col("low") != F.col("smallest")
    high = F.when(moved, F.col("low")).otherwise(F.col("high")).alias("high")
    return joined.select(high, F.col("smallest").alias("low"), moved.alias("moved"))


def _smallest_neighbours(edges: CountedFrame, node_col: str) -> DataFrame:
    return edges.rows.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _join_edges(
    edges: CountedFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join edges to a per-node lookup. Too few edges to salt means few nodes, so broadcast it."""
    if edges.count <= Settings(lookup.sparkSession).hot_key_rows:
        return edges.rows.join(F.broadcast(lookup), key, how)
    return salted_join(edges, lookup, key, how)

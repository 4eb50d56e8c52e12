"""Group duplicates into connected components and select the rows to keep."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import document_key
from tallyhouse.llm.joins import with_join_hint, join_lookup
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import materialize_with_metrics


def with_components(
    members: CountedFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, the component's smallest ``id``, and flag rows with that id as ``kept``.

    Rows with the same ``node_col`` value share a component, ``edges_df`` connects those values, and
    a row with a null node is a singleton.
    """
    roots_df = connected_components(edges_df).select(
        F.col("node").alias(node_col), "root"
    )
    members_with_root = join_lookup(
        members, CountedFrame.of(roots_df, "roots"), node_col, "left"
    )
    members_with_root = CountedFrame.of(
        members_with_root.withColumn("root", F.coalesce("root", node_col)), "rooted"
    )
    components_df = (
        members_with_root.rows.groupBy("root")
        .agg(F.min("id").alias("component_id"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    component_id = F.coalesce("component_id", "id")
    return (
        join_lookup(
            members_with_root,
            CountedFrame.of(components_df, "components"),
            "root",
            "left",
        )
        .withColumns(
            {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("id"))}
        )
        .drop("root")
    )


def keep_one_per_group(
    docs_df: DataFrame,
    find_duplicates: Callable[[DataFrame], DataFrame],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the rows that ``find_duplicates`` flags as ``kept``, deduplicated by id and text.

    ``find_duplicates`` receives the columns doc_id and text, and returns a flag for each doc_id.
    """
    doc_key = document_key(id_col, text_col)
    decisions_df = find_duplicates(
        docs_df.select(doc_key.alias("doc_id"), F.col(text_col).alias("text"))
    )
    flagged_df, metrics = materialize_with_metrics(
        decisions_df.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        "verdicts",
        all=F.count("*"),
        repeated=F.count_if("kept"),
    )

    def join_on_doc_key(flags_df: DataFrame, row_count: int, how: str) -> DataFrame:
        keys_df = with_join_hint(
            CountedFrame(
                flags_df.select(F.col("doc_id").alias(f"{id_col}_{text_col}")),
                row_count,
            )
        )
        return docs_df.join(keys_df, doc_key == keys_df[0], how)

    unflagged_df = join_on_doc_key(flagged_df, metrics["all"], "left_anti")
    if not metrics["repeated"]:
        return unflagged_df
    repeated_df = join_on_doc_key(
        flagged_df.filter("kept"), metrics["repeated"], "left_semi"
    )
    return unflagged_df.union(repeated_df.dropDuplicates([id_col, text_col]))

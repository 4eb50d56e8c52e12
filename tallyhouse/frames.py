"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def create_summary_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small job summary DataFrame, using Arrow to avoid starting a Python worker."""
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return (
        spark.createDataFrame(table, schema)
        if table.num_rows
        else create_empty_df(spark, schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)

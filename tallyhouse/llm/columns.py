"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.kernels.text import byte_lengths, chunk_by_size


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that sorts by id and distinguishes texts with null or duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply a kernel in chunks of about ``chunk_bytes``, without splitting individual texts."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_size(byte_lengths(texts), chunk_bytes):
                yield kernel(texts[chunk])

    # Mark the UDF nondeterministic, or a filter on the result makes Spark evaluate it twice.
    return apply_in_chunks.asNondeterministic()(text)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    with_struct_df = df.withColumn(temp_col, struct)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {name: with_struct_df[temp_col][name] for name in field_names}
    ).drop(temp_col)

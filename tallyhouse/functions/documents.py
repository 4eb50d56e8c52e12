"""Defaults for optional document fields, and string representations of field values."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Default for a missing device type, event type or category.
UNKNOWN = "unknown"


def or_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def or_empty(items: Column | str) -> Column:
    return F.coalesce(items, F.array())


def list_length(items: Column | str) -> Column:
    """Return the array length, including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def list_as_json(items: Column | str) -> Column:
    """Serialize an array to JSON without escaping non-ASCII characters. Null becomes ``[]``."""
    return F.to_json(or_empty(items))


def fingerprint(value: Column, data_type: DataType) -> Column:
    """Compute a null-aware 64-bit hash that distinguishes the same values as ``<=>``.

    Spark's hash functions skip nulls, so on their own they would make ``[a, null]`` collide with
    ``[null, a]``, a null array with an empty one, and a null struct with a struct of nulls.
    """
    if isinstance(data_type, StructType):
        parts = [fingerprint(value[field.name], field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        parts = [
            F.transform(value, lambda item: fingerprint(item, data_type.elementType))
        ]
    else:
        parts = [value]
    return F.xxhash64(value.isNull(), *parts)


def normalize_email(email: Column | str) -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters. Return null if empty."""
    address = F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return F.nullif(address, F.lit(""))

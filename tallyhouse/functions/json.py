"""Strict JSON parsing and type validation.

``from_json`` is too permissive for ingestion: it coerces numbers to strings, accepts timestamps
without a time zone and can't distinguish a null from an absent field. A variant preserves each
value's JSON type, so the type can be validated before the value is cast.

Values are extracted by their path from the document root. Unpacking the document level by level
would copy every nested value, which is several times more expensive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from tallyhouse.functions.conditions import all_of, any_of

# Components of an ISO 8601 timestamp with a time zone. The cast validates the date and time values.
_DATE_HOUR_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"

# Rewrites that normalize less common formats before the cast: no separators, no seconds, and
# a decimal comma.
_TIMESTAMP_REWRITES = {
    r"\A(\d{4})(\d\d)(\d\dT\d\d)(\d\d)(\d\d)": "$1-$2-$3:$4:$5",
    r"\A(\d{4})(\d\d)(\d\dT\d\d)(\d\d)(?=[Z+-])": "$1-$2-$3:$4",
    _DATE_HOUR_MINUTE_PATTERN + "(?=[Z+-])": "$0:00",
    ",": ".",
}

# Maps Spark SQL type name prefixes to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "STRI": "string",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
    "VOID": "null",
}


def parse_object(text: Column) -> Column:
    """Parse the text as a variant if it is exactly one JSON object, otherwise return null.

    Spark stops parsing after the first value and would accept ``{} junk``. To detect trailing
    content, the text is parsed as the first element of an array whose second must be a sentinel.
    The sentinel is the text's own hash, so the text can't contain it.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        is_valid = _is_object(pair, "$[0]") & (
            F.try_variant_get(pair, "$[1]", "long") == sentinel
        )
        return F.when(is_valid, F.try_variant_get(pair, "$[0]", "variant"))

    # Use transform to parse only once: a lambda argument is not re-evaluated on each reference.
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap)[0]


def get_object_entries(value: Column) -> Column:
    """Return a JSON object's fields as an array of ``key``/``value`` structs; null for non-objects."""
    return F.map_entries(value.try_cast("map<string,variant>"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: "string", "number", "boolean", "array", "object" or "null"."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    type_prefix = F.substring(F.schema_of_variant(value), 1, 4)
    return F.coalesce(F.try_element_at(type_map, type_prefix), F.lit("number"))


def conforms_to_type(json: Column, data_type: DataType, path: str = "$") -> Column:
    """Check recursively that a value is absent, null or of ``data_type``, ignoring unknown fields."""

    def read_as(sql_type: str) -> Column:
        return F.try_variant_get(json, path, sql_type)

    # Any value can be cast to string, but only a JSON string can be cast to binary.
    match data_type:
        case StringType():
            matches_type = read_as("binary").isNotNull()
        case ArrayType(elementType=StringType()):
            matches_type = read_as("array<binary>").cast(data_type) == read_as(
                "array<string>"
            )
        case ArrayType(elementType=element_type):
            matches_type = F.forall(
                read_as("array<variant>"),
                lambda item: conforms_to_type(item, element_type),
            )
        case StructType():
            field_checks = (
                conforms_to_type(json, field.dataType, f"{path}.{field.name}")
                for field in data_type
            )
            matches_type = _is_object(json, path) & all_of(field_checks)
        case TimestampType():
            matches_type = _parse_timestamp(read_as("string")).isNotNull()
        case NumericType():
            matches_type = json_type(read_as("variant")) == "number"
        case _:
            raise TypeError(f"{path}: {data_type.simpleString()} has no JSON form")
    return F.when(matches_type, True).otherwise(_is_missing(json, path))


def has_missing_fields(json: Column, field_names: Sequence[str]) -> Column:
    """Check whether any of the given fields is absent or null in a JSON object."""
    return any_of(_is_missing(json, f"$.{name}") for name in field_names)


def cast_variant(json: Column, data_type: DataType, path: str = "$") -> Column:
    """Cast a value to ``data_type``. The value must satisfy ``conforms_to_type``."""
    match data_type:
        case StructType():
            fields = (
                cast_variant(json, f.dataType, f"{path}.{f.name}").alias(f.name)
                for f in data_type
            )
            return F.when(_is_object(json, path), F.struct(*fields))
        case ArrayType(elementType=element_type) if element_type != StringType():
            items = F.try_variant_get(json, path, "array<variant>")
            return F.transform(items, lambda item: cast_variant(item, element_type))
        case TimestampType():
            return _parse_timestamp(F.try_variant_get(json, path, "string"))
        case _:
            return F.try_variant_get(json, path, data_type.simpleString())


def _is_object(json: Column, path: str) -> Column:
    return F.try_variant_get(json, path, "struct<>").isNotNull()


def _is_missing(json: Column, path: str) -> Column:
    return F.try_variant_get(json, path, "string").isNull()


def _parse_timestamp(text: Column) -> Column:
    normalized = text
    for pattern, replacement in _TIMESTAMP_REWRITES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    candidates = (
        F.regexp_extract(
            value, _DATE_HOUR_MINUTE_PATTERN + _SECONDS_PATTERN + _TIMEZONE_PATTERN, 0
        )
        for value in (text, normalized)
    )
    return F.coalesce(
        *(candidate.try_cast("timestamp_ltz") for candidate in candidates)
    )

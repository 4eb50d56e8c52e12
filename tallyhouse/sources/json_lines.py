"""Parse JSON Lines exports that contain documents from multiple collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json import conforms_to_type, cast_variant, parse_object
from tallyhouse.model import COLLECTIONS, Collection
from tallyhouse.model.collections import LINEAGE_SCHEMA
from tallyhouse.operators.projection import with_column_computed_once
from tallyhouse.operators.validation import DEFECT_COLUMN

UNKNOWN_COLLECTION = "unknown_collection"
NOT_AN_OBJECT = "not_an_object"
WRONG_TYPE = "wrong_type"


def is_known_collection() -> Column:
    """Check whether ``collection`` exactly matches one of the five collection names; never null."""
    return F.isnotnull("collection") & F.col("collection").isin(
        [c.name for c in COLLECTIONS]
    )


def with_json(lines: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``json`` variant column; null unless it is one strict JSON object."""
    # Keep the last value of a duplicate key, as most JSON parsers do.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_computed_once(lines, "json", parse_object(F.col("body")))


def parse_documents(lines: DataFrame, collection: Collection) -> DataFrame:
    """Parse a collection's lines into scanned documents with ``body`` and ``defect`` columns.

    All document fields of a malformed line are null, so no partial record reaches the warehouse.
    """
    json = F.col("json")
    parsed = with_column_computed_once(
        with_json(lines.filter(F.col("collection") == collection.name)),
        "document",
        F.when(
            conforms_to_type(json, collection.fields),
            cast_variant(json, collection.fields),
        ),
    )
    defect = F.when(json.isNull(), NOT_AN_OBJECT).when(F.isnull("document"), WRONG_TYPE)
    return parsed.select(
        *LINEAGE_SCHEMA.names, "document.*", "body", defect.alias(DEFECT_COLUMN)
    )

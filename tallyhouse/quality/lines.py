"""Audits of exported JSON lines: quarantine of malformed lines and schema profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.json import (
    conforms_to_type,
    json_type,
    has_missing_fields,
    get_object_entries,
)
from tallyhouse.model import COLLECTIONS, TableSpec
from tallyhouse.model.tables import BIGINT, TEXT, concat_schemas, struct_of
from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.sources.json_lines import (
    NOT_AN_OBJECT,
    UNKNOWN_COLLECTION,
    WRONG_TYPE,
    is_known_collection,
    with_json,
)
from tallyhouse.sources.scans import LINE_COLUMNS, ScanFolder
from tallyhouse.storage.warehouse import Warehouse

MISSING_FIELD = "missing_field"

REJECTED_LINES = TableSpec(
    name="quality.rejected_lines",
    columns=concat_schemas(LINE_COLUMNS, struct_of(reason=TEXT, deliveries=BIGINT)),
    key=("ingest_seq",),
    nullable=("collection", "body"),
)


def json_lines_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine malformed or incomplete lines with their raw bodies and return the reasons.

    A line gets the first reason that applies: ``unknown_collection``, ``not_an_object``,
    ``wrong_type`` or ``missing_field``. Range checks and deduplication happen during the load.
    """
    json = F.col("json")
    reason = F.when(~is_known_collection(), UNKNOWN_COLLECTION).when(
        json.isNull(), NOT_AN_OBJECT
    )
    for collection in COLLECTIONS:
        type_error = F.when(~conforms_to_type(json, collection.fields), WRONG_TYPE)
        schema_error = type_error.when(
            has_missing_fields(json, collection.required), MISSING_FIELD
        )
        reason = reason.when(F.col("collection") == collection.name, schema_error)

    lines = with_json(ScanFolder(spark, source).lines()).withColumn("reason", reason)
    rejected = lines.filter(F.isnotnull("reason")).groupBy(
        *LINE_COLUMNS.names, "reason"
    )
    table = Warehouse(spark, target).table(REJECTED_LINES)
    quarantined = table.read(
        table.replace_all(rejected.agg(F.count("*").alias("deliveries")))
    )
    return quarantined.select("ingest_seq", "collection", "reason", "deliveries")


def json_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each collection's fields and their JSON types, up to two levels deep.

    An explicit null is a separate type; ``absent_documents`` counts the documents without the
    field. Unknown fields are included so that schema drift in the source can be detected.
    """
    lines = ScanFolder(spark, source).lines().filter(F.isnotnull("collection"))
    schemas = count_documents_by_schema(lines).withColumn(
        "shape", _json_field_types(F.col("example"))
    )
    # Rollup entries: a null type counts a field across all types, and a null field counts documents.
    field_rollup = F.transform(
        "shape", lambda entry: _field_type_struct(entry["field"], F.lit(None))
    )
    document_rollup = F.array(_field_type_struct(F.lit(None), F.lit(None)))
    entries = F.inline(
        F.array_distinct(F.concat("shape", field_rollup, document_rollup))
    )
    counts = CountedFrame.of(
        schemas.select("collection", "count", entries)
        .groupBy("collection", "field", "json_type")
        .agg(F.sum("count").alias("documents")),
        "fields",
    )

    totals = counts.rows.filter(F.isnull("field")).select("collection", "documents")
    present_count = F.max("documents").over(Window.partitionBy("collection", "field"))
    return (
        salted_join(counts, totals.toDF("collection", "total"), "collection")
        .select(
            *counts.rows.columns,
            (F.col("total") - present_count).alias("absent_documents"),
        )
        .filter(F.isnotnull("json_type"))
    )


def count_documents_by_schema(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct lines and one ``example`` per collection and JSON schema.

    Most documents share a few schemas, so only each line's sequence number and schema hash are
    shuffled. Each task also emits one sample document per schema, with a null sequence number.
    """
    schema_hash = F.xxhash64(F.schema_of_variant("json")).alias("schema")
    sequence_number = F.explode(F.array("ingest_seq", F.lit(None))).alias("number")
    return (
        with_json(lines)
        .filter(F.isnotnull("json"))
        .select("collection", schema_hash, "ingest_seq", "json")
        .select("collection", "schema", sequence_number, "json")
        .withColumn("json", F.when(F.isnull("number"), F.col("json")))
        .groupBy("collection", "schema", "number")
        .agg(F.any_value("json").alias("json"))
        .groupBy("collection", "schema")
        .agg(
            F.count("number").alias("count"), F.any_value("json", True).alias("example")
        )
    )


def _json_field_types(document: Column) -> Column:
    """Return the path and JSON type of each top-level field and its direct children."""

    def expand_field(field: Column) -> Column:
        def describe_child(child: Column) -> Column:
            path = F.concat(field["key"], F.lit("."), child["key"])
            return _field_type_struct(path, json_type(child["value"]))

        children = F.coalesce(
            F.transform(get_object_entries(field["value"]), describe_child), F.array()
        )
        return F.concat(
            F.array(_field_type_struct(field["key"], json_type(field["value"]))),
            children,
        )

    return F.flatten(F.transform(get_object_entries(document), expand_field))


def _field_type_struct(field: Column, field_type: Column) -> Column:
    return F.struct(field.alias("field"), field_type.alias("json_type"))

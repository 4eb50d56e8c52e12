"""Route a mixed stream of exported JSON lines by collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.collections import LINEAGE_SCHEMA
from tallyhouse.model.tables import TEXT, TableSpec, concat_schemas, struct_of
from tallyhouse.sources.json_lines import is_known_collection, with_json
from tallyhouse.sources.scans import LINE_COLUMNS, ScanFolder
from tallyhouse.storage.landing import LandingZone
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.batches import SeenKeys, run_stream

QUARANTINE = "quarantine"

ROUTED_KEYS = TableSpec(
    "seen.routed_lines",
    LINEAGE_SCHEMA,
    tuple(LINEAGE_SCHEMA.names),
    time_column="scan_date",
)


def routed_lines_landing_zone(warehouse: Warehouse) -> LandingZone:
    """Return the ``landed/lines/route=<name>`` zone: one route per collection, plus quarantine."""
    schema = concat_schemas(LINE_COLUMNS, struct_of(route=TEXT, batch=TEXT))
    return warehouse.landing("lines", schema, ["route", "scan_date", "batch"])


def stream_route_json_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each raw line exactly once to its collection's partition; return line and byte counts.

    Lines with an unknown collection, or whose body is not a single JSON object, are quarantined.
    """
    warehouse = Warehouse(spark, target)
    landing_zone = routed_lines_landing_zone(warehouse)
    seen_keys = SeenKeys(warehouse, ROUTED_KEYS)
    is_valid = is_known_collection() & F.isnotnull("json")
    route = F.when(is_valid, F.col("collection")).otherwise(QUARANTINE)

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        with seen_keys.first_sightings(batch_df) as new_df:
            landing_zone.add(
                with_json(new_df).withColumns(
                    {"route": route, "batch": F.lit(batch_name)}
                )
            )

    run_stream(
        ScanFolder(spark, source).stream_lines(), warehouse, "routed_lines", route_batch
    )
    lines_df = landing_zone.read()
    return lines_df.groupBy("scan_date", "route").agg(
        F.count("*").alias("lines_cnt"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
    )

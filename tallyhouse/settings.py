"""Settings read from the Spark configuration under the ``spark.tallyhouse.`` prefix."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from tallyhouse.model.periods import Grain, MonthRange

CONFIG_PREFIX = "spark.tallyhouse."


class Settings:
    """All settings and their defaults. Values are read from the session on each access."""

    def __init__(self, spark: SparkSession):
        self._conf = spark.conf

    @property
    def warehouse(self) -> str | None:
        """The default warehouse for jobs without an explicit target."""
        return self._get("warehouse")

    @property
    def scans(self) -> str | None:
        """The scan directory: the target for seeding and scanning, and the source for the CLI."""
        return self._get("scans")

    @property
    def format(self) -> str:
        """The file format of the scan directory, also used as the extension of its entries."""
        return self._get("format", "parquet")

    @property
    def months(self) -> MonthRange:
        """The month range covered by reports and by the partitions of new time-keyed tables."""
        return MonthRange.parse(self._get("months", "2024-01..2024-04"))

    @property
    def grain(self) -> Grain:
        """The partition granularity for new tables."""
        return Grain(self._get("grain", Grain.MONTH.value))

    @property
    def scan_date(self) -> date:
        """The partition date for a new document store scan. Defaults to today in UTC."""
        value = self._get("scanDate")
        return date.fromisoformat(value) if value else datetime.now(UTC).date()

    @property
    def rescan(self) -> bool:
        """Whether to rescan a date that already has a scan."""
        return bool(self._switch("rescan"))

    @property
    def reload(self) -> list[date]:
        """The scan dates to reload even if unchanged, configured as a comma-separated list."""
        return list(
            map(date.fromisoformat, self._get("reload", "").replace(",", " ").split())
        )

    @property
    def strict(self) -> bool | None:
        """Whether any constraint violation aborts a table's load. None uses the table's default."""
        return self._switch("strict")

    @property
    def file_bytes(self) -> int:
        """The target file size for compaction, in bytes."""
        return int(self._get("compact.fileBytes", str(256 * 2**20)))

    @property
    def retention(self) -> timedelta:
        """The retention period for superseded data, set in hours. Jobs must finish within it."""
        return timedelta(hours=float(self._get("retentionHours", "168")))

    @property
    def loaded_at(self) -> datetime | None:
        """The load timestamp: ``now`` or an ISO 8601 timestamp (UTC if it has no time zone)."""
        value = self._get("loadedAt")
        if not value:
            return None
        timestamp = (
            datetime.now(UTC) if value == "now" else datetime.fromisoformat(value)
        )
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

    @property
    def backfill_months(self) -> MonthRange:
        """The months that a backfill reloads."""
        return MonthRange.parse(self._get("backfill.months", "2024-03"))

    @property
    def replay_months(self) -> MonthRange:
        """The month range a table is extended to before its quarantined records are replayed."""
        return MonthRange.parse(self._get("replay.months", "2023-12..2024-06"))

    @property
    def hot_key_rows(self) -> int:
        """The skew threshold: join keys with at most this many rows are never split."""
        return int(self._get("hotKeyRows", "20000"))

    @property
    def trigger(self) -> str | None:
        """The micro-batch trigger interval. If unset, the stream stops once it has caught up."""
        return self._get("trigger")

    @property
    def stream_options(self) -> dict[str, str]:
        """Options for Spark's file stream source, such as ``maxBytesPerTrigger``."""
        return self._under("stream")

    @property
    def database_options(self) -> dict[str, str]:
        """Options for Spark's JDBC source, such as ``url``."""
        return self._under("database")

    @property
    def store_format(self) -> str | None:
        """The name of the Spark data source that reads the document store."""
        return self._get("store.format")

    @property
    def store_options(self) -> dict[str, str]:
        """Options for the document store's data source, such as its connection string."""
        return self._under("store.option")

    @property
    def store_id_field(self) -> str:
        """The field that holds the document store's internal ID."""
        return self._get("store.idField", "_id")

    def _get(self, name: str, default: str | None = None) -> str | None:
        return self._conf.get(CONFIG_PREFIX + name, default)

    def _switch(self, name: str) -> bool | None:
        value = self._get(name, "").lower()
        if value not in ("", "true", "false"):
            raise ValueError(
                f"{CONFIG_PREFIX}{name} must be true or false, not {value!r}"
            )
        return value == "true" if value else None

    def _under(self, namespace: str) -> dict[str, str]:
        prefix = f"{CONFIG_PREFIX}{namespace}."
        return {
            key.removeprefix(prefix): value
            for key, value in self._conf.getAll.items()
            if key.startswith(prefix)
        }

"""Definitions of the warehouse tables maintained by the jobs."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from playmart import schemas
from playmart.session import new_scratch_path
from playmart.sources.inputs import table_path
from playmart.sources.stored_table import StoredTable


class MissingTableError(LookupError):
    """Raised when a required table does not exist, most likely because its location is misconfigured."""


class Warehouse:
    """Tables stored in folders under ``root``. ``locations`` overrides individual paths by table name."""

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._locations = dict(locations or {})

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> "Warehouse":
        """Create a warehouse in the shared scratch folder, initializing the named tables from ``data_dir``."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        for table_name in table_names:
            getattr(warehouse, table_name).start_from(table_path(data_dir, table_name))
        return warehouse

    def holding(self, table_name: str) -> "Warehouse":
        """Check that the table exists and return this warehouse. A missing table would otherwise read as empty."""
        if not getattr(self, table_name).exists():
            raise MissingTableError(
                f"There is no {table_name} table at {self.location(table_name)}."
            )
        return self

    def in_session(self, spark: SparkSession) -> "Warehouse":
        """Return a copy of this warehouse bound to another session, such as that of a micro-batch."""
        return Warehouse(spark, self.root, self._locations)

    def location(self, name: str) -> str:
        return self._locations.get(name, f"{self.root}/{name}")

    def table(self, name: str, schema: str, time_col: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.location(name), schema, time_col)

    @cached_property
    def snapshots(self) -> StoredTable:
        """The raw snapshot log. Appended rows also record their source response and the run that logged them."""
        lineage_schema = "response_id BIGINT, item_count INT, logged_at TIMESTAMP_NTZ"
        return self.table(
            "snapshots", f"{schemas.SNAPSHOTS_SCHEMA}, {lineage_schema}", "collected_at"
        )

    @cached_property
    def plays(self) -> StoredTable:
        """One row per play. Loaded rows also record their source snapshot."""
        return self.table(
            "plays", f"{schemas.PLAYS_SCHEMA}, snapshot_id BIGINT", "played_at"
        )

    @cached_property
    def artists(self) -> StoredTable:
        return self.table("artists", schemas.ARTISTS_SCHEMA)

    @cached_property
    def wanted_artists(self) -> StoredTable:
        """Artist ids that were missing from the dimension at the latest lookup."""
        return self.table("wanted_artists", "artist_id STRING")

    @cached_property
    def high_water_marks(self) -> StoredTable:
        """Each listener's latest ``ingested_at`` across the play table folders recorded as processed."""
        return self.table(
            "high_water_marks", "listener_id BIGINT, high_water_mark TIMESTAMP_NTZ"
        )

    @cached_property
    def handled_responses(self) -> StoredTable:
        """Responses processed by a completed refresh, whether or not they were logged."""
        return self.table(
            "handled_responses",
            "response_id BIGINT, collected_at TIMESTAMP_NTZ",
            "collected_at",
        )

    @cached_property
    def daily_totals(self) -> StoredTable:
        schema = """
            listener_id BIGINT, play_date DATE, play_count BIGINT, distinct_track_count BIGINT,
            total_duration_ms BIGINT, refreshed BOOLEAN"""
        return self.table("daily_totals", schema, "play_date")

    @cached_property
    def rejected_responses(self) -> StoredTable:
        """Quarantine table for responses whose payload is null or invalid JSON."""
        schema = f"{schemas.POLL_RESPONSES_SCHEMA}, reason STRING"
        return self.table("rejected_responses", schema, "collected_at")

    @cached_property
    def rejected_items(self) -> StoredTable:
        """Quarantine table for items rejected by the play load. Position 0 means the entire payload."""
        schema = """
            snapshot_id BIGINT, item_position INT, listener_id BIGINT, collected_at TIMESTAMP_NTZ,
            reason STRING"""
        return self.table("rejected_items", schema, "collected_at")

    @cached_property
    def test_results(self) -> StoredTable:
        """Results of the declared data quality tests from the latest refresh."""
        schema = "model STRING, column_name STRING, test STRING, failures BIGINT, status STRING"
        return self.table("test_results", schema)

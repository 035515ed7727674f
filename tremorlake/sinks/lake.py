"""Data lake zones under a single root path, from the raw archive to the warehouse."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tremorlake.schemas import (
    BIGINT,
    DOUBLE,
    FLAT_SCHEMA,
    INT,
    RESPONSE_SCHEMA,
    STRING,
    WAREHOUSE_SCHEMA,
    WINDOW_SCHEMA,
    WINDOW_KEY,
    record,
)
from tremorlake.sinks.table import Table
from tremorlake.sinks.warehouse import YEAR_TABLE_PREFIX, Warehouse
from tremorlake.workspace import scratch_dir


@dataclass(frozen=True)
class Lake:
    """Table definitions and paths for a data lake.

    Raw and quarantine tables are partitioned by schedule and window, so a rerun overwrites only
    its own windows, and schedules whose windows start on the same day do not collide.
    """

    spark: SparkSession
    root: str

    @property
    def archive(self) -> Table:
        """The raw JSON zone: one line per document, with its body stored verbatim."""
        columns = record(request_id=BIGINT, body=STRING)
        return self._by_window(
            "raw/json", columns, file_format="json", compression="gzip"
        )

    @property
    def flat(self) -> Table:
        """The flattened raw zone: one row per event."""
        return self.flat_zone("raw/parquet", FLAT_SCHEMA)

    @property
    def monthly(self) -> Table:
        """Transformed events, partitioned by year and month."""
        partition_schema = record(event_year=INT, event_month=INT)
        path = f"{self.root}/transformed"
        return Table(
            self.spark,
            path,
            record(WAREHOUSE_SCHEMA, partition_schema),
            partition_schema.names,
            ("time", "id"),
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/warehouse")

    @property
    def failed_requests(self) -> Table:
        """The last response to each request for which every attempt failed."""
        columns = record(request_id=BIGINT, http_status=INT, verdict=STRING)
        return self._by_window("quarantine/requests", columns)

    @property
    def unusable_responses(self) -> Table:
        """Every response that cannot be loaded, stored in full even if a retry succeeded."""
        return self._by_window(
            "quarantine/responses", record(RESPONSE_SCHEMA, verdict=STRING)
        )

    @property
    def bad_features(self) -> Table:
        """Features that cannot be loaded, with their count fields preserved as received."""
        columns = record(
            record(feature_no=INT, fault=STRING),
            FLAT_SCHEMA,
            properties_felt=DOUBLE,
            properties_nst=DOUBLE,
        )
        return self._by_window("quarantine/features", columns)

    @property
    def dashboard_path(self) -> str:
        return f"{self.root}/dashboard"

    @property
    def untimed_rows_path(self) -> str:
        return f"{self.root}/quarantine/untimed_rows"

    @property
    def bad_messages_path(self) -> str:
        return f"{self.root}/quarantine/messages"

    @property
    def unconverted_values_path(self) -> str:
        return f"{self.root}/quarantine/unconverted_values"

    def flat_zone(self, relative_path: str, columns: StructType) -> Table:
        """Return a table of flattened features stored as gzip-compressed Parquet."""
        return self._by_window(relative_path, columns, compression="gzip")

    def _by_window(
        self, relative_path: str, columns: StructType, **storage_options: str
    ) -> Table:
        schema = record(record(response_id=BIGINT), WINDOW_SCHEMA, columns)
        path = f"{self.root}/{relative_path}"
        return Table(
            self.spark, path, schema, WINDOW_KEY, ("response_id",), **storage_options
        )


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, scratch_dir(spark, "lake"))


def scratch_table_name(spark: SparkSession) -> str:
    """Create a scratch database in the session catalog and return its yearly table name prefix."""
    database = f"lake_{uuid.uuid4().hex}"
    location = scratch_dir(spark, "tables")
    spark.sql(f"CREATE DATABASE {database} LOCATION {{folder}}", folder=location)
    return f"{database}.{YEAR_TABLE_PREFIX}"

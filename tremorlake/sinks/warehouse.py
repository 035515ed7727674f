"""The event warehouse: one wide table, partitioned by year and day and clustered by region."""

import re
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tremorlake.files import Location
from tremorlake.functions.text import region_of
from tremorlake.functions.times import from_epoch_ms, timestamp_literal, to_naive_utc
from tremorlake.operators.reshape import strip_prefix
from tremorlake.schemas import DATE, INT, PROPERTY_PREFIX, WAREHOUSE_SCHEMA, record
from tremorlake.sinks.table import Table, encode_partition_label

YEAR_TABLE_PREFIX = "earthquake"
DAY_PARTITION_SCHEMA = record(event_year=INT, event_date=DATE)

_TABLE_NAME_PATTERN = re.compile(r"(\w+\.)?[A-Za-z]\w*", re.ASCII)
_FOLDER_PROPERTY = "tremorlake.folder"


def to_warehouse_rows(flat_df: DataFrame, trim_region: bool = True) -> DataFrame:
    """Strip the property prefix and derive the timestamp, region and partition columns.

    Other columns pass through; the target table keeps only those in its schema.
    """
    derived_columns = {
        "time": from_epoch_ms("time"),
        "updated": from_epoch_ms("updated"),
        "region": region_of("place", trim_region),
    }
    return with_event_day(
        strip_prefix(flat_df, PROPERTY_PREFIX).withColumns(derived_columns)
    )


def with_event_day(df: DataFrame) -> DataFrame:
    """Add the `event_year` and `event_date` partition columns, derived from `time`."""
    event_date = col("time").cast(DATE)
    return df.withColumns({"event_year": F.year(event_date), "event_date": event_date})


def day_partition_filter(start: date, end: date) -> Column:
    """Build a filter for the day partitions that overlap the half-open range [start, end)."""
    inclusive_end = to_naive_utc(end) - timedelta(microseconds=1)
    return col("event_date").between(to_naive_utc(start).date(), inclusive_end.date())


def list_day_partition_labels(start: date, end: date) -> list[str]:
    """Return the labels of the partitions that `day_partition_filter` matches."""
    first_day = to_naive_utc(start).date()
    last_day = (to_naive_utc(end) - timedelta(microseconds=1)).date()
    days = (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    return [encode_partition_label(day.year, day) for day in days]


class Warehouse(Table):
    """The warehouse at `path`. Each year directory is also a standalone day-partitioned table."""

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType = WAREHOUSE_SCHEMA
    ) -> None:
        schema = record(columns, DAY_PARTITION_SCHEMA)
        super().__init__(
            spark, path, schema, DAY_PARTITION_SCHEMA.names, ("region", "time", "id")
        )

    @classmethod
    def as_stored(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open an existing warehouse with its files' merged schema, so a rewrite drops no columns."""
        existing_df = spark.read.option("mergeSchema", "true").parquet(path)
        return cls(spark, path, existing_df.drop(*DAY_PARTITION_SCHEMA.names).schema)

    def read_range(
        self, start: date, end: date, region: str | None = None
    ) -> DataFrame:
        """Read the events in the UTC range [start, end), listing only the matching day partitions."""
        event_time = col("time")
        in_range = (event_time >= timestamp_literal(start)) & (
            event_time < timestamp_literal(end)
        )
        events_df = self.read(list_day_partition_labels(start, end)).filter(
            day_partition_filter(start, end) & in_range
        )
        return (
            events_df if region is None else events_df.filter(col("region") == region)
        )

    def years(self) -> list[int]:
        """Return the years that have a partition directory."""
        return Location(self.spark, self.path).numbers("event_year=")

    def publish(self, table_prefix: str = YEAR_TABLE_PREFIX) -> list[str]:
        """Register a catalog table per year, such as `earthquake2019`, and return the table names.

        `table_prefix` may be database-qualified. It is stored with the warehouse so that every
        later change, by any job, refreshes the tables and registers those for new years.
        """
        if not _TABLE_NAME_PATTERN.fullmatch(table_prefix):
            raise ValueError(
                f"{table_prefix!r} is not a table name of letters, digits and underscores"
            )
        table_names = self._register(table_prefix)
        if not (self._published() / table_prefix).exists():
            (self._published() / table_prefix).create_text("")
        return table_names

    def restore_tables(self) -> list[str]:
        """Create or refresh all previously published tables, using only the stored files."""
        marker_names = (entry.name for entry in self._published().children())
        table_prefixes = filter(_TABLE_NAME_PATTERN.fullmatch, marker_names)
        return [name for prefix in table_prefixes for name in self._register(prefix)]

    def _changed(self) -> None:
        self.restore_tables()

    def _published(self) -> Location:
        return Location(self.spark, self.path) / "_tables"

    def _register(self, table_prefix: str) -> list[str]:
        year_by_table = {f"{table_prefix}{year}": year for year in self.years()}
        table_schema = StructType(
            [field for field in self.schema if field.name != "event_year"]
        )
        for table_name, year in year_by_table.items():
            location = (
                Location(self.spark, self.path) / f"event_year={year}"
            ).qualified()
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({table_schema.toDDL()}) USING parquet "
                f"PARTITIONED BY (event_date) LOCATION '{escaped_location}' "
                f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{escaped_location}')"
            )
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
            )
            if properties.get(_FOLDER_PROPERTY) != location:
                raise ValueError(
                    f"The table {table_name} exists already, and not over {location}"
                )
            self.spark.catalog.recoverPartitions(table_name)
        return list(year_by_table)

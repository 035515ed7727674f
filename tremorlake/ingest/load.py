"""Warehouse loads from flat raw files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, month

from tremorlake.functions.times import in_window
from tremorlake.plans.windows import window_days
from tremorlake.schemas import FLAT_SCHEMA, LATITUDE, LONGITUDE
from tremorlake.sinks.lake import Lake
from tremorlake.sinks.quarantine import quarantine_missing_time
from tremorlake.sinks.warehouse import (
    Warehouse,
    day_partition_filter,
    to_warehouse_rows,
)
from tremorlake.sources.parquet import read_declared, read_drifted


def read_flat(
    spark: SparkSession, path: str, drifted: bool = False, swapped: bool = False
) -> DataFrame:
    """Read flat Parquet files. A missing column is an error.

    Args:
        drifted: The files may have schema drift (columns or types), so each is checked separately.
        swapped: The files come from the legacy loader, which swapped latitude and longitude.
    """
    flat_df = (read_drifted if drifted else read_declared)(spark, path, FLAT_SCHEMA)
    corrected_coordinates = {LATITUDE: col(LONGITUDE), LONGITUDE: col(LATITUDE)}
    return flat_df.withColumns(corrected_coordinates) if swapped else flat_df


def load_files(
    input_path: str,
    warehouse: Warehouse,
    quarantine_path: str,
    table: str | None = None,
    **read_options: bool,
) -> list[str]:
    """Append the flat files at `input_path`, and return the names of the yearly tables.

    The tables are published under `table`, if given. `read_options` are passed to `read_flat`.
    """
    append_rows(
        read_flat(warehouse.spark, input_path, **read_options),
        warehouse,
        quarantine_path,
    )
    return warehouse.publish(table) if table else []


def append_rows(flat_df: DataFrame, warehouse: Warehouse, quarantine_path: str) -> None:
    """Append flat rows without deduplicating. Rows with no event time are quarantined."""
    rows = to_warehouse_rows(quarantine_missing_time(flat_df, quarantine_path))
    warehouse.append(rows, warehouse.partitions_of(rows))


def append_monthly(flat_df: DataFrame, lake: Lake) -> None:
    """Append flat rows to the table partitioned by year and month, leaving regions untrimmed."""
    rows = to_warehouse_rows(flat_df, trim_region=False)
    rows = rows.withColumn("event_month", month("event_date"))
    lake.monthly.append(rows, lake.monthly.partitions_of(rows))


def reload_range(
    raw_df: DataFrame, warehouse: Warehouse, start: date, end: date
) -> None:
    """Overwrite the day partitions in [start, end), leaving other partitions' files untouched.

    New rows come from the raw batches whose window lies within the range, filtered to events
    inside their batch's window. Partitions with no such rows are cleared.
    """
    if start >= end:
        raise ValueError(f"The range from {start} to {end} is empty")
    rows = to_warehouse_rows(
        _filter_batches_in_range(raw_df, start, end).filter(
            in_window("properties_time")
        )
    )
    warehouse.replace(
        rows, day_partition_filter(start, end), sizes=warehouse.partitions_of(rows)
    )


def count_covered_days(raw_df: DataFrame, start: date, end: date) -> int:
    """Count the days in the range covered by a window that `reload_range` would use."""
    windows = (
        _filter_batches_in_range(raw_df, start, end)
        .select("window_start", "window_end")
        .distinct()
    )
    return windows.select(explode(window_days())).distinct().count()


def _filter_batches_in_range(raw_df: DataFrame, start: date, end: date) -> DataFrame:
    return raw_df.filter((col("window_start") >= start) & (col("window_end") <= end))

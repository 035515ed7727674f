"""Writes to the legacy warehouse while reports still depend on it, and migration off it.

The legacy schema mislabels the first GeoJSON coordinate (longitude) as latitude, and stores the
coordinates and `tz` as strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tremorlake.functions.numbers import decimal_text, parse_decimal, parse_whole
from tremorlake.operators.skew import salted_join
from tremorlake.schemas import (
    DEPTH,
    LATITUDE,
    LEGACY_TEXT_COLUMNS,
    LONGITUDE,
    STRING,
    WAREHOUSE_SCHEMA,
)
from tremorlake.sinks.table import Table
from tremorlake.sinks.warehouse import Warehouse, to_warehouse_rows, with_event_day


def to_legacy_layout(df: DataFrame) -> DataFrame:
    """Convert warehouse rows to the legacy schema."""
    return df.withColumns(
        {
            "tz": col("tz").cast(STRING),
            LATITUDE: decimal_text(LONGITUDE),
            LONGITUDE: decimal_text(LATITUDE),
            DEPTH: decimal_text(DEPTH),
        }
    )


def from_legacy_layout(legacy_df: DataFrame) -> DataFrame:
    """Parse legacy numeric strings and fix the swapped coordinates. Invalid strings become null."""
    corrections = {
        "tz": _parse_numeric_column("tz"),
        LATITUDE: _parse_numeric_column(LONGITUDE),
        LONGITUDE: _parse_numeric_column(LATITUDE),
        DEPTH: _parse_numeric_column(DEPTH),
    }
    return legacy_df.withColumns(corrections).select(*WAREHOUSE_SCHEMA.names)


def append_legacy(flat_df: DataFrame, legacy_warehouse: Warehouse) -> None:
    """Append flat rows to a legacy warehouse without modifying its existing files."""
    legacy_warehouse.append(to_legacy_layout(to_warehouse_rows(flat_df)))


def migrate(legacy_df: DataFrame, warehouse: Warehouse, report_path: str) -> Table:
    """Correct and deduplicate legacy rows, and write them to a new warehouse.

    Returns the report of values that could not be converted. The legacy table is not modified.
    """
    unconverted_df = unconverted_values(legacy_df)
    report = Table(
        warehouse.spark, report_path, unconverted_df.schema, ["column_name"], ["text"]
    )
    report.replace(unconverted_df, scope=lit(True))
    warehouse.replace(
        with_event_day(deduplicate_legacy_rows(from_legacy_layout(legacy_df)))
    )
    return report


def unconverted_values(legacy_df: DataFrame) -> DataFrame:
    """Return each unparseable value by column, with its row count and an example id."""
    parse_failures = [
        when(_parse_numeric_column(name).isNull(), col(name)).alias(name)
        for name in LEGACY_TEXT_COLUMNS
    ]
    return (
        legacy_df.select("id", *parse_failures)
        .unpivot("id", list(LEGACY_TEXT_COLUMNS), "column_name", "text")
        .filter(col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(count("*").alias("row_count"), F.min("id").alias("example_id"))
    )


def deduplicate_legacy_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates and older versions of each event.

    Distinct rows are kept if they tie for the latest `updated` or have a null id.
    """
    updated = struct("updated")
    latest_versions = (
        df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(updated).alias("_newest"), F.min(updated).alias("_oldest"))
        .filter(col("_newest") != col("_oldest"))
        .drop("_oldest")
    )
    return (
        salted_join(df, latest_versions, ["id"], "left")
        .filter(col("_newest").isNull() | (updated == col("_newest")))
        .select(*df.columns)
        .distinct()
    )


def _parse_numeric_column(column: str) -> Column:
    return parse_whole(column) if column == "tz" else parse_decimal(column)

"""Normalize event versions to the schema shared by all analyses.

A version has `id`, the properties without their prefix, `time_ms` and `updated_ms` in epoch
milliseconds, `latitude`, `longitude`, `depth`, `region` and `event_date`. Column pruning means
Spark reads and shuffles only the columns that an analysis uses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from tremorlake.functions.text import region_of
from tremorlake.functions.times import day_of
from tremorlake.operators.ranking import latest_per_key
from tremorlake.operators.reshape import strip_prefix
from tremorlake.schemas import (
    DEPTH,
    LATITUDE,
    LONGITUDE,
    PROPERTY_PREFIX,
    WAREHOUSE_SCHEMA,
)
from tremorlake.sinks.warehouse import to_warehouse_rows
from tremorlake.sources.features import flatten_features
from tremorlake.sources.inputs import read_input

# Seismic networks send this value when the magnitude is missing.
MAGNITUDE_SENTINEL = -9.99
PLAUSIBLE_MAGNITUDES = (-2, 10)
PLAUSIBLE_DEPTHS_KM = (-10, 800)

_COLUMN_ALIASES = {
    "time": "time_ms",
    "updated": "updated_ms",
    LATITUDE: "latitude",
    LONGITUDE: "longitude",
    DEPTH: "depth",
}


def to_versions(flat_df: DataFrame) -> DataFrame:
    """Convert flattened rows to event versions, preserving extra columns such as `batch_id`."""
    renamed_df = strip_prefix(flat_df, PROPERTY_PREFIX).withColumnsRenamed(
        _COLUMN_ALIASES
    )
    return renamed_df.withColumns(
        {"region": region_of("place"), "event_date": day_of("time_ms")}
    )


def messages_to_versions(messages_df: DataFrame) -> DataFrame:
    """Convert messages to event versions, preserving `update_id` and `received_at`."""
    return to_versions(flatten_features(messages_df))


def get_current_events(raw_df: DataFrame) -> DataFrame:
    """Return the latest raw version per id by update time, breaking ties by highest `batch_id`."""
    return latest_per_key(to_versions(raw_df), ["id"], ["updated_ms", "batch_id"])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current events from a directory of input tables."""
    return get_current_events(read_input(spark, data_dir, "raw_quakes"))


def get_latest_warehouse_events(raw_df: DataFrame) -> DataFrame:
    """Return the latest row per id in the warehouse schema, with its `stored_rows` count."""
    latest_row = max_by(struct(*WAREHOUSE_SCHEMA.names), struct("updated", "batch_id"))
    return (
        to_warehouse_rows(raw_df)
        .groupBy("id")
        .agg(latest_row.alias("newest"), count("*").alias("stored_rows"))
        .select("newest.*", "stored_rows")
    )


def is_withdrawn() -> Column:
    """Return a predicate that is true when a version withdraws its event. Never null."""
    return col("status").eqNullSafe("deleted")

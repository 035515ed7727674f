"""Standalone queries that apply each reshaping step of a load to a full input table."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import in_window
from tremorlake.ingest.legacy import to_legacy_layout
from tremorlake.operators import reshape
from tremorlake.schemas import (
    FLAT_SCHEMA,
    LEGACY_WAREHOUSE_SCHEMA,
    POSITION_SCHEMA,
    PROPERTY_PREFIX,
    WAREHOUSE_SCHEMA,
)
from tremorlake.sinks.warehouse import to_warehouse_rows
from tremorlake.sources import features, feed
from tremorlake.sources.inputs import read_input

_FEATURE_KEY = ("response_id", "feature_no", "id")


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose event time falls within their load window (end exclusive)."""
    filtered = read_input(spark, data_dir, "raw_quakes").filter(
        in_window("properties_time")
    )
    return filtered.select(
        "batch_id", "id", "window_start", "window_end", "properties_time"
    )


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature of every usable document."""
    return _read_features(spark, data_dir).select(*_FEATURE_KEY, "type")


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature with its document's six metadata fields."""
    return reshape.flatten_structs(
        _read_features(spark, data_dir).select(*_FEATURE_KEY, "metadata")
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's nested properties into columns, preserving their types."""
    messages = read_input(spark, data_dir, "quake_updates")
    return reshape.flatten_structs(messages.select("update_id", "id", "properties"))


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message's coordinate array into latitude, longitude and depth."""
    flattened = features.flatten_features(read_input(spark, data_dir, "quake_updates"))
    return flattened.select("update_id", *POSITION_SCHEMA.names)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feature's geometry and metadata, dropping the original nested columns."""
    nested = _read_features(spark, data_dir).select(
        *_FEATURE_KEY, "geometry", "metadata"
    )
    return features.flatten_features(nested)


def add_datetime_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a datetime column for each epoch column in the flattened raw rows."""
    return reshape.add_datetime_columns(
        _read_flat_events(spark, data_dir), features.EPOCH_COLUMNS
    )


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the property prefix from the flattened raw columns; `type` is the event type."""
    return reshape.strip_prefix(_read_flat_events(spark, data_dir), PROPERTY_PREFIX)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the flattened raw rows onto the 31-column warehouse schema."""
    return reshape.conform_to_schema(
        to_warehouse_rows(_read_flat_events(spark, data_dir)), WAREHOUSE_SCHEMA
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the flattened raw rows to the legacy warehouse schema."""
    df = to_legacy_layout(to_warehouse_rows(_read_flat_events(spark, data_dir)))
    return reshape.conform_to_schema(df, LEGACY_WAREHOUSE_SCHEMA)


def _read_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_quakes").select(*FLAT_SCHEMA.names)


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = feed.get_usable_documents(read_input(spark, data_dir, "feed_responses"))
    return features.explode_features(documents, ["response_id"])

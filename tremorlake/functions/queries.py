"""Queries that each apply one of the load's scalar conversions to a full input table."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.text import region_of
from tremorlake.functions.times import from_epoch_ms
from tremorlake.sources import features
from tremorlake.sources.inputs import read_input


def nullable_int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both count columns to nullable integers, skipping messages with fractional counts."""
    flat_df = features.flatten_features(read_input(spark, data_dir, "quake_updates"))
    cast_df = features.cast_counts_to_integers(
        flat_df.filter(~features.has_fractional_count())
    )
    return cast_df.select("update_id", *features.COUNT_COLUMNS)


def epoch_ms_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's event time and last update time to UTC timestamps."""
    timestamps = (
        from_epoch_ms(name).alias(name)
        for name in ("properties_time", "properties_updated")
    )
    return read_input(spark, data_dir, "raw_quakes").select(
        "batch_id", "id", *timestamps
    )


def extract_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region from each raw row."""
    return _read_regions(spark, data_dir, trim=True)


def extract_region_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region from each raw row, preserving surrounding whitespace."""
    return _read_regions(spark, data_dir, trim=False)


def _read_regions(spark: SparkSession, data_dir: str, trim: bool) -> DataFrame:
    region = region_of("properties_place", trim).alias("region")
    raw_df = read_input(spark, data_dir, "raw_quakes")
    return raw_df.select("batch_id", "id", "properties_place", region)

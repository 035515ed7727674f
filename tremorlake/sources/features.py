"""Flatten feed documents and messages into one row per event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from tremorlake.functions.numbers import is_fractional, whole_number
from tremorlake.functions.times import in_window
from tremorlake.operators.reshape import flatten_structs, split_array
from tremorlake.schemas import DEPTH, LATITUDE, LONGITUDE

COUNT_COLUMNS = ("properties_felt", "properties_nst")
EPOCH_COLUMNS = ("metadata_generated", "properties_time", "properties_updated")

# The coordinate order of a GeoJSON position (RFC 7946, section 3.1.1).
COORDINATE_ORDER = (LONGITUDE, LATITUDE, DEPTH)

MISSING_TIME = "missing_time"
FRACTIONAL_COUNT = "fractional"
OUTSIDE_WINDOW = "outside_window"
REJECTION_REASONS = (MISSING_TIME, FRACTIONAL_COUNT, OUTSIDE_WINDOW)


def explode_features(
    documents_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per feature, with its 1-based position and its document's metadata."""
    exploded_df = documents_df.select(
        *passthrough_columns,
        "document.metadata",
        posexplode("document.features").alias("position", "feature")
    )
    feature_no = (col("position") + 1).alias("feature_no")
    return exploded_df.select(*passthrough_columns, feature_no, "feature.*", "metadata")


def flatten_features(features_df: DataFrame) -> DataFrame:
    """Flatten nested features into top-level columns. The two count columns remain doubles."""
    return split_array(
        flatten_structs(features_df), "geometry_coordinates", COORDINATE_ORDER
    )


def has_fractional_count() -> Column:
    """Check whether a flattened feature has a fractional felt report count or station count."""
    is_felt_fractional, is_nst_fractional = map(is_fractional, COUNT_COLUMNS)
    return is_felt_fractional | is_nst_fractional


def cast_counts_to_integers(flat_df: DataFrame) -> DataFrame:
    """Cast the count columns to integers. Filter out fractional counts first, or the job fails."""
    return flat_df.withColumns({name: whole_number(name) for name in COUNT_COLUMNS})


def rejection_reason() -> Column:
    """Return the first reason to reject a flattened feature from its window, or null if it is valid."""
    return (
        when(col("properties_time").isNull(), MISSING_TIME)
        .when(has_fractional_count(), FRACTIONAL_COUNT)
        .when(~in_window("properties_time"), OUTSIDE_WINDOW)
    )

"""Aggregate and sample epicenters for map visualizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tremorlake.functions.geo import grid_cell, is_valid_coordinate
from tremorlake.operators.ranking import top_per_group
from tremorlake.reports.activity import magnitude_class
from tremorlake.schemas import INT
from tremorlake.workspace import materialize

# Cell sizes in degrees. Each is a power of two, so the finest cells nest exactly in the others.
ZOOM_LEVELS = (8.0, 1.0, 0.125)


def map_grid(events: DataFrame) -> DataFrame:
    """Return the event count and strongest event for each grid cell at every zoom level."""
    min_cell_degrees = min(ZOOM_LEVELS)
    mag = col("mag")
    sort_key = when(mag.isNotNull(), struct((-mag).alias("weakness"), "id", "mag"))
    cells_df = (
        events.filter(is_valid_coordinate())
        .withColumns(grid_cell(min_cell_degrees))
        .groupBy("cell_x", "cell_y")
        .agg(count("*").alias("events"), F.min(sort_key).alias("strongest"))
    )
    rescaled_cell_cols = {
        axis: floor(col(axis) * min_cell_degrees / col("cell_degrees")).cast(INT)
        for axis in ("cell_x", "cell_y")
    }
    return (
        cells_df.withColumn("cell_degrees", explode(lit(list(ZOOM_LEVELS))))
        .withColumns(rescaled_cell_cols)
        .groupBy("cell_degrees", "cell_x", "cell_y")
        .agg(
            F.sum("events").alias("events"),
            F.min("strongest")["mag"].alias("max_mag"),
            F.min("strongest")["id"].alias("strongest_id"),
        )
    )


def stratified_sample(
    events: DataFrame, max_per_class: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `max_per_class` events per integer magnitude class, with sampling weights.

    Sampling uses a hash of the id, so it is deterministic regardless of row order or task retries.
    """
    valid_df = materialize(
        events.filter(col("mag").isNotNull() & is_valid_coordinate()).select(
            "id", magnitude_class().alias("mag_class"), "mag", "latitude", "longitude"
        )
    )
    class_size = count("*")
    weights_df = valid_df.groupBy("mag_class").agg(
        (class_size / least(class_size, lit(max_per_class))).alias("weight")
    )
    hashed_df = valid_df.withColumn("ticket", xxhash64("id", lit(seed)))
    sampled_df = top_per_group(
        hashed_df, ["mag_class"], ["ticket", "id"], max_per_class
    )
    return sampled_df.join(weights_df, "mag_class").select(*valid_df.columns, "weight")

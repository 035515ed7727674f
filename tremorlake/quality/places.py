"""Location checks for inconsistent region names and swapped coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, substring_index, when

from tremorlake.functions.geo import grid_cell, is_valid_coordinate
from tremorlake.functions.text import folded, locality_of, region_of
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import materialize


def find_region_spelling_variants(raw: DataFrame) -> DataFrame:
    """Find region names differing only in case or Unicode form, with their most common spelling."""
    spellings = materialize(
        raw.groupBy(region_of("properties_place").alias("region"))
        .agg(count("*").alias("row_count"))
        .filter(col("region") != "")
        .withColumn("folded", folded("region"))
    )
    variant_groups = (
        spellings.groupBy("folded")
        .agg(
            _most_frequent("region").alias("usual_spelling"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return spellings.join(variant_groups, "folded").select(
        "region", "folded", "row_count", "usual_spelling"
    )


def find_region_aliases(raw: DataFrame) -> DataFrame:
    """Find region names that are aliases of another region, such as abbreviations.

    Each town is mapped to its most frequent region name. A name is an alias if more than half of
    its rows have towns that map to the same other region.
    """
    locality = col("locality")
    row_count = col("row_count")
    town_counts = materialize(
        raw.select(locality_of("properties_place").alias("locality"))
        .filter(locality.contains(","))
        .groupBy(
            substring_index(locality, ",", 1).alias("town"),
            region_of(locality).alias("region"),
        )
        .agg(count("*").alias("row_count"))
        .filter(col("region") != "")
    )
    top_regions = town_counts.groupBy("town").agg(
        _most_frequent("region").alias("usual_name")
    )
    return (
        salted_join(town_counts, top_regions, ["town"])
        .groupBy("region", "usual_name")
        .agg(F.sum(row_count).alias("row_count"))
        .groupBy("region")
        .agg(
            _most_frequent("usual_name").alias("usual_name"),
            F.sum(row_count).alias("row_count"),
            (F.max(row_count) / F.sum(row_count)).alias("agreement"),
        )
        .filter((col("usual_name") != col("region")) & (col("agreement") > 0.5))
    )


def find_swapped_coordinates(
    events: DataFrame, cell_degrees: float = 4, min_events: int = 3
) -> DataFrame:
    """Find events whose latitude and longitude were probably swapped.

    An event is flagged if swapping its coordinates moves it to a grid cell with at least
    `min_events` events from its region, and at least ten times as many as its current cell.
    The current count is zero when the coordinates are invalid.
    """

    def to_grid_cell(latitude: str, longitude: str) -> Column:
        axes = grid_cell(cell_degrees, latitude, longitude)
        cell = struct(*(value.alias(name) for name, value in axes.items()))
        return when(is_valid_coordinate(latitude, longitude), cell)

    event_cells = materialize(
        events.filter(col("region") != "").select(
            "id",
            "region",
            "latitude",
            "longitude",
            to_grid_cell("latitude", "longitude").alias("here"),
            to_grid_cell("longitude", "latitude").alias("there"),
        )
    )
    cell_counts = event_cells.groupBy("region", "here").count()
    dense_cells = cell_counts.filter(col("count") >= min_events).toDF(
        "region", "there", "events_there"
    )
    candidates = salted_join(event_cells, dense_cells, ["region", "there"])
    current_cell_counts = cell_counts.toDF("region", "here", "events_here")
    return (
        salted_join(candidates, current_cell_counts, ["region", "here"], "left")
        .fillna({"events_here": 0})
        .filter(col("events_there") >= 10 * col("events_here"))
        .select("id", "region", "latitude", "longitude", "events_here", "events_there")
    )


def _most_frequent(column: str) -> Column:
    """Return the value with the highest `row_count`, breaking ties by ascending value."""
    return min_by(column, struct(-col("row_count"), column))

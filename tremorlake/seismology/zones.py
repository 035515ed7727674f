"""Derive seismic zones from epicenter coordinates, without using place names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
)

from tremorlake.functions.geo import grid_cell, is_valid_coordinate
from tremorlake.operators.components import connected_components
from tremorlake.schemas import BIGINT
from tremorlake.workspace import materialize

# East and the three cells to the north. Edges are undirected, so the other four are implied.
_NEIGHBOR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def find_seismic_zones(events: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Cluster active grid cells that share a side or corner, including across the antimeridian.

    A cell is active if its event count is at least the mean over non-empty cells. A zone is
    identified by its southernmost, then westernmost cell. After the first aggregation, every step
    is bounded by the grid size.
    """
    num_columns = 360 * cells_per_degree

    def build_cell_id(east: int = 0, north: int = 0) -> Column:
        row = (col("cell_y") + north).cast(BIGINT)
        return row * num_columns + pmod(col("cell_x") + east, lit(num_columns))

    cell_counts = (
        events.filter(is_valid_coordinate())
        .withColumns(grid_cell(1 / cells_per_degree))
        .groupBy("cell_x", "cell_y")
        .agg(count("*").alias("events"))
    )
    mean_count = cell_counts.agg(avg("events")).scalar()
    active_cells = materialize(
        cell_counts.filter(col("events") >= mean_count).withColumn(
            "node", build_cell_id()
        )
    )

    edges = active_cells.select(
        "node",
        explode(array(*(build_cell_id(*offset) for offset in _NEIGHBOR_OFFSETS))).alias(
            "neighbor"
        ),
    ).join(active_cells.select(col("node").alias("neighbor")), "neighbor", "left_semi")
    labeled_cells = materialize(
        active_cells.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    min_cell = F.min(struct("cell_y", "cell_x"))
    zones = labeled_cells.groupBy("component").agg(
        min_cell["cell_x"].alias("zone_x"),
        min_cell["cell_y"].alias("zone_y"),
        count("*").alias("zone_cells"),
        F.sum("events").alias("zone_events"),
    )
    return labeled_cells.join(zones, "component").drop("component", "node")

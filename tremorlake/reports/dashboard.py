"""Build the dashboard data as one long-format table, with a `tile` value for each chart.

The `headline` tile holds the totals. `day`, `month`, `region`, `network`, `event_type`, `magnitude`
and `depth` have one row per dimension value, identified by `label`. `map` has one row per grid
cell, labelled with the latitude and longitude of its south-west corner. `strongest` has one row per
event. Events with a missing dimension value are grouped under a null label.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    lower,
    map_from_arrays,
    try_divide,
    when,
    xxhash64,
)

from tremorlake.catalog.events import (
    PLAUSIBLE_DEPTHS_KM,
    PLAUSIBLE_MAGNITUDES,
    is_withdrawn,
)
from tremorlake.files import Location
from tremorlake.functions.geo import grid_cell, is_valid_coordinate
from tremorlake.functions.times import month_start
from tremorlake.operators.ranking import latest_per_key, top_per_group
from tremorlake.reports.activity import STRONG_MAGNITUDE, depth_band, magnitude_class
from tremorlake.schemas import (
    BIGINT,
    DATE,
    DEPTH,
    DOUBLE,
    LATITUDE,
    LONGITUDE,
    STRING,
    TIMESTAMP,
    WAREHOUSE_SCHEMA,
    record,
)
from tremorlake.workspace import staged

MAP_CELL_DEGREES = 1
STRONGEST_EVENTS = 20

_REFRESH_PREFIX = "refresh-"
_TILE_KEY = ("tile", "label")
_COUNT_COLUMNS = ("events", "strong_events", "tsunami_events", "felt_reports")
_MEAN_COLUMNS = ("mag", "depth", "latitude", "longitude")

TILES_SCHEMA = record(
    dict.fromkeys(("tile", "period", "label"), STRING),
    dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    dict.fromkeys(
        ("mean_mag", "max_mag", "mean_depth", "latitude", "longitude"), DOUBLE
    ),
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
)


class Dashboard:
    """Versioned snapshots of the dashboard data.

    Each refresh writes to a new directory and adds a commit marker on completion. Readers therefore
    always see a consistent snapshot, and a failed refresh leaves the previous one available.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Location(spark, root)

    def refresh(self, warehouse_df: DataFrame) -> None:
        """Compute all tiles from a single warehouse scan and publish them as a new snapshot."""
        snapshot_dir = (
            self.root / f"{_REFRESH_PREFIX}{self.root.next_number(_REFRESH_PREFIX)}"
        )
        with staged(prepare_chart_events(warehouse_df)) as events:
            build_tiles(events).write.partitionBy("tile").parquet(snapshot_dir.uri)
        (snapshot_dir / "_PUBLISHED").create_text("")

    def read(self) -> DataFrame:
        """Read the tiles from the latest published snapshot."""
        for version in reversed(self.root.numbers(_REFRESH_PREFIX)):
            snapshot_dir = self.root / f"{_REFRESH_PREFIX}{version}"
            if (snapshot_dir / "_PUBLISHED").exists():
                return (
                    self.root.spark.read.schema(TILES_SCHEMA)
                    .parquet(snapshot_dir.uri)
                    .select(*TILES_SCHEMA.names)
                )
        raise FileNotFoundError(f"No refresh has been published in {self.root.uri}")


def prepare_chart_events(warehouse_df: DataFrame) -> DataFrame:
    """Deduplicate events, drop withdrawn ones, and set sentinel and out-of-range values to null.

    Appends leave duplicates and stale versions. Rows without an id are keyed by a content hash.
    """
    content_hash = xxhash64(*WAREHOUSE_SCHEMA.names)
    keyed_df = warehouse_df.withColumns(
        {"content": content_hash, "stand_in": when(col("id").isNull(), content_hash)}
    )
    has_valid_coordinates = is_valid_coordinate(LATITUDE, LONGITUDE)
    mag, depth = col("mag"), col(DEPTH)
    passthrough_cols = (
        "id",
        "content",
        "time",
        "place",
        "region",
        "net",
        "type",
        "felt",
        "tsunami",
    )
    return (
        latest_per_key(keyed_df, ["id", "stand_in"], ["updated", "content"])
        .filter(~is_withdrawn())
        .select(
            *passthrough_cols,
            F.year(col("time").cast(DATE)).alias("event_year"),
            when(mag.between(*PLAUSIBLE_MAGNITUDES), mag).alias("mag"),
            when(depth.between(*PLAUSIBLE_DEPTHS_KM), depth).alias("depth"),
            when(has_valid_coordinates, col(LATITUDE)).alias("latitude"),
            when(has_valid_coordinates, col(LONGITUDE)).alias("longitude"),
        )
    )


def build_tiles(events: DataFrame) -> DataFrame:
    """Aggregate metrics by tile, label and `period` (a year, `undated` or `all`).

    Every tile except `strongest` counts each event once, so its totals match the `headline` tile.
    """
    labelled_df = events.select("*", explode(_tile_labels()).alias(*_TILE_KEY))
    metrics_df = _aggregate_tile_metrics(_explode_periods(_yearly_sums(labelled_df)))

    magnitude_order = [desc("mag"), "time", "content"]
    top_events_df = top_per_group(
        events.filter(col("mag").isNotNull()),
        ["event_year"],
        magnitude_order,
        STRONGEST_EVENTS,
    )
    label = concat_ws(": ", coalesce("id", F.hex("content")), "place")
    per_event_df = _yearly_sums(
        top_events_df.withColumns({"tile": lit("strongest"), "label": label})
    )
    strongest_df = top_per_group(
        _aggregate_tile_metrics(_explode_periods(per_event_df)),
        ["period"],
        [desc("max_mag"), "first_time", "label"],
        STRONGEST_EVENTS,
    )
    return metrics_df.unionByName(strongest_df.drop("rank_no"))


def _tile_labels() -> Column:
    """Build a map column from each aggregate tile's name to the event's label in that tile."""
    cell = grid_cell(MAP_CELL_DEGREES)
    cell_label = concat_ws(
        ",", *(cell[axis] * MAP_CELL_DEGREES for axis in ("cell_y", "cell_x"))
    )
    labels = {
        "headline": lit("all events"),
        "day": col("time").cast(DATE),
        "month": month_start("time"),
        "region": col("region"),
        "network": col("net"),
        "event_type": lower("type"),
        "magnitude": magnitude_class(),
        "depth": depth_band(),
        "map": when(col("latitude").isNotNull(), cell_label),
    }
    label_values = array(*(label.cast(STRING) for label in labels.values()))
    return map_from_arrays(lit(list(labels)), label_values)


def _yearly_sums(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy(*_TILE_KEY, "event_year").agg(
        count("*").alias("events"),
        count_if(col("mag") >= STRONG_MAGNITUDE).alias("strong_events"),
        count_if(col("tsunami") == 1).alias("tsunami_events"),
        F.sum(greatest("felt", lit(0))).alias("felt_reports"),
        F.max("mag").alias("max_mag"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        *(F.sum(name).alias(f"sum_{name}") for name in _MEAN_COLUMNS),
        *(count(name).alias(f"count_{name}") for name in _MEAN_COLUMNS),
    )


def _explode_periods(yearly_df: DataFrame) -> DataFrame:
    year = coalesce(col("event_year").cast(STRING), lit("undated"))
    return yearly_df.withColumn("period", explode(array(year, lit("all"))))


def _aggregate_tile_metrics(partial_agg_df: DataFrame) -> DataFrame:
    def mean(name: str) -> Column:
        return try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))

    # Mean coordinates are only meaningful for events that are geographically close.
    is_spatial_tile = col("tile").isin("map", "strongest")
    return partial_agg_df.groupBy("tile", "period", "label").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        mean("mag").alias("mean_mag"),
        F.max("max_mag").alias("max_mag"),
        mean("depth").alias("mean_depth"),
        when(is_spatial_tile, mean("latitude")).alias("latitude"),
        when(is_spatial_tile, mean("longitude")).alias("longitude"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )

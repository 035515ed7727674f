"""Per-region time series analyses: inter-event times and activity spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from tremorlake.functions.geo import distance_km, is_valid_coordinate
from tremorlake.operators.ordered import ordered_scan


def compute_inter_event_times(events: DataFrame) -> DataFrame:
    """Compute the time and distance from each event to the previous event in its region."""
    position = when(is_valid_coordinate(), struct("latitude", "longitude"))
    valid_events = events.dropna(subset=["region", "time_ms"]).select(
        "id", "region", "time_ms", position.alias("position")
    )
    lag_columns = {"before": struct("id", "time_ms", "position")}
    return ordered_scan(
        valid_events, ["region"], ["time_ms", "id"], previous=lag_columns
    ).select(
        "id",
        "region",
        col("before.id").alias("previous_id"),
        (col("time_ms") - col("before.time_ms")).alias("wait_ms"),
        distance_km(col("before.position"), col("position")).alias("distance_km"),
    )


def detect_activity_spikes(
    events: DataFrame, baseline_days: int = 30, factor: int = 5, min_events: int = 5
) -> DataFrame:
    """Find days when a region's event count is at least `factor` times its trailing daily mean."""
    baseline_window = (
        Window.partitionBy("region")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    scaled_count = col("events") * baseline_days
    return (
        events.dropna(subset=["region", "event_date"])
        .groupBy("region", "event_date")
        .agg(count("*").alias("events"))
        .withColumn(
            "prior_events", coalesce(F.sum("events").over(baseline_window), lit(0))
        )
        .filter(
            (col("events") >= min_events)
            & (scaled_count >= factor * col("prior_events"))
        )
        .withColumn("ratio", try_divide(scaled_count, "prior_events"))
    )

"""Magnitude distributions and seismic energy release per region.

Events are pre-aggregated by bin or day, so each region's window partition has a bounded number of
rows regardless of its event count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    lower,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
)

from tremorlake.catalog.events import PLAUSIBLE_MAGNITUDES

CURVE_BIN_WIDTH = 0.5
FIT_BINS_PER_UNIT = 10


def compute_magnitude_frequency(events: DataFrame) -> DataFrame:
    """Count earthquakes in, and at or above, each half-magnitude bin of a region's full range."""
    descending_window = Window.partitionBy("region").orderBy(desc("bin"))
    return (
        _count_earthquakes_per_bin(events, floor(col("mag") / CURVE_BIN_WIDTH))
        .groupBy("region")
        .agg(
            map_from_entries(collect_list(struct("bin", "events"))).alias("by_bin"),
            sequence(F.min("bin"), F.max("bin")).alias("bins"),
        )
        .withColumn("bin", explode("bins"))
        .withColumn("events", coalesce(try_element_at("by_bin", "bin"), lit(0)))
        .select(
            "region",
            (col("bin") * CURVE_BIN_WIDTH).alias("mag_bin"),
            "events",
            F.sum("events").over(descending_window).alias("at_or_above"),
        )
    )


def estimate_b_values(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Estimate each region's magnitude of completeness and Gutenberg-Richter b-value.

    Completeness is the most frequent magnitude (the maximum curvature method). The b-value is Aki's
    maximum likelihood estimate from the earthquakes at or above it, corrected by half a bin.
    """
    bin_counts = _count_earthquakes_per_bin(
        events, floor(col("mag") * FIT_BINS_PER_UNIT + 0.5)
    )
    peak_bin = min_by("bin", struct(-col("events"), "bin")).over(
        Window.partitionBy("region")
    )
    mean_bin = F.sum(col("bin") * col("events")) / F.sum("events")
    b_value = FIT_BINS_PER_UNIT / (math.log(10) * (mean_bin - col("peak") + 0.5))
    return (
        bin_counts.withColumn("peak", peak_bin)
        .filter(col("bin") >= col("peak"))
        .groupBy("region", "peak")
        .agg(
            (col("peak") / FIT_BINS_PER_UNIT).alias("completeness_mag"),
            F.sum("events").alias("complete_events"),
            b_value.alias("b_value"),
        )
        .filter(col("complete_events") >= min_events)
        .drop("peak")
    )


def cumulative_energy(events: DataFrame) -> DataFrame:
    """Compute each region's daily and cumulative radiated energy in joules (Gutenberg-Richter)."""
    joules = F.pow(lit(10.0), 1.5 * col("mag") + 4.8)
    region_window = Window.partitionBy("region")
    return (
        events.dropna(subset=["region", "event_date"])
        .filter(col("mag").between(*PLAUSIBLE_MAGNITUDES))
        .groupBy("region", "event_date")
        .agg(F.sum(joules).alias("energy"))
        .withColumn(
            "cumulative_energy",
            F.sum("energy").over(region_window.orderBy("event_date")),
        )
        .withColumn(
            "released_share",
            col("cumulative_energy") / F.max("cumulative_energy").over(region_window),
        )
    )


def _count_earthquakes_per_bin(events: DataFrame, bin_index: Column) -> DataFrame:
    return (
        events.filter(col("region").isNotNull() & (lower("type") == "earthquake"))
        .filter(col("mag").between(*PLAUSIBLE_MAGNITUDES))
        .groupBy("region", bin_index.alias("bin"))
        .agg(count("*").alias("events"))
    )

"""Reports comparing seismic networks by solution quality and contributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lower,
    stddev,
    struct,
    try_divide,
    when,
    year,
)

from tremorlake.catalog.events import PLAUSIBLE_MAGNITUDES, messages_to_versions
from tremorlake.functions.text import list_entries
from tremorlake.operators.medians import describe_measures
from tremorlake.operators.pairs import explode_pairs
from tremorlake.workspace import materialize


def network_quality(events: DataFrame) -> DataFrame:
    """Compute the reviewed share and exact medians of quality measures per network and year.

    `lag_ms` is the time from an event to its last revision.
    """
    lag_ms = col("updated_ms") - col("time_ms")
    measures_df = events.filter(col("time_ms").isNotNull()).withColumns(
        {
            "event_year": year("event_date"),
            "reviewed": lower("status").eqNullSafe("reviewed"),
            "lag_ms": when(lag_ms >= 0, lag_ms),
        }
    )
    measure_cols = ("gap", "rms", "nst", "lag_ms")
    return describe_measures(
        measures_df, ["net", "event_year"], ["reviewed", *measure_cols]
    ).select(
        "net",
        "event_year",
        col("count_reviewed").alias("events"),
        col("mean_reviewed").alias("reviewed_share"),
        *(f"median_{name}" for name in measure_cols),
    )


def magnitude_bias(messages: DataFrame) -> DataFrame:
    """Summarize the change from first automatic to last reviewed magnitude for each network.

    Each event is attributed to the network of its first automatic solution. A mean far from 0
    indicates that the network's early alerts systematically over- or underestimate magnitude.
    """
    status = lower("status")
    solution = struct("updated_ms", "update_id", "mag", "net")
    mag_delta = col("reviewed.mag") - col("automatic.mag")
    return (
        messages_to_versions(messages)
        .dropna(subset=["id", "updated_ms"])
        .filter(col("mag").between(*PLAUSIBLE_MAGNITUDES))
        .groupBy("id")
        .agg(
            F.min(when(status == "automatic", solution)).alias("automatic"),
            F.max(when(status == "reviewed", solution)).alias("reviewed"),
        )
        .filter(mag_delta.isNotNull())
        .groupBy("automatic.net")
        .agg(
            count("*").alias("events"),
            avg(mag_delta).alias("mean_shift"),
            stddev(mag_delta).alias("stddev_shift"),
            F.max(F.abs(mag_delta)).alias("largest_shift"),
        )
    )


def product_coverage(events: DataFrame) -> DataFrame:
    """Compute the count and share of each network's events that include each product."""
    # Wrap the join key in a struct so that a null network still matches its total.
    list_counts_df = _count_distinct_lists(
        events.withColumn("network", struct("net")), "types", "network"
    )
    totals_df = list_counts_df.groupBy("network").agg(F.sum("events").alias("total"))
    return (
        list_counts_df.withColumn("product", explode("entries"))
        .groupBy("network", "product")
        .agg(F.sum("events").alias("events"))
        .join(totals_df, "network")
        .select(
            "network.net",
            "product",
            "events",
            try_divide("events", "total").alias("share"),
        )
    )


def contributor_pairs(events: DataFrame) -> DataFrame:
    """Compute the shared event count and Jaccard similarity for pairs of contributing networks."""
    list_counts_df = _count_distinct_lists(events, "sources")
    totals_df = (
        list_counts_df.withColumn("source", explode("entries"))
        .groupBy("source")
        .agg(F.sum("events").alias("events"))
    )
    union_size = col("events_a") + col("events_b") - col("shared_events")
    return (
        explode_pairs(list_counts_df, "entries")
        .groupBy(col("first").alias("source_a"), col("second").alias("source_b"))
        .agg(F.sum("events").alias("shared_events"))
        .join(totals_df.toDF("source_a", "events_a"), "source_a")
        .join(totals_df.toDF("source_b", "events_b"), "source_b")
        .withColumn("overlap", col("shared_events") / union_size)
        .select("source_a", "source_b", "shared_events", "overlap")
    )


def _count_distinct_lists(
    events: DataFrame, list_col: str, *group_cols: str
) -> DataFrame:
    """Count events per set of lowercase `entries`, pre-aggregating to avoid repeated parsing."""
    return materialize(
        events.groupBy(*group_cols, list_col)
        .count()
        .groupBy(*group_cols, list_entries(lower(list_col)).alias("entries"))
        .agg(F.sum("count").alias("events"))
    )

"""Identify aftershocks using fixed time and distance windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
)

from tremorlake.functions.times import DAY_MS, HOUR_MS
from tremorlake.operators.boxes import PartnerRange, as_points
from tremorlake.operators.forest import trace_roots
from tremorlake.operators.neighbors import count_partners, latest_partners
from tremorlake.operators.skew import salted_join


def count_aftershocks(
    events: DataFrame, min_mag: float = 6, radius_km: float = 100, window_days: int = 30
) -> DataFrame:
    """Count nearby weaker events after each mainshock. An event may count toward several."""
    first_day_count = col("counts")[0]
    later_count = col("counts")[1]
    return _count_aftershocks_by_lag(
        events, min_mag, radius_km, edges_hours=(0, 24, 24 * window_days)
    ).select(
        "id",
        "mag",
        (first_day_count + later_count).alias("aftershocks"),
        first_day_count.alias("first_day"),
        "max_aftershock_mag",
    )


def compute_aftershock_decay(
    events: DataFrame,
    min_mag: float = 6,
    radius_km: float = 100,
    edges_hours: Sequence[int] = (0, 1, 6, 24, 96, 240, 720),
) -> DataFrame:
    """Compute the aftershock rate by time lag bin and integer mainshock magnitude class.

    By Omori's law, `daily_rate` (aftershocks per mainshock per day) decays roughly as 1 / time.
    """
    bin_edges = lit(list(edges_hours))
    bin_index = col("band")
    bin_width_days = (bin_edges[bin_index + 1] - bin_edges[bin_index]) / 24
    return (
        _count_aftershocks_by_lag(events, min_mag, radius_km, edges_hours)
        .select("mag", posexplode("counts").alias("band", "aftershocks"))
        .groupBy(
            floor("mag").cast("int").alias("mag_class"),
            bin_edges[bin_index].alias("after_hours"),
            bin_edges[bin_index + 1].alias("until_hours"),
        )
        .agg(
            count("*").alias("strong_events"),
            F.sum("aftershocks").alias("aftershocks"),
            (avg("aftershocks") / bin_width_days).alias("daily_rate"),
        )
    )


def build_aftershock_trees(
    events: DataFrame, min_mag: float = 4, radius_km: float = 50, window_days: int = 7
) -> DataFrame:
    """Assign each event its mainshock (`root_id`) and its depth in the tree (`generation`).

    An event's parent is the latest stronger event of at least `min_mag` within `radius_km` in the
    preceding `window_days`. Generation 0 events form the declustered catalog.
    """
    points_df = as_points(events, grade="mag")
    can_trigger = col("grade") >= min_mag
    search_range = PartnerRange(
        radius_km, edges_ms=(-window_days * DAY_MS, 0), grade="higher"
    )
    parents_df = latest_partners(
        points_df, points_df.filter(can_trigger), search_range
    ).select("id", "grade", col("partner_id").alias("parent_id"))
    # Only events that can trigger may be internal nodes; join the many weak leaf events afterwards.
    internal_df = parents_df.filter(can_trigger & col("parent_id").isNotNull())
    roots_df = trace_roots(internal_df.select("id", "parent_id")).withColumnRenamed(
        "node", "parent_id"
    )
    depth_increment = col("parent_id").isNotNull().cast("int")
    return salted_join(parents_df, roots_df, ["parent_id"], "left").select(
        "id",
        "parent_id",
        coalesce("root", "parent_id", "id").alias("root_id"),
        (coalesce("depth", lit(0)) + depth_increment).alias("generation"),
    )


def _count_aftershocks_by_lag(
    events: DataFrame, min_mag: float, radius_km: float, edges_hours: Sequence[int]
) -> DataFrame:
    """Return each mainshock with its aftershock `counts` per (start, end] time lag bin."""
    points_df = as_points(events, grade="mag")
    mainshocks_df = points_df.filter(col("grade") >= min_mag)
    search_range = PartnerRange(
        radius_km, tuple(hours * HOUR_MS + 1 for hours in edges_hours), grade="lower"
    )
    return mainshocks_df.join(
        count_partners(mainshocks_df, points_df, search_range), "id", "left"
    ).select(
        "id",
        col("grade").alias("mag"),
        coalesce("partners", array_repeat(lit(0), len(search_range.bands))).alias(
            "counts"
        ),
        col("top_grade").alias("max_aftershock_mag"),
    )

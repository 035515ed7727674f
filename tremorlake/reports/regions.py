"""Reports comparing regions by event count, strongest events and impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    when,
    year,
)

from tremorlake.functions.text import region_of
from tremorlake.functions.times import from_epoch_ms
from tremorlake.operators.ranking import top_per_group, top_rows
from tremorlake.schemas import INT
from tremorlake.sources.feed import get_latest_responses, get_usable_documents

# Alert levels in ascending order of severity.
ALERT_LEVELS = ("green", "yellow", "orange", "red")


def region_counts(df: DataFrame, place_col: str = "properties_place") -> DataFrame:
    """Count rows per region, excluding null places but including empty region names."""
    return (
        df.filter(col(place_col).isNotNull())
        .groupBy(region_of(place_col).alias("region"))
        .agg(count("*").alias("row_count"))
    )


def top_regions(responses: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top regions by feature count, using the latest usable document per request."""
    places_df = get_usable_documents(responses).select(
        "request_id",
        "response_id",
        col("document.features.properties.place").alias("places"),
    )
    features_df = get_latest_responses(places_df).select(
        explode("places").alias("place")
    )
    totals_df = region_counts(features_df, "place").withColumnRenamed(
        "row_count", "events"
    )
    return top_rows(totals_df, [desc("events"), "region"], top_n)


def strongest_per_region(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the strongest events per region and year, breaking ties by earliest event time."""
    valid_df = events.dropna(subset=["region", "time_ms", "mag"])
    ranked_df = top_per_group(
        valid_df.withColumn("event_year", year("event_date")),
        ["region", "event_year"],
        [desc("mag"), "time_ms", "id"],
        top_n,
    )
    event_time = from_epoch_ms("time_ms").alias("time")
    return ranked_df.select(
        "region", "event_year", "rank_no", "id", event_time, "mag", "place"
    )


def impact_summary(events: DataFrame) -> DataFrame:
    """Summarize felt reports, intensities and alerts per region."""
    felt_reports = when(col("felt") > 0, col("felt"))
    reports_with_cdi = when(col("cdi").isNotNull(), felt_reports)
    alert_levels = lit(list(ALERT_LEVELS))
    max_severity = F.max(array_position(alert_levels, col("alert"))).cast(INT)
    return events.groupBy("region").agg(
        count("*").alias("events"),
        count(felt_reports).alias("felt_events"),
        coalesce(F.sum(felt_reports), lit(0)).alias("felt_reports"),
        (F.sum(col("cdi") * felt_reports) / F.sum(reports_with_cdi)).alias(
            "weighted_cdi"
        ),
        F.max("mmi").alias("max_mmi"),
        count_if(col("tsunami") == 1).alias("tsunami_events"),
        get(alert_levels, max_severity - 1).alias("worst_alert"),
    )

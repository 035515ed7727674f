"""Event activity over time. Window functions run on daily totals, so partition size is bounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    floor,
    grouping_id,
    lit,
    lower,
    map_from_entries,
    month,
    nullif,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    year,
)

from tremorlake.catalog.events import MAGNITUDE_SENTINEL
from tremorlake.functions.numbers import floor_div
from tremorlake.functions.times import HOUR_MS, MINUTE_MS
from tremorlake.schemas import INT

STRONG_MAGNITUDE = 4.5
INTERMEDIATE_MIN_DEPTH_KM = 70
DEEP_MIN_DEPTH_KM = 300
DEPTH_BANDS = ("shallow", "intermediate", "deep", "no_depth")

GRAINS = {
    "month_region": ("event_year", "event_month", "region"),
    "year_region": ("event_year", "region"),
    "region": ("region",),
    "month": ("event_year", "event_month"),
    "year": ("event_year",),
    "all": (),
}

_DAYS_PER_WEEK = 7


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events per UTC day, with a seven-day rolling mean and a year-to-date total."""
    day = col("event_date")
    is_in_year = year("event_date") == col("year")
    # Partition by year, including the previous year's last six days as rolling-mean lookback.
    years = array_distinct(array(year(day), year(date_add(day, _DAYS_PER_WEEK - 1))))
    window = Window.partitionBy("year").orderBy(unix_date(day))
    return (
        events.filter(day.isNotNull())
        .groupBy(day)
        .agg(count("*").alias("events"), F.max("mag").alias("max_mag"))
        .withColumn("year", explode(years))
        .withColumns(
            {
                "mean_7d": F.sum("events").over(
                    window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
                )
                / _DAYS_PER_WEEK,
                "year_to_date": F.sum(when(is_in_year, col("events"))).over(window),
            }
        )
        .filter(is_in_year)
        .drop("year")
    )


def region_period_rollup(events: DataFrame) -> DataFrame:
    """Aggregate event counts and magnitudes by year, month and region at each grain in `GRAINS`."""
    dimensions = GRAINS["month_region"]
    magnitude = nullif(col("mag"), lit(MAGNITUDE_SENTINEL))
    # Pre-aggregate at the finest grain to avoid replicating events for each grouping set.
    totals = (
        events.filter(col("event_date").isNotNull())
        .withColumns(
            {"event_year": year("event_date"), "event_month": month("event_date")}
        )
        .groupBy(*dimensions)
        .agg(
            count("*").alias("events"),
            count_if(col("mag") >= STRONG_MAGNITUDE).alias("strong_events"),
            F.sum(magnitude).alias("mag_sum"),
            count(magnitude).alias("mag_count"),
            F.max(magnitude).alias("max_mag"),
        )
    )
    grain = coalesce(
        *(
            when(grouping_id() == _grouping_id(dimensions, columns), name)
            for name, columns in GRAINS.items()
        )
    )
    rolled_up = totals.groupingSets(
        [list(columns) for columns in GRAINS.values()], *dimensions
    ).agg(
        grain.alias("grain"),
        F.sum("events").alias("events"),
        F.sum("strong_events").alias("strong_events"),
        try_divide(F.sum("mag_sum"), F.sum("mag_count")).alias("mean_mag"),
        F.max("max_mag").alias("max_mag"),
    )
    return rolled_up.select(
        "grain", *dimensions, "events", "strong_events", "mean_mag", "max_mag"
    )


def magnitude_depth_table(events: DataFrame) -> DataFrame:
    """Count events by year and magnitude class, with one column per depth band."""
    return events.groupBy(
        year("event_date").alias("event_year"), magnitude_class().alias("mag_class")
    ).agg(
        *(count_if(depth_band() == band).alias(band) for band in DEPTH_BANDS),
        count("*").alias("events"),
    )


def local_hour_profile(events: DataFrame) -> DataFrame:
    """Count events by type and local hour of day. Man-made events cluster in working hours."""
    local_ms = col("time_ms") + pmod("tz", lit(24 * 60)) * MINUTE_MS
    hour = pmod(floor_div(local_ms, HOUR_MS), lit(24)).cast(INT)
    hourly_count = coalesce(try_element_at("by_hour", "local_hour"), lit(0))
    return (
        events.dropna(subset=["time_ms", "tz"])
        .groupBy(lower("type").alias("event_type"), hour.alias("hour"))
        .count()
        .groupBy("event_type")
        .agg(
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
            F.sum("count").alias("total"),
        )
        .withColumn("local_hour", explode(sequence(lit(0), lit(23))))
        .withColumn("events", hourly_count)
        .select(
            "event_type",
            "local_hour",
            "events",
            try_divide("events", "total").alias("share"),
        )
    )


def magnitude_class() -> Column:
    """Return the floor of the magnitude as an integer."""
    return floor("mag").cast(INT)


def depth_band() -> Column:
    """Classify depth into one of `DEPTH_BANDS`. Events above sea level count as shallow."""
    depth = col("depth")
    return (
        when(depth < INTERMEDIATE_MIN_DEPTH_KM, "shallow")
        .when(depth < DEEP_MIN_DEPTH_KM, "intermediate")
        .when(depth.isNotNull(), "deep")
        .otherwise("no_depth")
    )


def _grouping_id(columns: tuple[str, ...], grouping_set: tuple[str, ...]) -> int:
    """Compute Spark's `grouping_id` bitmask: one bit per column, set if the column is rolled up."""
    return int("".join("0" if name in grouping_set else "1" for name in columns), 2)

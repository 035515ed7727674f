"""Build a DataFrame of date windows from load schedules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    format_string,
    last_day,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
    year,
)

from tremorlake.schemas import SCHEDULE_SCHEMA, STRING, WINDOW_KEY
from tremorlake.sinks.warehouse import YEAR_TABLE_PREFIX
from tremorlake.sources.fetch import ATTEMPT_BITS

BASE_SCHEDULE = "monthly"
FEED_URL = "https://quakes.example/query"

# Limit window boundaries to days that exist in every month.
_BOUNDARY_DAYS = range(1, 29)


def schedule(
    spark: SparkSession,
    name: str,
    cut_days: Sequence[int],
    first_start: date,
    last_start: date,
) -> DataFrame:
    """Create a single-row schedule DataFrame."""
    if not cut_days or any(day not in _BOUNDARY_DAYS for day in cut_days):
        raise ValueError("A schedule needs one or more cut days from 1 to 28")
    return spark.createDataFrame(
        [(name, list(cut_days), first_start, last_start)], SCHEDULE_SCHEMA
    )


def plan_windows(schedules: DataFrame) -> DataFrame:
    """Expand each schedule into one row per load window.

    A window starts on each `cut_days` day of the month from `first_start` to `last_start` and ends
    on the next one (exclusive), so a schedule's windows have no gaps or overlaps.
    """
    start = col("window_start")
    days = sequence("first_start", "last_start")
    start_dates = F.filter(
        days, lambda day: array_contains("cut_days", dayofmonth(day))
    )
    next_cut_day = array_min(
        F.filter("cut_days", lambda cut_day: cut_day > dayofmonth(start))
    )
    same_month_end_date = date_add(start, next_cut_day - dayofmonth(start))
    next_month_end_date = date_add(last_day(start), array_min("cut_days"))
    return (
        schedules.filter(col("first_start") <= col("last_start"))
        .withColumn("window_start", explode(start_dates))
        .withColumn("window_end", coalesce(same_month_end_date, next_month_end_date))
        .select(*WINDOW_KEY)
    )


def with_labels(windows: DataFrame, feed_url: str = FEED_URL) -> DataFrame:
    """Add each window's request URL, raw JSON and Parquet paths, and yearly table name."""
    start, end = (col(name).cast(STRING) for name in ("window_start", "window_end"))
    url_template = "%s?format=geojson&starttime=%s&endtime=%s"
    return windows.withColumns(
        {
            "request_url": format_string(url_template, lit(feed_url), start, end),
            "json_path": format_string("raw/json/data_%s.json", start),
            "parquet_path": format_string("raw/parquet/data_%s.parquet", start),
            "table_name": format_string(f"{YEAR_TABLE_PREFIX}%d", year("window_start")),
        }
    )


def window_requests(windows: DataFrame, feed_url: str = FEED_URL) -> DataFrame:
    """Build one labelled request per window, with a deterministic request ID."""
    request_id = shiftrightunsigned(xxhash64(*WINDOW_KEY), ATTEMPT_BITS + 1)
    return with_labels(windows, feed_url).withColumn("request_id", request_id)


def window_days() -> Column:
    """Return the dates in a load window as an array column."""
    return sequence("window_start", date_sub("window_end", 1))

"""Count events per load window and split high-volume months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tremorlake.functions.times import month_start
from tremorlake.plans.windows import window_days
from tremorlake.schemas import WINDOW_KEY

_WINDOWS_TYPE = "array<struct<start: date, events: bigint>>"


def window_event_counts(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and active days per window, by event time. Empty windows get 0.

    Both sides are converted to daily grain first, turning the range join into a small equi-join.
    """
    return (
        windows.withColumn("event_date", explode(window_days()))
        .join(_daily_counts(events), "event_date", "left")
        .groupBy(*WINDOW_KEY)
        .agg(
            coalesce(F.sum("events"), lit(0)).alias("events"),
            count("events").alias("active_days"),
        )
    )


def split_heavy_months(events: DataFrame, cap: int | None = None) -> DataFrame:
    """Split each non-empty month into contiguous windows of at most `cap` events.

    A day is never split, so a window with one active day can exceed the cap. The cap defaults to
    the mean event count of the non-empty months, rounded up.
    """
    daily_counts = _daily_counts(events).withColumn("month", month_start("event_date"))
    if cap is None:
        monthly_mean = try_divide(F.sum("events"), count_distinct("month"))
        limit = daily_counts.agg(ceil(monthly_mean)).scalar()
    else:
        limit = lit(cap).cast("bigint")
    months = (
        daily_counts.groupBy("month")
        .agg(sort_array(collect_list(struct("event_date", "events"))).alias("days"))
        .withColumn("cap", limit)
    )
    initial_windows = array(_window_struct(col("month"), lit(0))).cast(_WINDOWS_TYPE)
    next_start = get("windows", col("position") + 1)["start"]
    return (
        months.withColumn(
            "windows", aggregate("days", initial_windows, _add_day_to_windows)
        )
        .select("*", posexplode("windows").alias("position", "window"))
        .select(
            col("window.start").alias("window_start"),
            coalesce(next_start, add_months("month", 1)).alias("window_end"),
            "window.events",
            "cap",
        )
    )


def _daily_counts(events: DataFrame) -> DataFrame:
    dated_events = events.filter(col("event_date").isNotNull())
    return dated_events.groupBy("event_date").agg(count("*").alias("events"))


def _window_struct(start: Column, event_count: Column) -> Column:
    return struct(start.alias("start"), event_count.alias("events"))


def _add_day_to_windows(windows: Column, day: Column) -> Column:
    """Add a day to the last window, or start a new one if it is non-empty and would exceed `cap`."""
    last = element_at(windows, -1)
    combined_count = last.events + day.events
    appended = array_append(windows, _window_struct(day.event_date, day.events))
    extended = array_append(
        F.slice(windows, 1, size(windows) - 1),
        _window_struct(last.start, combined_count),
    )
    return when((last.events > 0) & (combined_count > col("cap")), appended).otherwise(
        extended
    )

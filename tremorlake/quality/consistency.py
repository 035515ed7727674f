"""Consistency checks for duplicate events, coverage gaps and late-arriving updates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    desc,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tremorlake.catalog.events import messages_to_versions
from tremorlake.functions.times import (
    DAY_MS,
    HOUR_MS,
    epoch_ms,
    from_epoch_ms,
    month_start,
    to_epoch_ms,
)
from tremorlake.operators.ordered import ordered_scan
from tremorlake.operators.pairs import explode_pairs
from tremorlake.operators.ranking import top_per_group

LOAD_START_DATE = date(2013, 1, 1)
DELAY_THRESHOLDS_MS = {
    "hour": HOUR_MS,
    "day": DAY_MS,
    "week": 7 * DAY_MS,
    "month": 30 * DAY_MS,
}


def count_overlap_duplicates(raw: DataFrame) -> DataFrame:
    """Count the events shared by each pair of load windows, and how many differ in version."""
    # Deduplicate to one entry per event ID and window.
    duplicates = (
        raw.groupBy("id", struct("window_start", "window_end").alias("window"))
        .agg(struct(F.max("properties_updated")).alias("version"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("window", "version"))).alias("seen"))
        .filter(size("seen") > 1)
    )
    # Replace versions with indexes so IDs with the same windows and change pattern group together.
    pattern = transform(
        "seen",
        lambda entry: entry.withField(
            "version", array_position("seen.version", entry.version)
        ),
    )
    pattern_counts = duplicates.groupBy(pattern.alias("seen")).agg(
        count("*").alias("events")
    )
    is_changed = col("first.version") != col("second.version")
    return (
        explode_pairs(pattern_counts, "seen")
        .groupBy(
            col("first.window.window_start").alias("a_start"),
            col("first.window.window_end").alias("a_end"),
            col("second.window.window_start").alias("b_start"),
            col("second.window.window_end").alias("b_end"),
        )
        .agg(
            F.sum("events").alias("shared_events"),
            F.sum(when(is_changed, col("events")).otherwise(0)).alias("changed_events"),
        )
    )


def find_network_gaps(
    events: DataFrame, since: date = LOAD_START_DATE, top_n: int = 3
) -> DataFrame:
    """Find each network's longest gaps between events, which suggest outages or missing loads."""
    event_times = (
        events.filter(col("net").isNotNull() & (col("time_ms") >= epoch_ms(since)))
        .select("net", "time_ms")
        .distinct()
    )
    gaps = (
        ordered_scan(
            event_times, ["net"], ["time_ms"], previous={"previous_ms": "time_ms"}
        )
        .filter(col("previous_ms").isNotNull())
        .withColumn("silence_ms", col("time_ms") - col("previous_ms"))
    )
    return top_per_group(gaps, ["net"], [desc("silence_ms"), "time_ms"], top_n).select(
        "net",
        "rank_no",
        from_epoch_ms("previous_ms").alias("silent_from"),
        from_epoch_ms("time_ms").alias("silent_until"),
        "silence_ms",
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute the fraction of each network's messages that arrive within each delay threshold.

    Delays are measured from event time and compared with `DELAY_THRESHOLDS_MS`.
    `after_monthly_load` is the fraction that arrives after the event's month has ended. A monthly
    load never picks those up, so it measures how much a warehouse without upserts would miss.
    """
    delay_ms = to_epoch_ms("received_at") - col("time_ms")
    conditions = {
        f"within_{name}": delay_ms <= limit
        for name, limit in DELAY_THRESHOLDS_MS.items()
    }
    conditions["after_monthly_load"] = month_start("received_at") > month_start(
        "event_date"
    )
    return (
        messages_to_versions(messages)
        .filter(col("time_ms").isNotNull())
        .select("update_id", "net", "received_at", "time_ms", "event_date")
        .distinct()
        .groupBy("net")
        .agg(
            count("*").alias("messages"),
            *(
                avg(condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )

"""Data profiling for the flattened raw zone: time coverage, completeness and latest rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    posexplode,
)

from tremorlake.functions.times import from_epoch_ms, midnight_ms
from tremorlake.operators.ranking import top_rows


def time_bounds(raw: DataFrame) -> DataFrame:
    """Return the min and max event time per window, plus an overall row with a null window."""
    event_time = col("properties_time")
    per_window = raw.groupBy("window_start", "window_end").agg(
        count("*").alias("row_count"),
        F.min(event_time).alias("min_ms"),
        F.max(event_time).alias("max_ms"),
        count_if(event_time < midnight_ms("window_start")).alias("early_rows"),
        count_if(event_time >= midnight_ms("window_end")).alias("beyond_rows"),
    )
    overall = per_window.agg(
        *(
            _sum_or_zero(name).alias(name)
            for name in ("row_count", "early_rows", "beyond_rows")
        ),
        F.min("min_ms").alias("min_ms"),
        F.max("max_ms").alias("max_ms"),
    )
    return per_window.unionByName(overall, allowMissingColumns=True).select(
        "window_start",
        "window_end",
        "row_count",
        "min_ms",
        "max_ms",
        from_epoch_ms("min_ms").alias("min_time"),
        from_epoch_ms("max_ms").alias("max_time"),
        "early_rows",
        "beyond_rows",
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's data type, non-null count and number of all-null windows.

    A writer that relies on schema inference would assign the wrong type in an all-null window.
    """
    per_window = df.groupBy("window_start").agg(
        count("*").alias("rows"), array(*map(count, columns)).alias("filled")
    )
    dtypes = dict(df.dtypes)
    position = col("position")
    return (
        per_window.select("rows", posexplode("filled").alias("position", "filled"))
        # Add a placeholder row per column so empty input is profiled too. Counts are unaffected.
        .unionByName(_positions(df, len(columns)), allowMissingColumns=True)
        .groupBy("position")
        .agg(
            _sum_or_zero("rows").alias("row_count"),
            _sum_or_zero("filled").alias("non_null"),
            count_if(col("filled") == 0).alias("empty_windows"),
        )
        .select(
            lit(list(columns))[position].alias("column_name"),
            (position + 1).alias("column_no"),
            lit([dtypes[name] for name in columns])[position].alias("data_type"),
            "row_count",
            "non_null",
            "empty_windows",
        )
    )


def preview_latest_rows(raw: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest `limit` rows by event time, ranked deterministically."""
    preview = raw.select(
        "batch_id",
        "id",
        col("properties_time").alias("time"),
        col("properties_mag").alias("mag"),
        col("properties_place").alias("place"),
    )
    latest = top_rows(
        preview, [desc_nulls_last("time"), "id", "batch_id"], limit, rank="row_no"
    )
    return latest.withColumn("time", from_epoch_ms("time"))


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _positions(df: DataFrame, num_columns: int) -> DataFrame:
    indexes = df.sparkSession.range(num_columns, numPartitions=1)
    return indexes.select(col("id").cast("int").alias("position"))

"""Quarantine tables that retain invalid flattened rows and messages instead of dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tremorlake.functions.times import month_start
from tremorlake.sinks.merge import append_missing
from tremorlake.sinks.table import Table


def quarantine_missing_time(flat_df: DataFrame, path: str) -> DataFrame:
    """Append rows with a null time, which have no day partition, to `path` and return the rest."""
    is_missing_time = col("properties_time").isNull()
    flat_df.filter(is_missing_time).hint("rebalance").write.mode("append").parquet(path)
    return flat_df.filter(~is_missing_time)


def quarantine_messages(messages_df: DataFrame, path: str) -> DataFrame:
    """Append messages with a `fault` to `path`, skipping duplicates, and return the valid ones."""
    is_invalid = col("fault").isNotNull()
    invalid_df = messages_df.filter(is_invalid).withColumn(
        "received_month", month_start("received_at")
    )
    table = Table(
        messages_df.sparkSession,
        path,
        invalid_df.schema,
        ["received_month"],
        ["update_id"],
    )
    append_missing(table, invalid_df, ["update_id"])
    return messages_df.filter(~is_invalid).drop("fault")

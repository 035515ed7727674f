"""Streaming jobs that load the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tremorlake.schemas import (
    BIGINT,
    INT,
    POSITION_SCHEMA,
    RAW_BATCH_SCHEMA,
    RESPONSE_SCHEMA,
    WAREHOUSE_SCHEMA,
    WINDOW_KEY,
    record,
)
from tremorlake.sinks.lake import Lake
from tremorlake.sinks.merge import append_missing
from tremorlake.sinks.table import Table
from tremorlake.sinks.warehouse import Warehouse, to_warehouse_rows
from tremorlake.sources.features import (
    OUTSIDE_WINDOW,
    explode_features,
    flatten_features,
    rejection_reason,
    cast_counts_to_integers,
)
from tremorlake.sources.feed import with_verdict
from tremorlake.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Parses feed responses as they land, and appends each of their events exactly once."""

    source_schema = RESPONSE_SCHEMA
    key = record(response_id=BIGINT, feature_no=INT)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.lake = Lake(spark, root)
        self.warehouse = Warehouse(
            spark, self.lake.warehouse.path, record(self.key, WAREHOUSE_SCHEMA)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_verdict(stream_df).withColumn(
            "body", when(~col("usable"), col("body"))
        )

    def absorb(self, batch_df: DataFrame) -> None:
        is_usable, fault = col("usable"), col("fault")
        append_missing(
            self.lake.unusable_responses, batch_df.filter(~is_usable), ["response_id"]
        )

        features_df = explode_features(
            batch_df.filter(is_usable), ["response_id", *WINDOW_KEY]
        )
        flat_df = flatten_features(features_df).withColumn("fault", rejection_reason())
        append_missing(
            self.lake.bad_features,
            flat_df.filter(fault != OUTSIDE_WINDOW),
            self.key.names,
        )

        events_df = to_warehouse_rows(
            cast_counts_to_integers(flat_df.filter(fault.isNull()))
        )
        append_missing(self.warehouse, events_df, self.key.names)

    def read(self) -> DataFrame:
        """Return each event's source key and summary columns. Use `warehouse` for all columns."""
        summary_cols = (
            "id",
            "mag",
            "time",
            "updated",
            *POSITION_SCHEMA.names,
            "region",
            "event_date",
        )
        return self.warehouse.read().select(*self.key.names, *summary_cols)


class WarehouseLoad(StreamJob):
    """Loads flat raw files as they arrive, deduplicating redelivered rows."""

    source_schema = RAW_BATCH_SCHEMA
    key = ("batch_id", "id")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        lake = Lake(spark, root)
        schema = record(record(batch_id=BIGINT), WAREHOUSE_SCHEMA)
        self.warehouse = Warehouse(spark, lake.warehouse.path, schema)
        self.untimed = Table(
            spark, lake.untimed_rows_path, RAW_BATCH_SCHEMA, ["window_start"], self.key
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def absorb(self, batch_df: DataFrame) -> None:
        has_event_time = col("properties_time").isNotNull()
        append_missing(self.untimed, batch_df.filter(~has_event_time), self.key)
        append_missing(
            self.warehouse, to_warehouse_rows(batch_df.filter(has_event_time)), self.key
        )

    def read(self) -> DataFrame:
        return self.warehouse.read()

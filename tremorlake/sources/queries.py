"""Queries that run each source reader in isolation over a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, array_size, col

from tremorlake.schemas import BIGINT, FLAT_SCHEMA
from tremorlake.sources.feed import parse_documents
from tremorlake.sources.inputs import input_path, read_input
from tremorlake.sources.parquet import read_declared


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema validity, feature count and event time range of each response body."""
    document = col("document")
    event_times = document["features"]["properties"]["time"]
    return parse_documents(read_input(spark, data_dir, "feed_responses")).select(
        "response_id",
        document.isNotNull().alias("fits"),
        document["type"].alias("doc_type"),
        array_size(event_times).cast(BIGINT).alias("feature_count"),
        array_min(event_times).alias("min_ms"),
        array_max(event_times).alias("max_ms"),
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat raw zone by path and validate it against the declared schema."""
    return read_declared(spark, input_path(data_dir, "raw_quakes"), FLAT_SCHEMA)

"""Queries that run each sink in isolation: write a full input table and report what was stored."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count,
    dayofmonth,
    lit,
    octet_length,
    regexp_extract,
)

from tremorlake.ingest import load
from tremorlake.ingest.landing import compute_archive_checksums, write_archive
from tremorlake.ingest.queries import create_loaded_lake
from tremorlake.schemas import RAW_BATCH_SCHEMA
from tremorlake.sinks.lake import create_scratch_lake, scratch_table_name
from tremorlake.sinks.table import Table
from tremorlake.sources.inputs import read_input
from tremorlake.workspace import scratch_dir


def raw_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all response bodies, including malformed ones, and return their sizes and checksums."""
    archive = create_scratch_lake(spark).archive
    responses_df = read_input(spark, data_dir, "feed_responses")
    with_size_df = responses_df.withColumn("body_bytes", octet_length("body"))
    write_archive(archive, responses_df, with_size_df)
    return compute_archive_checksums(archive.read())


def raw_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened raw rows as gzip Parquet partitioned by window start, and read them back."""
    path = scratch_dir(spark, "raw")
    raw_table = Table(
        spark,
        path,
        RAW_BATCH_SCHEMA,
        ["window_start"],
        ["batch_id", "id"],
        compression="gzip",
    )
    raw_table.replace(read_input(spark, data_dir, "raw_quakes"))
    return raw_table.read()


def monthly_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw zone and return the row count and time range per year and month partition."""
    lake = create_scratch_lake(spark)
    load.append_monthly(read_input(spark, data_dir, "raw_quakes"), lake)
    return (
        lake.monthly.read()
        .groupBy("event_year", "event_month")
        .agg(*_summary_aggregates())
    )


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows per event after two appends. The first creates the table; duplicates are kept."""
    lake = create_scratch_lake(spark)
    raw_df = read_input(spark, data_dir, "raw_quakes")
    is_month_start = dayofmonth("window_start") == 1
    for batch_df in (raw_df.filter(is_month_start), raw_df.filter(~is_month_start)):
        load.append_rows(batch_df, lake.warehouse, lake.untimed_rows_path)
    return lake.warehouse.read().groupBy("id").agg(*_summary_aggregates())


def day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range per day partition directory of the warehouse."""
    partition_dir = regexp_extract("file_path", "(event_year=[^/]+/[^/]+)/[^/]+$", 1)
    warehouse_df = create_loaded_lake(spark, data_dir).warehouse.read_with_files()
    return warehouse_df.groupBy(partition_dir.alias("folder")).agg(
        *_summary_aggregates()
    )


def region_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per day and region, and whether the rows are contiguous in every file."""
    row_span = F.max("row_index") - F.min("row_index") + 1
    warehouse_df = create_loaded_lake(spark, data_dir).warehouse.read_with_files()
    return (
        warehouse_df.groupBy("event_date", "region", "file_path")
        .agg(count("*").alias("row_count"), (row_span == count("*")).alias("together"))
        .groupBy("event_date", "region")
        .agg(
            F.sum("row_count").alias("row_count"),
            bool_and("together").alias("together"),
        )
    )


def year_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each yearly table, read through the catalog."""
    table_names = create_loaded_lake(spark, data_dir).warehouse.publish(
        scratch_table_name(spark)
    )
    summary_dfs = (
        spark.table(name).agg(lit(name.partition(".")[2]), *_summary_aggregates())
        for name in table_names
    )
    empty_df = spark.createDataFrame(
        [],
        "table_name string, row_count bigint, min_time timestamp_ntz, max_time timestamp_ntz",
    )
    return reduce(DataFrame.union, summary_dfs, empty_df.limit(0))


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    ]

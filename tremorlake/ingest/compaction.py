"""Compaction of the small files that repeated appends leave in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, when

from tremorlake.sinks.warehouse import Warehouse
from tremorlake.workspace import materialize


def compact(
    warehouse: Warehouse, rows_per_file: int = Warehouse.rows_per_file
) -> DataFrame:
    """Rewrite fragmented day partitions, clustered by region, without changing any rows.

    A partition that fits in one file is compacted to one. A larger partition is only worth
    rewriting once it has over twice the files it needs. An interruption loses no data: the next
    write to the table completes the rewrite. Returns each partition's row count, region count and
    time range, and its file counts before and after.
    """
    warehouse.recover()
    stats_before = materialize(
        get_day_partition_stats(warehouse).drop("regions", "min_time", "max_time")
    )
    target_files = ceil(col("row_count") / rows_per_file)
    max_files = when(target_files == 1, 1).otherwise(2 * target_files)
    fragmented = warehouse.partitions_of(stats_before.filter(col("files") > max_files))
    warehouse.with_full_files(rows_per_file).rewrite(
        warehouse.read(fragmented), fragmented
    )
    warehouse.restore_tables()

    file_counts = stats_before.select(
        col("event_date").alias("day"), col("files").alias("files_before")
    )
    stats_after = get_day_partition_stats(warehouse).withColumnRenamed(
        "files", "files_after"
    )
    return stats_after.join(
        file_counts, col("event_date").eqNullSafe(col("day"))
    ).select(
        "event_date",
        "row_count",
        "regions",
        "min_time",
        "max_time",
        "files_before",
        "files_after",
    )


def get_day_partition_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count, region count, time range and file count of each day partition."""
    return (
        warehouse.read_with_files()
        .groupBy(*warehouse.partition_by)
        .agg(
            count("*").alias("row_count"),
            count_distinct("region").alias("regions"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            count_distinct("file_path").alias("files"),
        )
    )

"""Large writes scale out to more tasks so that the rows sorted per task stay bounded."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit, nullif

from tests.builders import list_data_files, make_df, ms, make_raw_row, values
from tremorlake.ingest.load import append_monthly
from tremorlake.schemas import BIGINT, INT, RAW_BATCH_SCHEMA, record
from tremorlake.sinks.table import Table

ROW_COUNT = 600_000

# Range boundaries for a skewed partition are sampled, so task sizes are only roughly equal.
MAX_ROWS_PER_TASK = 300_000


@pytest.fixture(autouse=True)
def one_core(monkeypatch):
    """Set default parallelism to 1 so a small table has the per-core load of a large one."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), record(id=BIGINT, day=INT), ["day"], ["id"]
    )


def count_rows_per_task(table_path: str) -> list[int]:
    """Count rows per write task, using the task number and write ID that prefix each file name."""
    row_counts = Counter()
    for file in Path(table_path).rglob("part-*"):
        row_counts[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return list(row_counts.values())


def test_large_partition_is_sorted_with_bounded_rows_per_task(spark, table):
    table.append(spark.range(ROW_COUNT).withColumn("day", lit(1)))
    assert max(count_rows_per_task(table.path)) <= MAX_ROWS_PER_TASK
    assert table.read().agg(count("*"), F.sum("id")).first() == (
        ROW_COUNT,
        sum(range(ROW_COUNT)),
    )


def test_small_partitions_are_balanced_across_tasks_without_splitting(spark, table):
    table.replace(
        spark.range(ROW_COUNT).withColumn("day", nullif(col("id") % 6, lit(0)))
    )
    assert count_rows_per_task(table.path) == [ROW_COUNT // 3] * 3
    assert set(table.file_counts().values()) == {1}
    counts_by_day = dict(table.read().groupBy("day").count().collect())
    assert counts_by_day == dict.fromkeys([None, 1, 2, 3, 4, 5], ROW_COUNT // 6)


def make_large_raw_df(spark, row_count: int, time_ms: int | None):
    template_df = make_df(spark, [make_raw_row(time=time_ms)], RAW_BATCH_SCHEMA).drop(
        "id"
    )
    return (
        spark.range(row_count)
        .select(col("id").cast("string"))
        .crossJoin(broadcast(template_df))
    )


def test_large_monthly_append_is_split_across_tasks(spark, lake):
    append_monthly(make_large_raw_df(spark, 320_000, ms("2019-07-06")), lake)
    assert max(count_rows_per_task(lake.monthly.path)) <= MAX_ROWS_PER_TASK
    monthly_counts_df = lake.monthly.read().groupBy("event_year", "event_month").count()
    assert values(monthly_counts_df) == [(2019, 7, 320_000)]


def test_large_append_with_null_times_is_split_and_preserves_existing_files(
    spark, lake
):
    append_monthly(make_large_raw_df(spark, 10, None), lake)
    initial_files = list_data_files(lake.monthly.path)
    append_monthly(make_large_raw_df(spark, 320_000, None), lake)
    assert max(count_rows_per_task(lake.monthly.path)) <= MAX_ROWS_PER_TASK
    assert initial_files < list_data_files(lake.monthly.path)
    assert values(lake.monthly.read().groupBy("event_month").count()) == [
        (None, 320_010)
    ]


def test_duplicates_from_single_input_partition_are_split_across_tasks(spark, lake):
    duplicates_df = make_large_raw_df(spark, 320_000, ms("2019-07-06")).withColumn(
        "id", lit("same")
    )
    append_monthly(duplicates_df.coalesce(1), lake)
    assert max(count_rows_per_task(lake.monthly.path)) <= MAX_ROWS_PER_TASK
    event_counts_df = (
        lake.monthly.read().groupBy("id", "event_year", "event_month").count()
    )
    assert values(event_counts_df) == [("same", 2019, 7, 320_000)]


def test_append_with_identical_time_and_id_is_split_without_data_loss(spark, lake):
    append_monthly(make_large_raw_df(spark, 10, None), lake)
    initial_files = list_data_files(lake.monthly.path)
    overrides = {"id": lit("same"), "properties_sig": col("id").cast(BIGINT)}
    append_monthly(
        make_large_raw_df(spark, 320_000, None).withColumns(overrides).repartition(1),
        lake,
    )
    assert max(count_rows_per_task(lake.monthly.path)) <= MAX_ROWS_PER_TASK
    assert initial_files < list_data_files(lake.monthly.path)
    appended_df = lake.monthly.read().filter(col("id") == "same")
    assert appended_df.agg(count("*"), count_distinct("sig")).first() == (
        320_000,
        320_000,
    )

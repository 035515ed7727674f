"""Queries that run each ingestion job on input tables, using a new lake in the shared directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, dayofmonth, lit

from tremorlake.catalog.upsert import remove_withdrawn
from tremorlake.ingest import backfill as backfills
from tremorlake.ingest import compaction, landing, legacy, load, normalize
from tremorlake.plans.windows import BASE_SCHEDULE, plan_windows
from tremorlake.schemas import (
    FLAT_SCHEMA,
    FLAT_MESSAGE_SCHEMA,
    LEGACY_WAREHOUSE_SCHEMA,
    STRING,
    WAREHOUSE_SCHEMA,
    record,
)
from tremorlake.sinks.lake import Lake, create_scratch_lake, scratch_table_name
from tremorlake.sinks.warehouse import Warehouse, with_event_day
from tremorlake.sources.inputs import input_path, read_input

INTERRUPTED_WINDOW = date(2019, 7, 1)
RELOAD_RANGE = (date(2019, 7, 1), date(2019, 7, 15))
READ_RANGE = (datetime(2019, 7, 9, 12), datetime(2020, 2, 1))
READ_REGION = "Rimevorra"
SECOND_LOAD_START = date(2019, 7, 1)

_TABLE_STATS_SCHEMA = (
    "stage string, table_name string, row_count bigint, events bigint, "
    "min_time timestamp_ntz, max_time timestamp_ntz"
)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every window of the monthly schedule from the feed and return the warehouse rows."""
    lake = create_scratch_lake(spark)
    backfills.backfill(
        lake,
        _plan_monthly_windows(spark, data_dir),
        _load_recorded_feed(spark, data_dir),
    )
    return lake.warehouse.read()


def split_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all schedules and return each warehouse row with the schedule that loaded it."""
    lake = create_scratch_lake(spark)
    warehouse = Warehouse(
        spark, lake.warehouse.path, record(WAREHOUSE_SCHEMA, schedule_name=STRING)
    )
    backfills.backfill(
        lake,
        _plan_all_windows(spark, data_dir),
        _load_recorded_feed(spark, data_dir),
        warehouse,
    )
    return warehouse.read().select(
        "schedule_name", "id", "mag", "time", "updated", "region", "event_date"
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a monthly backfill interrupted between load and checkpoint, and return its report."""
    lake = create_scratch_lake(spark)
    windows = _plan_monthly_windows(spark, data_dir)
    feed = landing.recorded_feed(
        read_input(spark, data_dir, "feed_responses"), plan=windows
    )
    start = col("window_start")
    backfills.ResumableBackfill(lake, feed).run(
        windows.filter(start < INTERRUPTED_WINDOW)
    )
    backfills.backfill(lake, windows.filter(start == INTERRUPTED_WINDOW), feed)

    resumed_backfill = backfills.ResumableBackfill(lake, feed)
    resumed_backfill.run(windows)
    return resumed_backfill.report().drop("schedule_name")


def archive_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two warehouses rebuilt without the feed, from the JSON archive and the flat zone."""
    archive_lake, normalize_lake, load_lake = (
        create_scratch_lake(spark) for _ in range(3)
    )
    windows = _plan_monthly_windows(spark, data_dir)
    landing.land_responses(archive_lake, _load_recorded_feed(spark, data_dir)(windows))
    if archive_lake.archive.stored(archive_lake.archive.partitions_of(windows)):
        backfills.rebuild_from_stage(archive_lake, windows, "normalize", normalize_lake)
    if normalize_lake.warehouse.exists():
        backfills.rebuild_from_stage(normalize_lake, windows, "load", load_lake)
    from_normalize_df = normalize_lake.warehouse.read().select(
        lit("normalize").alias("from_stage"), "*"
    )
    return from_normalize_df.union(load_lake.warehouse.read().select(lit("load"), "*"))


def feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive responses to planned requests and return each stored document's size and checksum."""
    lake = create_scratch_lake(spark)
    landing.land_responses(
        lake, _load_recorded_feed(spark, data_dir)(_plan_all_windows(spark, data_dir))
    )
    return landing.compute_archive_checksums(lake.archive.read())


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat raw zone built from all responses, planned or not."""
    lake = create_scratch_lake(spark)
    normalize.normalize_archive(lake, _land_all_responses(lake, data_dir))
    return lake.flat.read().select("response_id", "window_start", *FLAT_SCHEMA.names)


def exploration_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all archived features and add datetime columns alongside the epoch values."""
    lake = create_scratch_lake(spark)
    events_table = normalize.build_exploration_table(
        lake, _land_all_responses(lake, data_dir)
    )
    return events_table.read().select(*normalize.EXPLORATION_SCHEMA.names)


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the messages to the flat raw zone schema."""
    messages = read_input(spark, data_dir, "quake_updates")
    flat_df = normalize.flatten_messages(
        messages, create_scratch_lake(spark).bad_messages_path
    )
    return flat_df.select(*FLAT_MESSAGE_SCHEMA.names)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the flat raw zone to a new warehouse and return its rows."""
    lake = create_scratch_lake(spark)
    raw_path = input_path(data_dir, "raw_quakes")
    table = scratch_table_name(spark)
    load.load_files(raw_path, lake.warehouse, lake.untimed_rows_path, table)
    return lake.warehouse.read()


def yearly_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly table statistics, read from a new session after each stage.

    The stages are two loads, removal of withdrawn events and compaction.
    """
    lake = create_scratch_lake(spark)
    table = scratch_table_name(spark)
    raw_df = read_input(spark, data_dir, "raw_quakes")
    in_first_load = col("window_start") < SECOND_LOAD_START
    messages = read_input(spark, data_dir, "quake_updates")
    targets = (lake.warehouse, lake.untimed_rows_path)
    stages = {
        "create": lambda: load.append_rows(raw_df.filter(in_first_load), *targets),
        "append": lambda: load.append_rows(raw_df.filter(~in_first_load), *targets),
        "withdraw": lambda: remove_withdrawn(messages, lake.warehouse),
        "compact": lambda: compaction.compact(lake.warehouse),
    }
    lake.warehouse.publish(table)
    for stage, run_stage in stages.items():
        run_stage()
        stats_df = _get_table_stats(spark.newSession(), table.partition(".")[0], stage)
        stats_df.write.mode("append").parquet(f"{lake.root}/figures")
    return spark.read.schema(_TABLE_STATS_SCHEMA).parquet(f"{lake.root}/figures")


def warehouse_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one region's events in a time range, pruning day partitions outside the range."""
    warehouse = create_loaded_lake(spark, data_dir).warehouse
    return warehouse.read_range(*READ_RANGE, region=READ_REGION).select(
        "id", "time", "updated", "mag", "place", "region", "event_date"
    )


def window_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload two weeks from the raw zone and return all warehouse rows."""
    warehouse = create_loaded_lake(spark, data_dir).warehouse
    load.reload_range(
        read_input(spark, data_dir, "raw_quakes"), warehouse, *RELOAD_RANGE
    )
    return warehouse.read().select(
        "id", "mag", "time", "updated", "region", "event_date"
    )


def monthly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly table after two loads: windows starting on the 1st, then the rest."""
    lake = create_scratch_lake(spark)
    raw_df = read_input(spark, data_dir, "raw_quakes")
    is_month_start = dayofmonth("window_start") == 1
    load.append_monthly(raw_df.filter(is_month_start), lake)
    load.append_monthly(raw_df.filter(~is_month_start), lake)
    return lake.monthly.read()


def legacy_warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's events to the legacy warehouse in its schema and return all rows."""
    lake = create_scratch_lake(spark)
    warehouse = Warehouse(spark, lake.warehouse.path, LEGACY_WAREHOUSE_SCHEMA)
    warehouse.append(with_event_day(read_input(spark, data_dir, "legacy_warehouse")))
    normalize.normalize_archive(lake, _land_all_responses(lake, data_dir))
    legacy.append_legacy(lake.flat.read(), warehouse)
    return warehouse.read().select(*LEGACY_WAREHOUSE_SCHEMA.names)


def legacy_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy warehouse to the corrected schema and return the migrated rows."""
    lake = create_scratch_lake(spark)
    legacy_df = read_input(spark, data_dir, "legacy_warehouse")
    legacy.migrate(legacy_df, lake.warehouse, lake.unconverted_values_path)
    return lake.warehouse.read()


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy warehouse in two appends, compact it and return per-partition statistics."""
    warehouse = Warehouse(
        spark, create_scratch_lake(spark).warehouse.path, LEGACY_WAREHOUSE_SCHEMA
    )
    legacy_df = with_event_day(read_input(spark, data_dir, "legacy_warehouse"))
    is_automatic = col("status").eqNullSafe("automatic")
    warehouse.append(legacy_df.filter(is_automatic))
    warehouse.append(legacy_df.filter(~is_automatic))
    return compaction.compact(warehouse)


def create_loaded_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and load the entire flat raw zone into its warehouse."""
    lake = create_scratch_lake(spark)
    raw_df = read_input(spark, data_dir, "raw_quakes")
    load.append_rows(raw_df, lake.warehouse, lake.untimed_rows_path)
    return lake


def _get_table_stats(spark: SparkSession, database: str, stage: str) -> DataFrame:
    """Return the row count, event count and time range of each non-empty table in `database`.

    Tables are read by catalog name only.
    """
    stats_df = spark.createDataFrame([], _TABLE_STATS_SCHEMA).limit(0)
    aggregates = (count("*"), count_distinct("id"), F.min("time"), F.max("time"))
    for table in spark.sql(f"SHOW TABLES IN {database}").collect():
        table_df = spark.table(f"{database}.{table.tableName}")
        stats_df = stats_df.union(
            table_df.agg(lit(stage), lit(table.tableName), *aggregates)
        )
    return stats_df.filter(col("row_count") > 0)


def _land_all_responses(lake: Lake, data_dir: str) -> DataFrame:
    return landing.land_responses(
        lake, read_input(lake.spark, data_dir, "feed_responses")
    )


def _plan_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_windows(read_input(spark, data_dir, "load_schedules"))


def _plan_monthly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan_all_windows(spark, data_dir).filter(
        col("schedule_name") == BASE_SCHEDULE
    )


def _load_recorded_feed(spark: SparkSession, data_dir: str) -> landing.Feed:
    return landing.recorded_feed(read_input(spark, data_dir, "feed_responses"))

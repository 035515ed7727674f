"""Catalog queries that run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.catalog import events, revisions, upsert
from tremorlake.catalog.merged import MergedCatalog
from tremorlake.catalog.summary import DailySummary
from tremorlake.functions.times import timestamp_literal
from tremorlake.sinks.lake import create_scratch_lake
from tremorlake.sources.inputs import read_input
from tremorlake.workspace import scratch_dir

REPORT_AS_OF_DATE = date(2019, 7, 15)
FIRST_SUMMARY_CUTOFF = date(2019, 7, 10)


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog, deduplicated to the latest version of each event."""
    return events.get_latest_warehouse_events(read_input(spark, data_dir, "raw_quakes"))


def merged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one preferred report per physical earthquake across all reporting networks."""
    catalog = MergedCatalog(spark, scratch_dir(spark, "merged"))
    catalog.publish(read_input(spark, data_dir, "raw_quakes"))
    return catalog.shocks()


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored catalog after merging all new, revised and withdrawn events into it."""
    lake = create_scratch_lake(spark)
    raw_df, messages_df = _read_raw_and_messages(spark, data_dir)
    upsert.write_base_snapshot(raw_df, lake.warehouse)
    upsert.merge_messages(messages_df, lake.warehouse, lake.bad_messages_path)
    return lake.warehouse.read()


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each event revision."""
    return revisions.detect_revision_changes(
        read_input(spark, data_dir, "quake_updates")
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of all event versions with their validity intervals."""
    history_df = revisions.build_revision_history(
        *_read_raw_and_messages(spark, data_dir)
    )
    table = revisions.write_history(spark, history_df, scratch_dir(spark, "history"))
    return table.read().select(*history_df.columns)


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the catalog as of 15 July 2019."""
    return revisions.get_catalog_as_of(
        *_read_raw_and_messages(spark, data_dir), REPORT_AS_OF_DATE
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary as of 10 July 2019, then refresh it with later messages."""
    summary = DailySummary(spark, scratch_dir(spark, "summary"))
    messages_df = read_input(spark, data_dir, "quake_updates")
    is_before_cutoff = col("received_at") < timestamp_literal(FIRST_SUMMARY_CUTOFF)
    summary.refresh(messages_df.filter(is_before_cutoff))
    summary.refresh(messages_df.filter(~is_before_cutoff))
    return summary.read()


def _read_raw_and_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "raw_quakes"), read_input(
        spark, data_dir, "quake_updates"
    )

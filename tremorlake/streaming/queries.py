"""Queries that replay an input table through each streaming job in two chunks, with a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.catalog.events import read_events
from tremorlake.functions.times import to_epoch_ms
from tremorlake.sources.inputs import read_input
from tremorlake.streaming.activity import RegionActivity, Swarms
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.loads import FeedIngest, WarehouseLoad
from tremorlake.streaming.replay import replay
from tremorlake.streaming.revisions import (
    FirstAlerts,
    LiveCatalog,
    MagnitudeShifts,
    ReviewDelays,
)
from tremorlake.workspace import scratch_dir


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed responses into the warehouse and return the appended events."""
    responses_df = read_input(spark, data_dir, "feed_responses")
    return replay(
        FeedIngest(spark, _new_stream_root(spark)),
        responses_df,
        to_epoch_ms("fetched_at"),
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flat raw rows into the warehouse and return the deduplicated result."""
    return _replay_raw_rows(WarehouseLoad(spark, _new_stream_root(spark)), data_dir)


def stream_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of three or more events in a region with gaps of at most six hours."""
    return _replay_raw_rows(Swarms(spark, _new_stream_root(spark)), data_dir)


def stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each event, excluding withdrawn events."""
    return _replay_messages(LiveCatalog(spark, _new_stream_root(spark)), data_dir)


def stream_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per region over 24-hour windows that slide every six hours."""
    return _replay_messages(RegionActivity(spark, _new_stream_root(spark)), data_dir)


def stream_first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first alert for each hazardous event, with its latency."""
    return _replay_messages(FirstAlerts(spark, _new_stream_root(spark)), data_dir)


def stream_review_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each event's first automatic solution with its first review within a week, if any."""
    return _replay_messages(ReviewDelays(spark, _new_stream_root(spark)), data_dir)


def stream_magnitude_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions that change a stored magnitude by at least 0.25."""
    job = MagnitudeShifts(spark, _new_stream_root(spark), read_events(spark, data_dir))
    return _replay_messages(job, data_dir)


def _new_stream_root(spark: SparkSession) -> str:
    return scratch_dir(spark, "stream")


def _replay_raw_rows(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_input(job.spark, data_dir, "raw_quakes"), col("batch_id"))


def _replay_messages(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job,
        read_input(job.spark, data_dir, "quake_updates"),
        to_epoch_ms("received_at"),
    )

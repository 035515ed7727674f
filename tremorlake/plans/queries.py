"""Load planning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.catalog.events import read_events
from tremorlake.plans import coverage, sizing
from tremorlake.plans.windows import plan_windows, with_labels
from tremorlake.schemas import WINDOW_KEY
from tremorlake.sources.inputs import read_input


def calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's windows with their request URL, object paths and yearly table name."""
    return with_labels(_load_planned_windows(spark, data_dir))


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window, URL, object paths and target table of each recorded request."""
    responses = read_input(spark, data_dir, "feed_responses")
    return with_labels(responses.select("request_id", *WINDOW_KEY).distinct())


def window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each planned window."""
    return sizing.window_event_counts(
        _load_planned_windows(spark, data_dir), read_events(spark, data_dir)
    )


def window_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split months with above-average event counts into smaller windows."""
    return sizing.split_heavy_months(read_events(spark, data_dir))


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which windows are complete and which must be reloaded."""
    responses = read_input(spark, data_dir, "feed_responses")
    return coverage.window_coverage(_load_planned_windows(spark, data_dir), responses)


def _load_planned_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_windows(read_input(spark, data_dir, "load_schedules"))

"""Entry points for running reports against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.catalog.events import read_events
from tremorlake.ingest.legacy import from_legacy_layout
from tremorlake.reports import activity, maps, networks, regions, sketches
from tremorlake.reports.dashboard import Dashboard
from tremorlake.sources.inputs import read_input
from tremorlake.workspace import scratch_dir


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 regions by event count, computed directly from feed documents."""
    return regions.top_regions(read_input(spark, data_dir, "feed_responses"))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per region."""
    return regions.region_counts(read_input(spark, data_dir, "raw_quakes"))


def strongest_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest events per region and year."""
    return regions.strongest_per_region(read_events(spark, data_dir))


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize felt reports, intensities and alerts per region."""
    return regions.impact_summary(read_events(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count worldwide events per day, with a 7-day moving average and a running total."""
    return activity.daily_activity(read_events(spark, data_dir))


def region_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by year, month and region, including all subtotals."""
    return activity.region_period_rollup(read_events(spark, data_dir))


def magnitude_depth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by year, magnitude class and depth band."""
    return activity.magnitude_depth_table(read_events(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and local hour of day."""
    return activity.local_hour_profile(read_events(spark, data_dir))


def network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize solution quality per network and year."""
    return networks.network_quality(read_events(spark, data_dir))


def magnitude_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the difference between reviewed and automatic magnitudes per network."""
    return networks.magnitude_bias(read_input(spark, data_dir, "quake_updates"))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each network's events that include each product."""
    return networks.product_coverage(read_events(spark, data_dir))


def contributor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared events for each pair of contributing networks."""
    return networks.contributor_pairs(read_events(spark, data_dir))


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate epicenters by grid cell at three zoom levels."""
    return maps.map_grid(read_events(spark, data_dir))


def stratified_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small weighted sample for maps, stratified to keep rare large events visible."""
    return maps.stratified_sample(read_events(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events and places per month, year and overall from stored monthly sketches."""
    sketch_store = sketches.DistinctCounts(spark, scratch_dir(spark, "sketches"))
    sketch_store.store_months(read_input(spark, data_dir, "raw_quakes"))
    return sketch_store.estimates()


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of magnitude, depth and solution error per network."""
    return sketches.measure_quantiles(read_events(spark, data_dir))


def approx_frequent_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent localities in the raw zone."""
    return sketches.frequent_localities(read_input(spark, data_dir, "raw_quakes"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from the legacy warehouse and return all published tiles."""
    dashboard = Dashboard(spark, scratch_dir(spark, "dashboard"))
    dashboard.refresh(
        from_legacy_layout(read_input(spark, data_dir, "legacy_warehouse"))
    )
    return dashboard.read()

"""Entry points that run the seismological analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.catalog.events import read_events
from tremorlake.seismology import (
    aftershocks,
    declustering,
    identity,
    magnitudes,
    sequences,
    zones,
)
from tremorlake.sources.inputs import read_input


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's magnitude-frequency curve."""
    return magnitudes.compute_magnitude_frequency(read_events(spark, data_dir))


def b_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's magnitude of completeness and Gutenberg-Richter b-value."""
    return magnitudes.estimate_b_values(read_events(spark, data_dir))


def cumulative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's seismic energy release over time."""
    return magnitudes.cumulative_energy(read_events(spark, data_dir))


def inter_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and distance from each event to the previous event in its region."""
    return sequences.compute_inter_event_times(read_events(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a region's event count far exceeds its trailing 30-day mean."""
    return sequences.detect_activity_spikes(read_events(spark, data_dir))


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and size of aftershocks for each event of magnitude 6 or more."""
    return aftershocks.count_aftershocks(read_events(spark, data_dir))


def aftershock_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aftershock rates from the first hour to day 30, by mainshock magnitude."""
    return aftershocks.compute_aftershock_decay(read_events(spark, data_dir))


def aftershock_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event through its parent events to the root mainshock."""
    return aftershocks.build_aftershock_trees(read_events(spark, data_dir))


def stochastic_declustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each event's background probability under a fitted triggering model."""
    return declustering.decluster(read_events(spark, data_dir)).events


def cross_network_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate events reported by another network under a different id."""
    return identity.find_cross_network_matches(read_events(spark, data_dir))


def event_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same physical event, using the lists of associated ids."""
    return identity.build_identity_groups(read_input(spark, data_dir, "raw_quakes"))


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-activity grid cells into zones."""
    return zones.find_seismic_zones(read_events(spark, data_dir))

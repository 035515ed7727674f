"""Entry points that run data quality audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.catalog.events import read_events
from tremorlake.quality import consistency, documents, places, profile, validation
from tremorlake.schemas import FLAT_SCHEMA
from tremorlake.sinks.lake import create_scratch_lake
from tremorlake.sources.inputs import read_input
from tremorlake.workspace import scratch_dir


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each feed response can or cannot be loaded."""
    responses = read_input(spark, data_dir, "feed_responses")
    return documents.audit_responses(
        responses, create_scratch_lake(spark).unusable_responses
    )


def feed_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's type, metadata, bounding box, top-level keys and first event ID."""
    return documents.extract_envelopes(read_input(spark, data_dir, "feed_responses"))


def envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document's envelope is consistent with its events."""
    return documents.check_envelopes(read_input(spark, data_dir, "feed_responses"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched events in each window that are quarantined, dropped or loadable."""
    return documents.reconcile_loads(read_input(spark, data_dir, "feed_responses"))


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the property keys and JSON types observed in the feed."""
    return documents.profile_schema_drift(read_input(spark, data_dir, "feed_responses"))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest event time per load window and overall."""
    return profile.time_bounds(read_input(spark, data_dir, "raw_quakes"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each flattened column."""
    return profile.column_profile(
        read_input(spark, data_dir, "raw_quakes"), FLAT_SCHEMA.names
    )


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest rows in the raw zone by event time."""
    return profile.preview_latest_rows(read_input(spark, data_dir, "raw_quakes"))


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate the data dictionary and return their keys and reasons."""
    raw = read_input(spark, data_dir, "raw_quakes")
    root = scratch_dir(spark, "validation")
    _, quarantine = validation.quarantine_invalid_rows(
        raw, f"{root}/passed", f"{root}/quarantine"
    )
    return quarantine.read().select("batch_id", "id", "reasons")


def overlap_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events duplicated across each pair of load windows."""
    return consistency.count_overlap_duplicates(
        read_input(spark, data_dir, "raw_quakes")
    )


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions with multiple spelling variants."""
    return places.find_region_spelling_variants(
        read_input(spark, data_dir, "raw_quakes")
    )


def region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region names that are aliases of another region, such as abbreviations."""
    return places.find_region_aliases(read_input(spark, data_dir, "raw_quakes"))


def swapped_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that fall in their region only when latitude and longitude are swapped."""
    return places.find_swapped_coordinates(read_events(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from event time to message arrival for each network."""
    return consistency.arrival_delays(read_input(spark, data_dir, "quake_updates"))


def network_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each network's three longest gaps between events."""
    return consistency.find_network_gaps(read_events(spark, data_dir))

"""Check every query with an exact result against its reference SQL."""

import re

import pytest

from tests.comparison import assert_matches_sql, get_physical_plan
from tremorlake.catalog import queries as catalog
from tremorlake.catalog import sql as catalog_sql
from tremorlake.functions import queries as functions
from tremorlake.functions import sql as functions_sql
from tremorlake.ingest import queries as ingest
from tremorlake.ingest import sql as ingest_sql
from tremorlake.operators import queries as operators
from tremorlake.operators import sql as operators_sql
from tremorlake.plans import queries as plans
from tremorlake.plans import sql as plans_sql
from tremorlake.quality import queries as quality
from tremorlake.quality import sql as quality_sql
from tremorlake.reports import queries as reports
from tremorlake.reports import sql as reports_sql
from tremorlake.seismology import queries as seismology
from tremorlake.seismology import sql as seismology_sql
from tremorlake.sinks import queries as sinks
from tremorlake.sinks import sql as sinks_sql
from tremorlake.sources import queries as sources
from tremorlake.sources import sql as sources_sql
from tremorlake.streaming import queries as streaming
from tremorlake.streaming import sql as streaming_sql

REFERENCE_SQL = {
    ingest.backfill: ingest_sql.BACKFILL_SQL,
    ingest.split_window_backfill: ingest_sql.SPLIT_WINDOW_BACKFILL_SQL,
    ingest.backfill_resume: ingest_sql.BACKFILL_RESUME_SQL,
    ingest.archive_rebuild: ingest_sql.ARCHIVE_REBUILD_SQL,
    ingest.yearly_table_publish: ingest_sql.YEARLY_TABLES_SQL,
    catalog.merged_catalog: catalog_sql.MERGED_CATALOG_SQL,
    ingest.feed_landing: ingest_sql.FEED_LANDING_SQL,
    ingest.feed_normalize: ingest_sql.FEED_NORMALIZE_SQL,
    ingest.exploration_ingest: ingest_sql.EXPLORATION_INGEST_SQL,
    ingest.flatten_messages: ingest_sql.FLATTEN_MESSAGES_SQL,
    ingest.warehouse_load: ingest_sql.WAREHOUSE_LOAD_SQL,
    ingest.warehouse_range_read: ingest_sql.WAREHOUSE_RANGE_READ_SQL,
    ingest.window_reload: ingest_sql.WINDOW_RELOAD_SQL,
    ingest.monthly_append: ingest_sql.MONTHLY_APPEND_SQL,
    ingest.legacy_warehouse_append: ingest_sql.LEGACY_WAREHOUSE_APPEND_SQL,
    ingest.legacy_migration: ingest_sql.LEGACY_MIGRATION_SQL,
    plans.calendar_windows: plans_sql.CALENDAR_WINDOWS_SQL,
    plans.window_labels: plans_sql.REQUEST_LABELS_SQL,
    plans.window_event_counts: plans_sql.WINDOW_EVENT_COUNTS_SQL,
    plans.window_split_plan: plans_sql.WINDOW_SPLIT_PLAN_SQL,
    plans.window_coverage: plans_sql.WINDOW_COVERAGE_SQL,
    catalog.latest_events: catalog_sql.LATEST_EVENTS_SQL,
    catalog.revision_upsert: catalog_sql.REVISION_UPSERT_SQL,
    catalog.revision_changes: catalog_sql.REVISION_CHANGES_SQL,
    catalog.revision_history: catalog_sql.REVISION_HISTORY_SQL,
    catalog.catalog_as_of: catalog_sql.CATALOG_AS_OF_SQL,
    catalog.daily_summary_refresh: catalog_sql.DAILY_SUMMARY_SQL,
    quality.response_audit: quality_sql.RESPONSE_AUDIT_SQL,
    quality.feed_envelope: quality_sql.FEED_ENVELOPE_SQL,
    quality.envelope_check: quality_sql.ENVELOPE_CHECK_SQL,
    quality.load_reconciliation: quality_sql.LOAD_RECONCILIATION_SQL,
    quality.feed_key_drift: quality_sql.FEED_KEY_DRIFT_SQL,
    quality.time_bounds: quality_sql.TIME_BOUNDS_SQL,
    quality.column_profile: quality_sql.COLUMN_PROFILE_SQL,
    quality.ordered_preview: quality_sql.NEWEST_ROWS_SQL,
    quality.event_validation: quality_sql.EVENT_VALIDATION_SQL,
    quality.overlap_duplicates: quality_sql.OVERLAP_DUPLICATES_SQL,
    quality.region_spellings: quality_sql.REGION_SPELLINGS_SQL,
    quality.region_aliases: quality_sql.REGION_ALIASES_SQL,
    quality.swapped_positions: quality_sql.SWAPPED_POSITIONS_SQL,
    quality.arrival_delays: quality_sql.ARRIVAL_DELAYS_SQL,
    quality.network_silences: quality_sql.NETWORK_SILENCES_SQL,
    reports.top_regions: reports_sql.TOP_REGIONS_SQL,
    reports.region_counts: reports_sql.REGION_COUNTS_SQL,
    reports.strongest_per_region: reports_sql.STRONGEST_PER_REGION_SQL,
    reports.impact_summary: reports_sql.IMPACT_SUMMARY_SQL,
    reports.daily_activity: reports_sql.DAILY_ACTIVITY_SQL,
    reports.region_period_rollup: reports_sql.REGION_PERIOD_ROLLUP_SQL,
    reports.magnitude_depth_table: reports_sql.MAGNITUDE_DEPTH_TABLE_SQL,
    reports.local_hour_profile: reports_sql.LOCAL_HOUR_PROFILE_SQL,
    reports.network_quality: reports_sql.NETWORK_QUALITY_SQL,
    reports.magnitude_bias: reports_sql.MAGNITUDE_BIAS_SQL,
    reports.product_coverage: reports_sql.PRODUCT_COVERAGE_SQL,
    reports.contributor_pairs: reports_sql.CONTRIBUTOR_PAIRS_SQL,
    reports.map_grid: reports_sql.MAP_GRID_SQL,
    seismology.magnitude_frequency: seismology_sql.MAGNITUDE_FREQUENCY_SQL,
    seismology.b_value: seismology_sql.B_VALUE_SQL,
    seismology.cumulative_energy: seismology_sql.CUMULATIVE_ENERGY_SQL,
    seismology.inter_event_times: seismology_sql.INTER_EVENT_TIMES_SQL,
    seismology.activity_spikes: seismology_sql.ACTIVITY_SPIKES_SQL,
    seismology.aftershock_counts: seismology_sql.AFTERSHOCK_COUNTS_SQL,
    seismology.aftershock_decay: seismology_sql.AFTERSHOCK_DECAY_SQL,
    seismology.aftershock_trees: seismology_sql.AFTERSHOCK_TREES_SQL,
    seismology.cross_network_matches: seismology_sql.CROSS_NETWORK_MATCHES_SQL,
    seismology.event_identity_groups: seismology_sql.IDENTITY_GROUPS_SQL,
    seismology.seismic_zones: seismology_sql.SEISMIC_ZONES_SQL,
    streaming.stream_feed_ingest: streaming_sql.FEED_INGEST_SQL,
    streaming.stream_warehouse_load: streaming_sql.WAREHOUSE_LOAD_SQL,
    streaming.stream_swarms: streaming_sql.SWARMS_SQL,
    streaming.stream_latest_revision: streaming_sql.LATEST_REVISION_SQL,
    streaming.stream_region_activity: streaming_sql.REGION_ACTIVITY_SQL,
    streaming.stream_first_alerts: streaming_sql.FIRST_ALERTS_SQL,
    streaming.stream_review_delay: streaming_sql.REVIEW_DELAY_SQL,
    streaming.stream_magnitude_shifts: streaming_sql.MAGNITUDE_SHIFTS_SQL,
    sources.feed_parse: sources_sql.PARSED_BODIES_SQL,
    sources.parquet_scan: sources_sql.FLAT_ROWS_SQL,
    sinks.raw_json_sink: sinks_sql.ARCHIVED_BODIES_SQL,
    sinks.raw_parquet_sink: sinks_sql.RAW_ROWS_SQL,
    sinks.monthly_append_sink: sinks_sql.MONTH_FOLDERS_SQL,
    sinks.warehouse_append: sinks_sql.ROWS_PER_EVENT_SQL,
    sinks.day_partition: sinks_sql.DAY_FOLDERS_SQL,
    sinks.region_cluster: sinks_sql.REGION_CLUSTERS_SQL,
    sinks.year_route: sinks_sql.YEAR_TABLES_SQL,
    operators.time_range_filter: operators_sql.ROWS_IN_WINDOW_SQL,
    operators.explode_features: operators_sql.FEATURE_ROWS_SQL,
    operators.attach_metadata: operators_sql.FEATURE_METADATA_SQL,
    operators.flatten_structs: operators_sql.FLAT_PROPERTIES_SQL,
    operators.split_coordinates: operators_sql.COORDINATES_SQL,
    operators.drop_columns: operators_sql.EXPANDED_COLUMNS_SQL,
    operators.add_datetime_columns: operators_sql.DATETIME_COLUMNS_SQL,
    operators.strip_prefix: operators_sql.BARE_NAMES_SQL,
    operators.select_columns: operators_sql.WAREHOUSE_ROWS_SQL,
    operators.conform_schema: operators_sql.LEGACY_ROWS_SQL,
    functions.nullable_int_cast: functions_sql.WHOLE_COUNTS_SQL,
    functions.epoch_ms_to_datetime: functions_sql.TIMESTAMPS_SQL,
    functions.extract_region: functions_sql.REGIONS_SQL,
    functions.extract_region_untrimmed: functions_sql.UNTRIMMED_REGIONS_SQL,
}

# Only batched Python execution is allowed: Parquet footer reads and Unicode normalization of distinct regions.
PYTHON_PLAN_NODES = {
    ingest.warehouse_load: {"MapInPandas"},
    quality.region_spellings: {"ArrowEvalPython"},
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    result_df = results[query].result()
    assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_executed_plans_have_no_cross_joins_or_unexpected_python_nodes(
    results, event_log, query
):
    results[query].result()
    plan_nodes = event_log.operators(query.__name__)
    assert not plan_nodes & {"CartesianProduct", "BroadcastNestedLoopJoin"}
    python_nodes = {
        name for name in plan_nodes if re.search("Python|InPandas|InArrow", name)
    }
    assert python_nodes <= PYTHON_PLAN_NODES.get(query, set())


def test_compacted_day_partitions_match_reference_sql(spark, data_dir):
    partitions_df = ingest.warehouse_compaction(spark, data_dir)
    assert_matches_sql(
        partitions_df.drop("files_before", "files_after"),
        ingest_sql.COMPACTED_DAYS_SQL,
        data_dir,
    )
    file_counts = partitions_df.select("files_before", "files_after").collect()
    assert {after for _, after in file_counts} == {1}
    assert max(before for before, _ in file_counts) > 1

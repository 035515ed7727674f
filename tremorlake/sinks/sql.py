"""Reference SQL for the expected contents of the sink tables."""

from tremorlake.sql import WAREHOUSE_PROJECTION

_TRANSFORMED_SUBQUERY = f"(SELECT {WAREHOUSE_PROJECTION} FROM raw_quakes)"
_SUMMARY_AGGREGATES = (
    "count(*) AS row_count, min(time) AS min_time, max(time) AS max_time"
)

ARCHIVED_BODIES_SQL = """
SELECT request_id, response_id, schedule_name, window_start, strlen(body) AS body_bytes,
       sha256(body) AS body_sha256
FROM feed_responses
"""

RAW_ROWS_SQL = "SELECT * FROM raw_quakes"

MONTH_FOLDERS_SQL = f"""
SELECT year(time)::INT AS event_year, month(time)::INT AS event_month, {_SUMMARY_AGGREGATES}
FROM {_TRANSFORMED_SUBQUERY} GROUP BY ALL
"""

ROWS_PER_EVENT_SQL = f"SELECT id, {_SUMMARY_AGGREGATES} FROM {_TRANSFORMED_SUBQUERY} WHERE time IS NOT NULL GROUP BY ALL"

DAY_FOLDERS_SQL = f"""
SELECT strftime(time, 'event_year=%Y/event_date=%Y-%m-%d') AS folder, {_SUMMARY_AGGREGATES}
FROM {_TRANSFORMED_SUBQUERY} WHERE time IS NOT NULL GROUP BY ALL
"""

REGION_CLUSTERS_SQL = f"""
SELECT time::DATE AS event_date, region, count(*) AS row_count, true AS together
FROM {_TRANSFORMED_SUBQUERY} WHERE time IS NOT NULL GROUP BY ALL
"""

YEAR_TABLES_SQL = f"""
SELECT 'earthquake' || year(time) AS table_name, {_SUMMARY_AGGREGATES}
FROM {_TRANSFORMED_SUBQUERY} WHERE time IS NOT NULL GROUP BY ALL
"""

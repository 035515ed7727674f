"""Plain SQL queries for the expected table contents after each ingestion job."""

from tremorlake.schemas import DEPTH, LATITUDE, LONGITUDE
from tremorlake.sql import (
    DAY_COLUMNS,
    FEATURES_CTE,
    FLAT_COLUMNS,
    FRACTIONAL_COUNT_PREDICATE,
    IN_WINDOW_PREDICATE,
    LEGACY_PROJECTION,
    MESSAGES_CTE,
    RESPONSES_CTE,
    WAREHOUSE_PROJECTION,
    INTEGER_COUNTS_PROJECTION,
    WINDOW_COLUMNS,
    WINDOWS_CTE,
    chosen,
)

_PLANNED_RESPONSES_SQL = (
    f"(SELECT * FROM responses SEMI JOIN windows USING ({WINDOW_COLUMNS}))"
)
_MONTHLY_RESPONSES_SQL = (
    f"(SELECT * FROM {_PLANNED_RESPONSES_SQL} WHERE schedule_name = 'monthly')"
)
_WAREHOUSE_ROWS_SQL = (
    f"(SELECT {WAREHOUSE_PROJECTION} FROM raw_quakes WHERE properties_time IS NOT NULL)"
)


def _parse_decimal_sql(column: str) -> str:
    return rf"if(regexp_full_match(old.{column}, '-?[0-9]+(\.[0-9]+)?'), old.{column}, NULL)::DOUBLE"


BACKFILL_SQL = f"""
WITH {WINDOWS_CTE}, {RESPONSES_CTE}, {chosen(_MONTHLY_RESPONSES_SQL)}, {FEATURES_CTE}
SELECT *, {DAY_COLUMNS} FROM (SELECT {WAREHOUSE_PROJECTION} FROM kept)
"""

SPLIT_WINDOW_BACKFILL_SQL = f"""
WITH {WINDOWS_CTE}, {RESPONSES_CTE}, {chosen(_PLANNED_RESPONSES_SQL)}, {FEATURES_CTE}
SELECT schedule_name, id, mag, time, updated, region, time::DATE AS event_date
FROM (SELECT schedule_name, {WAREHOUSE_PROJECTION} FROM kept)
QUALIFY rank() OVER (
    PARTITION BY event_date ORDER BY schedule_name = 'monthly', schedule_name DESC) = 1
"""

BACKFILL_RESUME_SQL = f"""
WITH {WINDOWS_CTE}, {RESPONSES_CTE}, {chosen(_MONTHLY_RESPONSES_SQL)}, {FEATURES_CTE}
SELECT window_start, window_end, if(window_start < DATE '2019-07-01', 1, 2) AS finished_in_run,
       count(properties_time) AS row_count, epoch_ms(min(properties_time)) AS min_time,
       epoch_ms(max(properties_time)) AS max_time
FROM (SELECT DISTINCT window_start, window_end FROM documents)
LEFT JOIN kept USING (window_start, window_end)
GROUP BY ALL
"""

FEED_LANDING_SQL = f"""
WITH {WINDOWS_CTE}, {RESPONSES_CTE}, {chosen(_PLANNED_RESPONSES_SQL)}
SELECT request_id, response_id, schedule_name, window_start, strlen(body) AS body_bytes,
       sha256(body) AS body_sha256
FROM documents
"""

FEED_NORMALIZE_SQL = f"""
WITH {RESPONSES_CTE}, {chosen()}, {FEATURES_CTE}
SELECT response_id, window_start, {FLAT_COLUMNS} FROM kept
"""

EXPLORATION_INGEST_SQL = f"""
WITH {RESPONSES_CTE}, {chosen()}, {FEATURES_CTE}
SELECT {FLAT_COLUMNS}, epoch_ms(metadata_generated) AS metadata_generated_datetime,
       epoch_ms(properties_time) AS properties_time_datetime,
       epoch_ms(properties_updated) AS properties_updated_datetime
FROM (SELECT {INTEGER_COUNTS_PROJECTION} FROM features WHERE NOT {FRACTIONAL_COUNT_PREDICATE})
"""

FLATTEN_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE} SELECT {INTEGER_COUNTS_PROJECTION} FROM flat_messages WHERE NOT {FRACTIONAL_COUNT_PREDICATE}
"""

WAREHOUSE_LOAD_SQL = f"SELECT *, {DAY_COLUMNS} FROM {_WAREHOUSE_ROWS_SQL}"

WAREHOUSE_RANGE_READ_SQL = f"""
SELECT id, time, updated, mag, place, region, time::DATE AS event_date
FROM {_WAREHOUSE_ROWS_SQL}
WHERE region = 'Rimevorra' AND time >= TIMESTAMP '2019-07-09 12:00:00' AND time < DATE '2020-02-01'
"""

WINDOW_RELOAD_SQL = f"""
SELECT id, mag, time, updated, region, time::DATE AS event_date
FROM (
    SELECT * FROM {_WAREHOUSE_ROWS_SQL} WHERE time < DATE '2019-07-01' OR time >= DATE '2019-07-15'
    UNION ALL
    SELECT {WAREHOUSE_PROJECTION} FROM raw_quakes
    WHERE window_start >= DATE '2019-07-01' AND window_end <= DATE '2019-07-15' AND {IN_WINDOW_PREDICATE}
)
"""

MONTHLY_APPEND_SQL = f"""
SELECT * REPLACE (string_split(place, ',')[-1] AS region), year(time)::INT AS event_year,
       month(time)::INT AS event_month
FROM (SELECT {WAREHOUSE_PROJECTION} FROM raw_quakes)
"""

LEGACY_WAREHOUSE_APPEND_SQL = f"""
WITH {RESPONSES_CTE}, {chosen()}, {FEATURES_CTE}
SELECT * FROM legacy_warehouse
UNION ALL
SELECT {LEGACY_PROJECTION} FROM (SELECT {WAREHOUSE_PROJECTION} FROM kept) AS stored
"""

LEGACY_MIGRATION_SQL = rf"""
WITH corrected AS (
    SELECT DISTINCT * REPLACE (
        try_cast(if(regexp_full_match(tz, '-?[0-9]+(\.0+)?'), tz, NULL) AS BIGINT) AS tz,
        {_parse_decimal_sql(LONGITUDE)} AS {LATITUDE},
        {_parse_decimal_sql(LATITUDE)} AS {LONGITUDE},
        {_parse_decimal_sql(DEPTH)} AS {DEPTH})
    FROM legacy_warehouse AS old
)
SELECT *, {DAY_COLUMNS} FROM corrected
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST) = 1
"""

# File counts are omitted because they depend on how the appended data was partitioned.
COMPACTED_DAYS_SQL = """
SELECT time::DATE AS event_date, count(*) AS row_count, count(DISTINCT region) AS regions,
       min(time) AS min_time, max(time) AS max_time
FROM legacy_warehouse GROUP BY ALL
"""

ARCHIVE_REBUILD_SQL = f"""
SELECT unnest(['normalize', 'load']) AS from_stage, * FROM ({BACKFILL_SQL})"""

YEARLY_TABLES_SQL = """
WITH newest AS (
    SELECT id, properties.status FROM quake_updates
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY properties.updated DESC NULLS LAST, update_id DESC) = 1
), loaded AS (
    SELECT id, epoch_ms(properties_time) AS time, window_start
    FROM raw_quakes WHERE properties_time IS NOT NULL
), stages AS (
    SELECT 'create' AS stage, * FROM loaded WHERE window_start < DATE '2019-07-01'
    UNION ALL
    SELECT 'append', * FROM loaded
    UNION ALL
    SELECT unnest(['withdraw', 'compact']), *
    FROM loaded ANTI JOIN (SELECT id FROM newest WHERE status = 'deleted') USING (id)
)
SELECT stage, 'earthquake' || year(time) AS table_name, count(*) AS row_count,
       count(DISTINCT id) AS events, min(time) AS min_time, max(time) AS max_time
FROM stages GROUP BY ALL"""

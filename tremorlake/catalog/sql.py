"""Reference SQL for the catalog queries."""

from tremorlake.seismology.sql import IDENTITY_GROUPS_SQL
from tremorlake.sql import (
    DAY_COLUMNS,
    EVENTS_CTE,
    FRACTIONAL_COUNT_PREDICATE,
    MESSAGES_CTE,
    WAREHOUSE_PROJECTION,
    WAREHOUSE_COLUMNS,
    INTEGER_COUNTS_PROJECTION,
)

_ALL_VERSIONS_CTE = f"""
{MESSAGES_CTE}, pooled AS (
    SELECT 'batch' AS origin, batch_id AS sequence_no, epoch_ms(metadata_generated) AS known_at,
           {WAREHOUSE_PROJECTION}
    FROM raw_quakes
    UNION ALL
    SELECT 'message', * FROM messages WHERE id IS NOT NULL
)"""

LATEST_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT {WAREHOUSE_COLUMNS}, stored_rows
FROM events JOIN (SELECT id, count(*) AS stored_rows FROM raw_quakes GROUP BY id) USING (id)
"""

REVISION_UPSERT_SQL = f"""
WITH {MESSAGES_CTE}, contenders AS (
    SELECT false AS is_message, batch_id AS sequence_no, {WAREHOUSE_PROJECTION}
    FROM raw_quakes WHERE properties_time IS NOT NULL
    UNION ALL
    SELECT true, update_id, {WAREHOUSE_PROJECTION}
    FROM (SELECT {INTEGER_COUNTS_PROJECTION} FROM flat_messages WHERE NOT {FRACTIONAL_COUNT_PREDICATE})
    WHERE id IS NOT NULL AND properties_time IS NOT NULL AND properties_updated IS NOT NULL
)
SELECT {WAREHOUSE_COLUMNS}, {DAY_COLUMNS} FROM contenders
QUALIFY NOT (is_message AND status IS NOT DISTINCT FROM 'deleted') AND row_number() OVER (
    PARTITION BY id ORDER BY updated DESC NULLS LAST, is_message DESC, sequence_no DESC) = 1
"""

REVISION_CHANGES_SQL = """
WITH revisions AS (
    SELECT update_id, id, properties AS new, geometry.coordinates AS position,
           lag(update_id) OVER earlier AS previous_update_id, lag(properties) OVER earlier AS old,
           lag(geometry.coordinates) OVER earlier AS old_position
    FROM (SELECT DISTINCT * FROM quake_updates)
    WHERE id IS NOT NULL AND properties.updated IS NOT NULL
    WINDOW earlier AS (PARTITION BY id ORDER BY properties.updated, update_id)
)
SELECT update_id, id, previous_update_id,
       concat_ws(',', if(old.alert IS DISTINCT FROM new.alert, 'alert', NULL),
                 if(old_position IS DISTINCT FROM position, 'coordinates', NULL),
                 if(old.mag IS DISTINCT FROM new.mag, 'mag', NULL),
                 if(old.magType IS DISTINCT FROM new.magType, 'magType', NULL),
                 if(old.place IS DISTINCT FROM new.place, 'place', NULL),
                 if(old.status IS DISTINCT FROM new.status, 'status', NULL),
                 if(old.time IS DISTINCT FROM new.time, 'time', NULL),
                 if(old.type IS DISTINCT FROM new.type, 'type', NULL)) AS changed_fields,
       old.mag AS old_mag, new.mag AS new_mag
FROM revisions WHERE previous_update_id IS NOT NULL AND changed_fields <> ''
"""

REVISION_HISTORY_SQL = f"""
WITH {_ALL_VERSIONS_CTE}, versions AS (
    SELECT * FROM pooled WHERE updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY origin DESC, sequence_no DESC) = 1
)
SELECT id, updated AS valid_from, lead(updated) OVER in_order AS valid_to,
       (row_number() OVER in_order)::INT AS version_no, mag, place, status,
       valid_to IS NULL AND status IS DISTINCT FROM 'deleted' AS is_current
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY updated)
"""

CATALOG_AS_OF_SQL = f"""
WITH {_ALL_VERSIONS_CTE}
SELECT id, time, updated, mag, status, region, origin FROM pooled
WHERE known_at < DATE '2019-07-15'
QUALIFY status IS DISTINCT FROM 'deleted' AND row_number() OVER (
    PARTITION BY id ORDER BY updated DESC NULLS LAST, origin DESC, sequence_no DESC) = 1
"""

DAILY_SUMMARY_SQL = f"""
WITH {MESSAGES_CTE}, newest AS (
    SELECT * FROM messages WHERE id IS NOT NULL AND time IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, update_id DESC) = 1
)
SELECT time::DATE AS event_date, region, count(*) AS events, max(mag) AS max_mag
FROM newest WHERE status IS DISTINCT FROM 'deleted' GROUP BY ALL
"""

MERGED_CATALOG_SQL = f"""
WITH reports AS (SELECT * FROM ({LATEST_EVENTS_SQL}) JOIN ({IDENTITY_GROUPS_SQL}) USING (id))
SELECT {WAREHOUSE_COLUMNS}, group_size AS reports,
       count(DISTINCT net) OVER (PARTITION BY group_id) AS networks
FROM reports
QUALIFY row_number() OVER (
    PARTITION BY group_id
    ORDER BY lower(status) IS DISTINCT FROM 'reviewed', updated DESC NULLS LAST, id) = 1"""

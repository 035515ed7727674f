"""Reference SQL for the contents of the streaming tables once all input has been processed."""

from tremorlake.schemas import POSITION_SCHEMA
from tremorlake.sql import (
    USABLE_DOCUMENTS_CTE,
    DAY_COLUMNS,
    EVENTS_CTE,
    FEATURES_CTE,
    MESSAGES_CTE,
    RESPONSES_CTE,
    WAREHOUSE_PROJECTION,
    comma_join,
)

FEED_INGEST_SQL = f"""
WITH {RESPONSES_CTE}, {USABLE_DOCUMENTS_CTE}, {FEATURES_CTE}
SELECT response_id, feature_no, id, mag, time, updated, {comma_join(POSITION_SCHEMA.names)}, region,
       time::DATE AS event_date
FROM (SELECT response_id, feature_no, {WAREHOUSE_PROJECTION} FROM kept)
"""

WAREHOUSE_LOAD_SQL = f"""
SELECT DISTINCT *, {DAY_COLUMNS}
FROM (SELECT batch_id, {WAREHOUSE_PROJECTION} FROM raw_quakes WHERE properties_time IS NOT NULL)
"""

SWARMS_SQL = f"""
WITH paused AS (
    SELECT *, time > lag(time) OVER (PARTITION BY region ORDER BY time) + INTERVAL 6 HOURS AS paused
    FROM (SELECT {WAREHOUSE_PROJECTION} FROM raw_quakes) WHERE time IS NOT NULL AND region <> ''
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY region ORDER BY time) AS run_no
    FROM paused
)
SELECT region, min(time) AS first_time, max(time) AS last_time, count(DISTINCT id) AS events,
       max(mag) AS max_mag
FROM numbered GROUP BY region, run_no HAVING events >= 3
"""

LATEST_REVISION_SQL = f"""
WITH {MESSAGES_CTE}
SELECT id, update_id, time, updated, mag, status, region FROM messages
WHERE id IS NOT NULL AND updated IS NOT NULL
QUALIFY status IS DISTINCT FROM 'deleted'
    AND row_number() OVER (PARTITION BY id ORDER BY updated DESC, update_id DESC) = 1
"""

REGION_ACTIVITY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 6 HOURS, time) - to_hours(6 * back) AS period_start,
       period_start + INTERVAL 24 HOURS AS period_end, region, count(*) AS messages,
       max(mag) AS max_mag
FROM messages, range(4) AS steps(back)
WHERE time IS NOT NULL AND status IS DISTINCT FROM 'deleted' GROUP BY ALL
"""

FIRST_ALERTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT id, update_id, received_at, mag, place,
       floor(epoch_us(received_at) / 1000)::BIGINT - epoch_ms(time) AS delay_ms
FROM messages
WHERE id IS NOT NULL AND status IS DISTINCT FROM 'deleted'
    AND (mag >= 5 OR tsunami = 1 OR alert IN ('orange', 'red'))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, update_id) = 1
"""

REVIEW_DELAY_SQL = f"""
WITH {MESSAGES_CTE}, automatic AS (
    SELECT * FROM messages WHERE id IS NOT NULL AND lower(status) = 'automatic'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, update_id) = 1
)
SELECT a.id, a.received_at AS automatic_at, a.mag AS automatic_mag, r.received_at AS reviewed_at,
       r.mag AS reviewed_mag,
       (epoch_us(r.received_at) - epoch_us(a.received_at)) // 1000 AS delay_ms
FROM automatic AS a
LEFT JOIN messages AS r ON r.id = a.id AND lower(r.status) = 'reviewed'
    AND r.received_at BETWEEN a.received_at AND a.received_at + INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY r.received_at, r.update_id) = 1
"""

MAGNITUDE_SHIFTS_SQL = f"""
WITH {EVENTS_CTE}, {MESSAGES_CTE}
SELECT update_id, id, events.mag AS stored_mag, messages.mag AS new_mag,
       messages.mag - events.mag AS mag_shift
FROM messages JOIN events USING (id)
WHERE messages.updated > events.updated AND abs(mag_shift) >= 0.25
"""

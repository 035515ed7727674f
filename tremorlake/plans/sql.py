"""Plain SQL equivalents of the load planning queries."""

from tremorlake.sql import EVENTS_CTE, RESPONSES_CTE, WINDOW_COLUMNS, WINDOWS_CTE

_LABELS = """
'https://quakes.example/query?format=geojson&starttime=' || window_start || '&endtime='
    || window_end AS request_url,
'raw/json/data_' || window_start || '.json' AS json_path,
'raw/parquet/data_' || window_start || '.parquet' AS parquet_path,
'earthquake' || year(window_start) AS table_name"""

CALENDAR_WINDOWS_SQL = f"WITH {WINDOWS_CTE} SELECT *, {_LABELS} FROM windows"

REQUEST_LABELS_SQL = (
    f"SELECT DISTINCT request_id, {WINDOW_COLUMNS}, {_LABELS} FROM feed_responses"
)

WINDOW_EVENT_COUNTS_SQL = f"""
WITH {WINDOWS_CTE}, {EVENTS_CTE}
SELECT {WINDOW_COLUMNS}, count(id) AS events, count(DISTINCT time::DATE) AS active_days
FROM windows LEFT JOIN events ON time >= window_start AND time < window_end
GROUP BY ALL
"""

WINDOW_SPLIT_PLAN_SQL = f"""
WITH RECURSIVE {EVENTS_CTE},
days AS (
    SELECT day, events, date_trunc('month', day)::DATE AS month,
           row_number() OVER (PARTITION BY month ORDER BY day) AS day_no
    FROM (SELECT time::DATE AS day, count(*) AS events
          FROM events WHERE time IS NOT NULL GROUP BY day)
), limits AS (
    SELECT ceil(sum(events) / count(DISTINCT month))::BIGINT AS cap FROM days
), walk AS (
    SELECT month, day_no, month AS window_start, events AS held FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.month, days.day_no, if(held + events > cap, day, window_start),
           if(held + events > cap, events, held + events)
    FROM walk JOIN days ON days.month = walk.month AND days.day_no = walk.day_no + 1, limits
)
SELECT window_start,
       coalesce(lead(window_start) OVER (PARTITION BY month ORDER BY window_start),
                (month + INTERVAL 1 MONTH)::DATE) AS window_end,
       max(held) AS events, (SELECT cap FROM limits) AS cap
FROM walk GROUP BY month, window_start
"""

WINDOW_COVERAGE_SQL = f"""
WITH {WINDOWS_CTE}, {RESPONSES_CTE},
coverage AS (
    SELECT {WINDOW_COLUMNS}, planned, count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (usable) AS landed
    FROM (SELECT *, true AS planned FROM windows) FULL JOIN responses USING ({WINDOW_COLUMNS})
    GROUP BY ALL
)
SELECT * EXCLUDE (planned),
       CASE WHEN planned IS NULL THEN 'unplanned' WHEN requests = 0 THEN 'missing'
            WHEN landed = 0 THEN 'failed' WHEN landed < requests THEN 'partial'
            ELSE 'complete' END AS state
FROM coverage
"""

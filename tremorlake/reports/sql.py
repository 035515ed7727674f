"""Reference SQL queries for the exact (non-approximate) reports."""

from tremorlake.sql import (
    EVENTS_CTE,
    FEATURES_CTE,
    MESSAGES_CTE,
    VALID_COORDINATES_PREDICATE,
    RESPONSES_CTE,
    chosen,
    entries,
    region,
)

TOP_REGIONS_SQL = f"""
WITH {RESPONSES_CTE}, {chosen()}, {FEATURES_CTE}
SELECT (row_number() OVER (ORDER BY events DESC, region))::INT AS rank_no, region, events
FROM (SELECT {region("properties_place")} AS region, count(*) AS events
      FROM features WHERE properties_place IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 20
"""

REGION_COUNTS_SQL = f"""
SELECT {region("properties_place")} AS region, count(*) AS row_count
FROM raw_quakes WHERE properties_place IS NOT NULL GROUP BY ALL
"""

STRONGEST_PER_REGION_SQL = f"""
WITH {EVENTS_CTE}
SELECT region, year(time)::INT AS event_year,
       (row_number() OVER (PARTITION BY region, event_year ORDER BY mag DESC, time, id))::INT
       AS rank_no, id, time, mag, place
FROM events WHERE region IS NOT NULL AND time IS NOT NULL AND mag IS NOT NULL QUALIFY rank_no <= 3
"""

IMPACT_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}
SELECT region, count(*) AS events, count(*) FILTER (felt > 0) AS felt_events,
       coalesce(sum(felt) FILTER (felt > 0), 0)::BIGINT AS felt_reports,
       sum(cdi * felt) FILTER (felt > 0) / sum(felt) FILTER (felt > 0 AND cdi IS NOT NULL)
       AS weighted_cdi,
       max(mmi) AS max_mmi, count(*) FILTER (tsunami = 1) AS tsunami_events,
       arg_max(alert, list_position(['green', 'yellow', 'orange', 'red'], alert)) AS worst_alert
FROM events GROUP BY ALL
"""

DAILY_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE}, days AS (
    SELECT time::DATE AS event_date, count(*) AS events, max(mag) AS max_mag
    FROM events WHERE time IS NOT NULL GROUP BY ALL
)
SELECT *, sum(events) OVER (ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS mean_7d,
       (sum(events) OVER (PARTITION BY year(event_date) ORDER BY event_date))::BIGINT
       AS year_to_date
FROM days
"""

REGION_PERIOD_ROLLUP_SQL = f"""
WITH {EVENTS_CTE}
SELECT CASE grouping(event_year, event_month, region)
            WHEN 0 THEN 'month_region' WHEN 1 THEN 'month' WHEN 2 THEN 'year_region'
            WHEN 3 THEN 'year' WHEN 6 THEN 'region' ELSE 'all' END AS grain,
       event_year, event_month, region, count(*) AS events,
       count(*) FILTER (mag >= 4.5) AS strong_events, avg(mag) FILTER (mag <> -9.99) AS mean_mag,
       max(mag) FILTER (mag <> -9.99) AS max_mag
FROM (SELECT *, year(time)::INT AS event_year, month(time)::INT AS event_month FROM events)
WHERE time IS NOT NULL
GROUP BY ROLLUP (event_year, event_month), ROLLUP (region) HAVING count(*) > 0
"""

MAGNITUDE_DEPTH_TABLE_SQL = f"""
WITH {EVENTS_CTE}
SELECT year(time)::INT AS event_year, floor(mag)::INT AS mag_class,
       count(*) FILTER (depth < 70) AS shallow,
       count(*) FILTER (depth >= 70 AND depth < 300) AS intermediate,
       count(*) FILTER (depth >= 300) AS deep, count(*) - count(depth) AS no_depth,
       count(*) AS events
FROM events GROUP BY ALL
"""

LOCAL_HOUR_PROFILE_SQL = f"""
WITH {EVENTS_CTE}, timed AS (
    SELECT lower(type) AS event_type, hour(time + to_minutes(tz)) AS own_hour
    FROM events WHERE time IS NOT NULL AND tz IS NOT NULL
)
SELECT event_type, hours.hour::INT AS local_hour, count(*) FILTER (own_hour = hours.hour) AS events,
       count(*) FILTER (own_hour = hours.hour) / count(*) AS share
FROM timed, range(24) AS hours(hour) GROUP BY ALL
"""

NETWORK_QUALITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT net, year(time)::INT AS event_year, count(*) AS events,
       count(*) FILTER (lower(status) = 'reviewed') / count(*) AS reviewed_share,
       median(gap) AS median_gap, median(rms) AS median_rms, median(nst::DOUBLE) AS median_nst,
       median((updated_ms - time_ms)::DOUBLE) FILTER (updated_ms >= time_ms) AS median_lag_ms
FROM events WHERE time IS NOT NULL GROUP BY ALL
"""

MAGNITUDE_BIAS_SQL = f"""
WITH {MESSAGES_CTE}, shifts AS (
    SELECT first(net ORDER BY updated, update_id) FILTER (lower(status) = 'automatic') AS net,
           last(mag ORDER BY updated, update_id) FILTER (lower(status) = 'reviewed')
           - first(mag ORDER BY updated, update_id) FILTER (lower(status) = 'automatic') AS shift
    FROM messages WHERE id IS NOT NULL AND updated IS NOT NULL AND mag BETWEEN -2 AND 10
    GROUP BY id
)
SELECT net, count(*) AS events, avg(shift) AS mean_shift, stddev(shift) AS stddev_shift,
       max(abs(shift)) AS largest_shift
FROM shifts WHERE shift IS NOT NULL GROUP BY ALL
"""

PRODUCT_COVERAGE_SQL = f"""
WITH {EVENTS_CTE}, supplied AS (
    SELECT net, total, unnest({entries("lower(types)")}) AS product
    FROM (SELECT *, count(*) OVER (PARTITION BY net) AS total FROM events)
)
SELECT net, product, count(*) AS events, count(*) / max(total) AS share FROM supplied GROUP BY ALL
"""

CONTRIBUTOR_PAIRS_SQL = f"""
WITH {EVENTS_CTE}, contributions AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total
    FROM (SELECT id, unnest({entries("lower(sources)")}) AS source FROM events)
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_events,
       count(*) / (max(a.total) + max(b.total) - count(*)) AS overlap
FROM contributions AS a JOIN contributions AS b ON a.id = b.id AND a.source < b.source
GROUP BY ALL
"""

MAP_GRID_SQL = f"""
WITH {EVENTS_CTE}
SELECT cell_degrees, floor(if(longitude = 180, -180, longitude) / cell_degrees)::INT AS cell_x,
       floor(latitude / cell_degrees)::INT AS cell_y, count(*) AS events, max(mag) AS max_mag,
       first(id ORDER BY mag DESC, id) FILTER (mag IS NOT NULL) AS strongest_id
FROM events, unnest([8, 1, 0.125]::DOUBLE[]) AS sizes(cell_degrees)
WHERE {VALID_COORDINATES_PREDICATE} GROUP BY ALL
"""

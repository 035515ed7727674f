"""Reference SQL for the seismological analyses, using brute-force pairwise event comparisons."""

from tremorlake.sql import (
    EVENTS_CTE,
    VALID_COORDINATES_PREDICATE,
    distance_sql,
    entries,
)

_EARTHQUAKES_CTE = f"""
{EVENTS_CTE}, earthquakes AS (
    SELECT * FROM events
    WHERE region IS NOT NULL AND lower(type) = 'earthquake' AND mag BETWEEN -2 AND 10
)"""
_LOCATED_EVENTS_CTE = f"{EVENTS_CTE}, placed AS (SELECT * FROM events WHERE time IS NOT NULL AND {VALID_COORDINATES_PREDICATE})"
_DISTANCE_EXPR = distance_sql("a", "b")

MAGNITUDE_FREQUENCY_SQL = f"""
WITH {_EARTHQUAKES_CTE}, bins AS (
    SELECT region,
           unnest(generate_series(floor(min(mag) * 2)::INT, floor(max(mag) * 2)::INT)) / 2
           AS mag_bin
    FROM earthquakes GROUP BY region
)
SELECT region, mag_bin, count(*) FILTER (mag >= mag_bin AND mag < mag_bin + 0.5) AS events,
       count(*) FILTER (mag >= mag_bin) AS at_or_above
FROM bins JOIN earthquakes USING (region) GROUP BY ALL
"""

B_VALUE_SQL = f"""
WITH {_EARTHQUAKES_CTE}, binned AS (
    SELECT region, floor(10 * mag + 0.5) AS bin FROM earthquakes
), peaks AS (
    SELECT region, bin AS peak FROM binned GROUP BY region, bin
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, bin) = 1
)
SELECT region, peak / 10 AS completeness_mag, count(*) AS complete_events,
       10 / (ln(10) * (avg(bin) - peak + 0.5)) AS b_value
FROM binned JOIN peaks USING (region) WHERE bin >= peak
GROUP BY region, peak HAVING count(*) >= 20
"""

CUMULATIVE_ENERGY_SQL = f"""
WITH {EVENTS_CTE}, days AS (
    SELECT region, time::DATE AS event_date, sum(pow(10, 1.5 * mag + 4.8)) AS energy
    FROM events WHERE region IS NOT NULL AND time IS NOT NULL AND mag BETWEEN -2 AND 10
    GROUP BY ALL
)
SELECT *, sum(energy) OVER (PARTITION BY region ORDER BY event_date) AS cumulative_energy,
       cumulative_energy / sum(energy) OVER (PARTITION BY region) AS released_share
FROM days
"""

INTER_EVENT_TIMES_SQL = f"""
WITH {EVENTS_CTE}, numbered AS (
    SELECT *, {VALID_COORDINATES_PREDICATE} AS placed, row_number() OVER (PARTITION BY region ORDER BY time, id) AS n
    FROM events WHERE region IS NOT NULL AND time IS NOT NULL
)
SELECT b.id, b.region, a.id AS previous_id, b.time_ms - a.time_ms AS wait_ms,
       if(a.placed AND b.placed, {_DISTANCE_EXPR}, NULL) AS distance_km
FROM numbered AS b LEFT JOIN numbered AS a ON a.region = b.region AND a.n = b.n - 1
"""

ACTIVITY_SPIKES_SQL = f"""
WITH {EVENTS_CTE}, days AS (
    SELECT region, time::DATE AS event_date, count(*) AS events
    FROM events WHERE region IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(sum(events) OVER month_before, 0)::BIGINT AS prior_events,
       30 * events / nullif(prior_events, 0) AS ratio
FROM days
WINDOW month_before AS (PARTITION BY region ORDER BY event_date
                        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY events >= 5 AND 6 * events >= prior_events
"""

AFTERSHOCK_COUNTS_SQL = f"""
WITH {_LOCATED_EVENTS_CTE}
SELECT a.id, a.mag, count(b.id) AS aftershocks,
       count(*) FILTER (b.time <= a.time + INTERVAL 24 HOURS) AS first_day,
       max(b.mag) AS max_aftershock_mag
FROM (SELECT * FROM placed WHERE mag >= 6) AS a
LEFT JOIN placed AS b ON b.time > a.time AND b.time <= a.time + INTERVAL 30 DAYS
    AND b.mag < a.mag AND {_DISTANCE_EXPR} <= 100
GROUP BY ALL
"""

AFTERSHOCK_DECAY_SQL = f"""
WITH {_LOCATED_EVENTS_CTE}, delays AS (
    SELECT a.id, a.mag, (b.time_ms - a.time_ms) / 3600000 AS hours
    FROM (SELECT * FROM placed WHERE mag >= 6) AS a
    LEFT JOIN placed AS b ON b.time > a.time AND b.mag < a.mag AND {_DISTANCE_EXPR} <= 100
), bands(after_hours, until_hours) AS (
    VALUES (0, 1), (1, 6), (6, 24), (24, 96), (96, 240), (240, 720)
)
SELECT floor(mag)::INT AS mag_class, after_hours, until_hours, count(DISTINCT id) AS strong_events,
       count(*) FILTER (hours > after_hours AND hours <= until_hours) AS aftershocks,
       aftershocks / strong_events * 24 / (until_hours - after_hours) AS daily_rate
FROM delays, bands GROUP BY mag_class, after_hours, until_hours
"""

AFTERSHOCK_TREES_SQL = f"""
WITH RECURSIVE {_LOCATED_EVENTS_CTE}, parents AS (
    SELECT b.id, first(a.id ORDER BY a.time DESC, a.id) AS parent_id
    FROM placed AS b JOIN placed AS a ON a.time < b.time AND a.time >= b.time - INTERVAL 7 DAYS
    WHERE a.mag >= 4 AND a.mag > b.mag AND {_DISTANCE_EXPR} <= 50
    GROUP BY ALL
), trees AS (
    SELECT id, NULL::VARCHAR AS parent_id, id AS root_id, 0 AS generation
    FROM placed ANTI JOIN parents USING (id) WHERE mag IS NOT NULL
    UNION ALL
    SELECT parents.id, parents.parent_id, root_id, generation + 1
    FROM trees JOIN parents ON parents.parent_id = trees.id
)
SELECT * FROM trees
"""

CROSS_NETWORK_MATCHES_SQL = f"""
WITH {_LOCATED_EVENTS_CTE}
SELECT a.id, b.id AS match_id, b.time_ms - a.time_ms AS offset_ms, {_DISTANCE_EXPR} AS distance_km,
       count(*) OVER (PARTITION BY a.id) AS candidates
FROM placed AS a JOIN placed AS b ON b.time_ms BETWEEN a.time_ms - 16000 AND a.time_ms + 16000
WHERE a.net <> b.net AND distance_km <= 100
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY abs(offset_ms), b.id) = 1
"""

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE listed AS (
    SELECT id, unnest({entries("properties_ids")}) AS other FROM raw_quakes
), links AS (
    SELECT id AS here, other AS there FROM listed UNION SELECT other, id FROM listed
), reached AS (
    SELECT id, id AS node FROM raw_quakes
    UNION
    SELECT id, there FROM reached JOIN links ON here = node
)
SELECT id, min(node) AS group_id, count(*) AS group_size
FROM reached WHERE node IN (SELECT id FROM raw_quakes) GROUP BY id
"""

SEISMIC_ZONES_SQL = f"""
WITH RECURSIVE {EVENTS_CTE}, cells AS (
    SELECT floor(2 * if(longitude = 180, -180, longitude))::INT AS x, floor(2 * latitude)::INT AS y,
           count(*) AS events
    FROM events WHERE {VALID_COORDINATES_PREDICATE} GROUP BY ALL
), busy AS (
    SELECT * FROM cells WHERE events >= (SELECT avg(events) FROM cells)
), reached AS (
    SELECT x AS cell_x, y AS cell_y, events AS own_events, x, y, events FROM busy
    UNION
    SELECT cell_x, cell_y, own_events, busy.*
    FROM reached
    JOIN busy ON abs(busy.y - reached.y) <= 1 AND abs(busy.x - reached.x) IN (0, 1, 719)
)
SELECT cell_x, cell_y, own_events AS events, first(x ORDER BY y, x) AS zone_x, min(y) AS zone_y,
       count(*) AS zone_cells, sum(reached.events)::BIGINT AS zone_events
FROM reached GROUP BY cell_x, cell_y, own_events
"""

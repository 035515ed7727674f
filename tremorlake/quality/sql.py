"""Reference SQL for the data quality audits."""

from tremorlake.schemas import FLAT_SCHEMA, LATITUDE, LONGITUDE, PROPERTIES_SCHEMA
from tremorlake.sql import (
    USABLE_DOCUMENTS_CTE,
    EVENTS_CTE,
    FEATURES_CTE,
    FRACTIONAL_COUNT_PREDICATE,
    IN_WINDOW_PREDICATE,
    MESSAGES_CTE,
    VALID_COORDINATES_PREDICATE,
    RESPONSES_CTE,
    WINDOW_COLUMNS,
    chosen,
    region,
    trim_sql,
)

_FEATURE_COUNT = "json_array_length(doc, '$.features')::BIGINT"

RESPONSE_AUDIT_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, request_id,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR {trim_sql("body")} = '' THEN 'empty_body'
            WHEN NOT fits THEN 'malformed' WHEN NOT usable THEN 'no_features'
            WHEN {_FEATURE_COUNT} = 0 THEN 'no_events' ELSE 'ok' END AS verdict,
       if(usable, {_FEATURE_COUNT}, NULL) AS feature_count,
       usable AND response_id = max(response_id) OVER (PARTITION BY request_id, usable) AS chosen
FROM responses
"""

FEED_ENVELOPE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, doc ->> '$.type' AS doc_type,
       (doc ->> '$.metadata.generated')::BIGINT AS metadata_generated,
       doc ->> '$.metadata.url' AS metadata_url, doc ->> '$.metadata.title' AS metadata_title,
       doc ->> '$.metadata.status' AS metadata_status, doc ->> '$.metadata.api' AS metadata_api,
       (doc ->> '$.metadata.count')::BIGINT AS metadata_count,
       (doc ->> '$.bbox[0]')::DOUBLE AS min_longitude,
       (doc ->> '$.bbox[1]')::DOUBLE AS min_latitude, (doc ->> '$.bbox[2]')::DOUBLE AS min_depth,
       (doc ->> '$.bbox[3]')::DOUBLE AS max_longitude,
       (doc ->> '$.bbox[4]')::DOUBLE AS max_latitude, (doc ->> '$.bbox[5]')::DOUBLE AS max_depth,
       coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), '') AS top_keys,
       if(json_type(doc, '$.features') = 'ARRAY', {_FEATURE_COUNT}, NULL) AS feature_count,
       doc ->> '$.features[0].id' AS first_id
FROM responses WHERE fits
"""

ENVELOPE_CHECK_SQL = f"""
WITH {RESPONSES_CTE}, {USABLE_DOCUMENTS_CTE}, {FEATURES_CTE},
counted AS (
    SELECT response_id, count(*) FILTER (NOT {IN_WINDOW_PREDICATE}) AS outside_window,
           count(*) - count(properties_time) AS missing_time,
           count(id) - count(DISTINCT id) AS repeated_ids
    FROM features GROUP BY ALL
), bounded AS (
    SELECT response_id, [min(x), min(y), min(z), max(x), max(y), max(z)] AS bounds
    FROM (SELECT response_id, {LONGITUDE} AS x, {LATITUDE} AS y, geometry_coordinates_depth AS z
          FROM features)
    WHERE x + y + z IS NOT NULL GROUP BY ALL
)
SELECT response_id, {_FEATURE_COUNT} AS feature_count,
       (doc ->> '$.metadata.count')::BIGINT = feature_count AS count_ok,
       json_extract(doc, '$.bbox')::DOUBLE[] = bounds AS bbox_ok,
       coalesce(outside_window, 0) AS outside_window, coalesce(missing_time, 0) AS missing_time,
       coalesce(repeated_ids, 0) AS repeated_ids
FROM documents LEFT JOIN counted USING (response_id) LEFT JOIN bounded USING (response_id)
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {RESPONSES_CTE}, {chosen()}, {FEATURES_CTE},
outcomes AS (
    SELECT {WINDOW_COLUMNS}, id,
           CASE WHEN properties_time IS NULL THEN 'missing_time' WHEN {FRACTIONAL_COUNT_PREDICATE} THEN 'fractional'
                WHEN NOT {IN_WINDOW_PREDICATE} THEN 'outside_window' ELSE 'loadable' END AS outcome
    FROM features
), headers AS (
    SELECT {WINDOW_COLUMNS}, count(*) AS documents,
           coalesce(sum((doc ->> '$.metadata.count')::BIGINT), 0)::BIGINT AS declared
    FROM documents GROUP BY ALL
)
SELECT headers.*, count(outcome) AS features,
       count(*) FILTER (outcome = 'missing_time') AS missing_time,
       count(*) FILTER (outcome = 'fractional') AS fractional,
       count(*) FILTER (outcome = 'outside_window') AS outside_window,
       count(*) FILTER (outcome = 'loadable') AS loadable,
       count(DISTINCT id) FILTER (outcome = 'loadable') AS distinct_ids
FROM headers LEFT JOIN outcomes USING ({WINDOW_COLUMNS}) GROUP BY ALL
"""

FEED_KEY_DRIFT_SQL = f"""
WITH {RESPONSES_CTE}, objects AS (
    SELECT window_start, unnest(json_extract(doc, '$.features[*].properties')) AS properties
    FROM responses WHERE http_status = 200 AND json_type(doc, '$.features') = 'ARRAY'
), found AS (
    SELECT window_start, unnest(json_keys(properties)) AS key_name,
           unnest(json_type(properties, '$.*')) AS kind
    FROM objects WHERE json_type(properties) = 'OBJECT'
)
SELECT key_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS value_kind,
       count(*) AS features, min(window_start) AS first_window, max(window_start) AS last_window,
       list_contains({PROPERTIES_SCHEMA.names}, key_name) AS known
FROM found GROUP BY ALL
"""

TIME_BOUNDS_SQL = """
SELECT window_start, window_end, count(*) AS row_count, min(properties_time) AS min_ms,
       max(properties_time) AS max_ms, epoch_ms(min_ms) AS min_time, epoch_ms(max_ms) AS max_time,
       count(*) FILTER (epoch_ms(properties_time) < window_start) AS early_rows,
       count(*) FILTER (epoch_ms(properties_time) >= window_end) AS beyond_rows
FROM raw_quakes GROUP BY GROUPING SETS ((window_start, window_end), ())
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{field.name}' AS column_name, {number} AS column_no,
       '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
       count({field.name}) AS non_null,
       count(DISTINCT window_start) - count(DISTINCT window_start) FILTER ({field.name} IS NOT NULL)
       AS empty_windows
FROM raw_quakes""" for number, field in enumerate(FLAT_SCHEMA, start=1))

NEWEST_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY properties_time DESC NULLS LAST, id, batch_id))::INT AS row_no,
       batch_id, id, epoch_ms(properties_time) AS time, properties_mag AS mag,
       properties_place AS place
FROM raw_quakes QUALIFY row_no <= 20
"""

EVENT_VALIDATION_SQL = f"""
SELECT batch_id, id, concat_ws(',',
    if(properties_time IS NULL, 'no_time', NULL),
    if(NOT {IN_WINDOW_PREDICATE}, 'outside_window', NULL),
    if(properties_updated IS NULL, 'no_updated', NULL),
    if(properties_updated < properties_time, 'updated_early', NULL),
    if({LATITUDE} IS NULL OR {LONGITUDE} IS NULL, 'no_position', NULL),
    if(abs({LATITUDE}) > 90 OR abs({LONGITUDE}) > 180, 'bad_position', NULL),
    if(properties_gap < 0 OR properties_gap > 360, 'bad_gap', NULL),
    if(properties_felt < 0 OR properties_nst < 0, 'bad_count', NULL),
    if(properties_tsunami NOT IN (0, 1), 'bad_tsunami', NULL),
    if(properties_status NOT IN ('automatic', 'reviewed'), 'bad_status', NULL)) AS reasons
FROM raw_quakes WHERE reasons <> ''
"""

OVERLAP_DUPLICATES_SQL = """
WITH deliveries AS (
    SELECT id, window_start, window_end, max(properties_updated) AS version
    FROM raw_quakes GROUP BY ALL
)
SELECT a.window_start AS a_start, a.window_end AS a_end, b.window_start AS b_start,
       b.window_end AS b_end, count(*) AS shared_events,
       count(*) FILTER (a.version IS DISTINCT FROM b.version) AS changed_events
FROM deliveries AS a JOIN deliveries AS b USING (id)
WHERE [a.window_start, a.window_end] < [b.window_start, b.window_end]
GROUP BY ALL
"""

REGION_SPELLINGS_SQL = f"""
WITH spellings AS (
    SELECT {region("properties_place")} AS region, count(*) AS row_count
    FROM raw_quakes GROUP BY ALL
)
SELECT region, lower(nfc_normalize(region)) AS folded, row_count,
       first(region) OVER (PARTITION BY folded ORDER BY row_count DESC, region) AS usual_spelling
FROM spellings WHERE region <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

NETWORK_SILENCES_SQL = f"""
WITH {EVENTS_CTE}, silences AS (
    SELECT net, lag(time) OVER (PARTITION BY net ORDER BY time) AS silent_from,
           time AS silent_until, epoch_ms(silent_until) - epoch_ms(silent_from) AS silence_ms
    FROM events WHERE net IS NOT NULL AND time >= DATE '2013-01-01'
)
SELECT net,
       (row_number() OVER (PARTITION BY net ORDER BY silence_ms DESC, silent_from))::INT AS rank_no,
       silent_from, silent_until, silence_ms
FROM silences WHERE silence_ms > 0 QUALIFY rank_no <= 3
"""

REGION_ALIASES_SQL = f"""
WITH towns AS (
    SELECT string_split(locality, ',')[1] AS town, {region("locality")} AS region, count(*) AS n
    FROM (SELECT {trim_sql("regexp_replace(properties_place, '(?s)^.*? of ', '')")} AS locality
          FROM raw_quakes)
    WHERE contains(locality, ',') AND region <> '' GROUP BY ALL
), claims AS (
    SELECT region, usual_name, sum(n) AS n
    FROM (SELECT *, first(region) OVER (PARTITION BY town ORDER BY n DESC, region) AS usual_name
          FROM towns)
    GROUP BY ALL
)
SELECT region, usual_name, (sum(n) OVER (PARTITION BY region))::BIGINT AS row_count,
       n / row_count AS agreement
FROM claims QUALIFY usual_name <> region AND agreement > 0.5
"""

SWAPPED_POSITIONS_SQL = f"""
WITH {EVENTS_CTE}, placed AS (
    SELECT id, region, latitude, longitude,
           if({VALID_COORDINATES_PREDICATE}, [floor(latitude / 4), (floor(longitude / 4) + 45) % 90], NULL) AS here,
           if(abs(longitude) <= 90 AND abs(latitude) <= 180,
              [floor(longitude / 4), (floor(latitude / 4) + 45) % 90], NULL) AS there
    FROM events WHERE region <> ''
), counted AS (
    SELECT id, region, latitude, longitude,
           (SELECT count(*) FROM placed WHERE region = own.region AND here = own.here)
           AS events_here,
           (SELECT count(*) FROM placed WHERE region = own.region AND here = own.there)
           AS events_there
    FROM placed AS own
)
SELECT * FROM counted WHERE events_there >= greatest(3, 10 * events_here)
"""

ARRIVAL_DELAYS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT net, count(*) AS messages, avg((arrived <= time + INTERVAL 1 HOUR)::INT) AS within_hour,
       avg((arrived <= time + INTERVAL 1 DAY)::INT) AS within_day,
       avg((arrived <= time + INTERVAL 7 DAYS)::INT) AS within_week,
       avg((arrived <= time + INTERVAL 30 DAYS)::INT) AS within_month,
       avg((arrived::DATE > last_day(time))::INT) AS after_monthly_load
FROM (SELECT *, date_trunc('millisecond', received_at) AS arrived FROM messages)
WHERE time IS NOT NULL GROUP BY ALL
"""

"""Reference SQL for the source reader queries."""

from tremorlake.sql import FLAT_COLUMNS, RESPONSES_CTE

PARSED_BODIES_SQL = f"""
WITH {RESPONSES_CTE}, parsed AS (SELECT response_id, fits, if(fits, doc, NULL) AS doc FROM responses)
SELECT response_id, fits, doc ->> '$.type' AS doc_type,
       if(json_type(doc, '$.features') = 'ARRAY', json_array_length(doc, '$.features')::BIGINT,
          NULL) AS feature_count,
       list_min((doc ->> '$.features[*].properties.time')::BIGINT[]) AS min_ms,
       list_max((doc ->> '$.features[*].properties.time')::BIGINT[]) AS max_ms
FROM parsed
"""

FLAT_ROWS_SQL = f"SELECT {FLAT_COLUMNS} FROM raw_quakes"

"""Plain SQL equivalents of the scalar conversion queries."""

from tremorlake.sql import (
    FRACTIONAL_COUNT_PREDICATE,
    MESSAGES_CTE,
    INTEGER_COUNTS_PROJECTION,
    region,
)

WHOLE_COUNTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT update_id, properties_felt, properties_nst
FROM (SELECT {INTEGER_COUNTS_PROJECTION} FROM flat_messages WHERE NOT {FRACTIONAL_COUNT_PREDICATE})
"""

TIMESTAMPS_SQL = """
SELECT batch_id, id, epoch_ms(properties_time) AS properties_time,
       epoch_ms(properties_updated) AS properties_updated
FROM raw_quakes
"""

REGIONS_SQL = f"""
SELECT batch_id, id, properties_place, {region("properties_place")} AS region FROM raw_quakes
"""

UNTRIMMED_REGIONS_SQL = """
SELECT batch_id, id, properties_place, string_split(properties_place, ',')[-1] AS region
FROM raw_quakes
"""

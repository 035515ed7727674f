"""Plain SQL equivalents of the reshaping queries."""

from tremorlake import sql
from tremorlake.schemas import (
    DEPTH,
    LATITUDE,
    LONGITUDE,
    METADATA_SCHEMA,
    PROPERTIES_SCHEMA,
)

_FEATURES = f"WITH {sql.RESPONSES_CTE}, {sql.USABLE_DOCUMENTS_CTE}, {sql.FEATURES_CTE}"
_METADATA = sql.comma_join(f"metadata_{name}" for name in METADATA_SCHEMA.names)

ROWS_IN_WINDOW_SQL = f"""
SELECT batch_id, id, window_start, window_end, properties_time FROM raw_quakes WHERE {sql.IN_WINDOW_PREDICATE}
"""

FEATURE_ROWS_SQL = f"{_FEATURES} SELECT response_id, feature_no, id, type FROM features"

FEATURE_METADATA_SQL = (
    f"{_FEATURES} SELECT response_id, feature_no, id, {_METADATA} FROM features"
)

FLAT_PROPERTIES_SQL = f"""
WITH {sql.MESSAGES_CTE} SELECT update_id, id, COLUMNS('^properties_') FROM flat_messages
"""

COORDINATES_SQL = f"""
WITH {sql.MESSAGES_CTE} SELECT update_id, {LATITUDE}, {LONGITUDE}, {DEPTH} FROM flat_messages
"""

EXPANDED_COLUMNS_SQL = f"""
{_FEATURES}
SELECT response_id, feature_no, id, geometry_type, {_METADATA}, {LONGITUDE}, {LATITUDE}, {DEPTH}
FROM features
"""

DATETIME_COLUMNS_SQL = f"""
SELECT {sql.FLAT_COLUMNS}, epoch_ms(metadata_generated) AS metadata_generated_datetime,
       epoch_ms(properties_time) AS properties_time_datetime,
       epoch_ms(properties_updated) AS properties_updated_datetime
FROM raw_quakes
"""

BARE_NAMES_SQL = f"""
SELECT id, {sql.comma_join(f"properties_{name} AS {name}" for name in PROPERTIES_SCHEMA.names)},
       geometry_type, {LATITUDE}, {LONGITUDE}, {DEPTH}, {_METADATA}
FROM raw_quakes
"""

WAREHOUSE_ROWS_SQL = f"SELECT {sql.WAREHOUSE_PROJECTION} FROM raw_quakes"

LEGACY_ROWS_SQL = (
    f"SELECT {sql.LEGACY_PROJECTION} FROM ({WAREHOUSE_ROWS_SQL}) AS stored"
)

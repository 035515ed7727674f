"""Shared fragments for the reference SQL queries.

Each package has a `sql` module that defines the expected results of its queries in DuckDB SQL,
without regard to scalability. The reference queries read the input tables as views of the same
name. They are only used by the tests, which compare every job with its reference query.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

from tremorlake import schemas
from tremorlake.schemas import (
    DEPTH,
    LATITUDE,
    LONGITUDE,
    METADATA_SCHEMA,
    PROPERTIES_SCHEMA,
)

_SQL_TYPES = {
    schemas.STRING: "VARCHAR",
    schemas.BIGINT: "BIGINT",
    schemas.DOUBLE: "DOUBLE",
}
_JSON_TYPES = {
    schemas.STRING: ["VARCHAR"],
    schemas.BIGINT: ["BIGINT", "UBIGINT"],
    schemas.DOUBLE: ["BIGINT", "UBIGINT", "DOUBLE"],
}
_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x85]"


def comma_join(names: Iterable[str]) -> str:
    return ", ".join(names)


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def region(place: str) -> str:
    return trim_sql(f"string_split({place}, ',')[-1]")


def entries(expr: str) -> str:
    """Build SQL that splits a comma-separated string into distinct, trimmed, non-empty entries."""
    parts = (
        f"list_transform(string_split({expr}, ','), lambda part: {trim_sql('part')})"
    )
    return f"list_distinct(list_filter({parts}, lambda entry: entry <> ''))"


def distance_sql(left: str, right: str) -> str:
    """Build SQL for the haversine distance in km between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def decimal_text_sql(expr: str) -> str:
    """Build SQL that formats a double without scientific notation, for values in [1e-20, 1e16)."""
    padded = f"{expr}::VARCHAR::DECIMAL(38, 37)::VARCHAR"
    return f"if({expr}::VARCHAR LIKE '%e%', rtrim({padded}, '0'), {expr}::VARCHAR)"


def _generate_type_checks(path: str, data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        allowed_types = ["OBJECT"]
        for field in data_type:
            yield from _generate_type_checks(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        allowed_types = ["ARRAY"]
        yield from _generate_type_checks(f"{path}[*]", data_type.elementType)
    elif path == "$.metadata.status":
        allowed_types = _JSON_TYPES[schemas.STRING] + _JSON_TYPES[schemas.DOUBLE]
    else:
        allowed_types = _JSON_TYPES[data_type]
    actual_type = f"json_type(doc, '{path}')"
    yield f"list_has_all({[*allowed_types, 'NULL']}, {actual_type if '*' in path else f'[{actual_type}]'})"


def _extract_fields_sql(json_expr: str, parent: str, schema: StructType) -> str:
    return comma_join(
        f"({json_expr} ->> '$.{parent}.{f.name}')::{_SQL_TYPES[f.dataType]} AS {parent}_{f.name}"
        for f in schema
    )


FLAT_COLUMNS = comma_join(schemas.FLAT_SCHEMA.names)
WAREHOUSE_COLUMNS = comma_join(schemas.WAREHOUSE_SCHEMA.names)
WINDOW_COLUMNS = comma_join(schemas.WINDOW_KEY)
DAY_COLUMNS = "year(time)::INT AS event_year, time::DATE AS event_date"

VALID_COORDINATES_PREDICATE = (
    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
)
IN_WINDOW_PREDICATE = "(epoch_ms(properties_time) >= window_start AND epoch_ms(properties_time) < window_end)"
FRACTIONAL_COUNT_PREDICATE = """coalesce(properties_felt <> floor(properties_felt)
    OR properties_nst <> floor(properties_nst), false)"""
INTEGER_COUNTS_PROJECTION = """* REPLACE (try_cast(properties_felt AS BIGINT) AS properties_felt,
    try_cast(properties_nst AS BIGINT) AS properties_nst)"""

# Projects flat rows to the 31 warehouse columns.
WAREHOUSE_PROJECTION = comma_join(
    [
        "id",
        *(
            (
                f"epoch_ms(properties_{name}) AS {name}"
                if name in ("time", "updated")
                else f"properties_{name} AS {name}"
            )
            for name in PROPERTIES_SCHEMA.names
        ),
        *schemas.POSITION_SCHEMA.names,
        f"{region('properties_place')} AS region",
    ]
)

# Projects warehouse rows, aliased as `stored`, to the legacy schema.
LEGACY_PROJECTION = f"""* REPLACE (tz::VARCHAR AS tz,
    {decimal_text_sql(f"stored.{LONGITUDE}")} AS {LATITUDE},
    {decimal_text_sql(f"stored.{LATITUDE}")} AS {LONGITUDE},
    {decimal_text_sql(f"stored.{DEPTH}")} AS {DEPTH})"""

# Common table expressions (CTEs).

WINDOWS_CTE = """
cut_dates AS (
    SELECT schedule_name, last_start, day::DATE AS window_start,
           lead(day::DATE) OVER (PARTITION BY schedule_name ORDER BY day) AS window_end
    FROM load_schedules,
         generate_series(first_start::TIMESTAMP, last_start + INTERVAL 2 MONTH, INTERVAL 1 DAY)
         AS calendar(day)
    WHERE list_contains(cut_days, dayofmonth(day))
), windows AS (
    SELECT schedule_name, window_start, window_end FROM cut_dates WHERE window_start <= last_start
)"""

EVENTS_CTE = f"""
events AS (
    SELECT {WAREHOUSE_PROJECTION}, properties_time AS time_ms, properties_updated AS updated_ms,
           {LATITUDE} AS latitude, {LONGITUDE} AS longitude, {DEPTH} AS depth
    FROM raw_quakes
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY properties_updated DESC NULLS LAST, batch_id DESC) = 1
)"""

MESSAGES_CTE = f"""
flat_messages AS (
    SELECT update_id, received_at, type, id,
           {comma_join(f"properties.{name} AS properties_{name}" for name in PROPERTIES_SCHEMA.names)},
           geometry.type AS geometry_type, geometry.coordinates[2] AS {LATITUDE},
           geometry.coordinates[1] AS {LONGITUDE}, geometry.coordinates[3] AS {DEPTH}
    FROM quake_updates
), messages AS (
    SELECT DISTINCT update_id, received_at, {WAREHOUSE_PROJECTION} FROM flat_messages
)"""

RESPONSES_CTE = f"""
responses AS (
    SELECT *, doc IS NOT NULL AND {" AND ".join(_generate_type_checks("$", schemas.DOCUMENT_SCHEMA))} AS fits,
           coalesce(http_status = 200 AND fits AND json_type(doc, '$.features') = 'ARRAY', false)
           AS usable
    FROM (SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS doc
          FROM feed_responses)
)"""


def chosen(responses: str = "responses") -> str:
    """Build the `documents` CTE, which selects the latest usable response for each request."""
    return f"""
documents AS (
    SELECT * FROM {responses} WHERE usable
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1
)"""


USABLE_DOCUMENTS_CTE = "documents AS (SELECT * FROM responses WHERE usable)"

# Requires a preceding `documents` CTE.
FEATURES_CTE = f"""
features AS (
    SELECT * EXCLUDE (feature), feature ->> '$.type' AS type, feature ->> '$.id' AS id,
           {_extract_fields_sql("feature", "properties", schemas.FEATURE_SCHEMA["properties"].dataType)},
           feature ->> '$.geometry.type' AS geometry_type,
           (feature ->> '$.geometry.coordinates[1]')::DOUBLE AS {LATITUDE},
           (feature ->> '$.geometry.coordinates[0]')::DOUBLE AS {LONGITUDE},
           (feature ->> '$.geometry.coordinates[2]')::DOUBLE AS {DEPTH}
    FROM (SELECT response_id, {WINDOW_COLUMNS}, {_extract_fields_sql("doc", "metadata", METADATA_SCHEMA)},
                 unnest(json_extract(doc, '$.features[*]')) AS feature,
                 generate_subscripts(json_extract(doc, '$.features[*]'), 1)::INT AS feature_no
          FROM documents)
), kept AS (
    SELECT {INTEGER_COUNTS_PROJECTION} FROM features WHERE {IN_WINDOW_PREDICATE} AND NOT {FRACTIONAL_COUNT_PREDICATE}
)"""

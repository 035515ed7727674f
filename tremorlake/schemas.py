"""Event schemas for feed documents, messages, flattened raw rows and warehouse rows."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(
    *schemas: StructType | Mapping[str, DataType], **fields: DataType
) -> StructType:
    """Build a struct of nullable fields. Duplicate names keep their first position and last type."""
    field_types: dict[str, DataType] = {}
    for schema in (*schemas, fields):
        if isinstance(schema, StructType):
            field_types.update((field.name, field.dataType) for field in schema)
        else:
            field_types.update(schema)
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _prefix_fields(prefix: str, schema: StructType) -> dict[str, DataType]:
    return {prefix + field.name: field.dataType for field in schema}


LATITUDE = "geometry_coordinates_latitude"
LONGITUDE = "geometry_coordinates_longitude"
DEPTH = "geometry_coordinates_depth"
POSITION_SCHEMA = record({LATITUDE: DOUBLE, LONGITUDE: DOUBLE, DEPTH: DOUBLE})

# The 26 properties of an event, in feed order.
PROPERTIES_SCHEMA = record(
    mag=DOUBLE,  # Magnitude
    place=STRING,  # Location description, e.g. "12 km NE of Town, Region"
    time=BIGINT,  # Event time, in epoch milliseconds
    updated=BIGINT,  # Last update time, in epoch milliseconds
    tz=BIGINT,  # Local UTC offset in minutes, positive when ahead of UTC
    url=STRING,  # Event page URL
    detail=STRING,  # Event detail document URL
    felt=BIGINT,  # Number of felt reports
    cdi=DOUBLE,  # Intensity derived from felt reports
    mmi=DOUBLE,  # Instrumental intensity
    alert=STRING,  # Alert level, from green to red
    status=STRING,  # automatic, reviewed or deleted (messages only)
    tsunami=BIGINT,  # Tsunami flag, 0 or 1
    sig=BIGINT,  # Significance
    net=STRING,  # Reporting network
    code=STRING,  # Event code assigned by the reporting network
    ids=STRING,  # Associated ids, comma-delimited, e.g. ",a,b,"
    sources=STRING,  # Contributing networks, same format as `ids`
    types=STRING,  # Available products, same format as `ids`
    nst=BIGINT,  # Number of stations used to locate the event
    dmin=DOUBLE,  # Distance to the nearest station, in degrees
    rms=DOUBLE,  # RMS arrival time residual, in seconds
    gap=DOUBLE,  # Largest azimuthal gap between stations, in degrees
    magType=STRING,  # Magnitude measurement method
    type=STRING,  # Event type, e.g. earthquake or quarry blast
    title=STRING,  # Event title
)
PROPERTY_PREFIX = "properties_"

# The six metadata fields of a feed document.
METADATA_SCHEMA = record(
    generated=BIGINT, url=STRING, title=STRING, status=STRING, api=STRING, count=BIGINT
)

# The feed may serialize a count as 3 or 3.0, so counts are parsed as doubles and validated later.
FEATURE_SCHEMA = record(
    type=STRING,
    id=STRING,
    properties=record(PROPERTIES_SCHEMA, felt=DOUBLE, nst=DOUBLE),
    geometry=record(type=STRING, coordinates=ArrayType(DOUBLE)),
)
DOCUMENT_SCHEMA = record(
    type=STRING,
    metadata=METADATA_SCHEMA,
    features=ArrayType(FEATURE_SCHEMA),
    bbox=ArrayType(DOUBLE),
)
DELIVERY_SCHEMA = record(update_id=BIGINT, received_at=TIMESTAMP)
MESSAGE_SCHEMA = record(DELIVERY_SCHEMA, FEATURE_SCHEMA)

SCHEDULE_SCHEMA = record(
    schedule_name=STRING, cut_days=ArrayType(INT), first_start=DATE, last_start=DATE
)
WINDOW_SCHEMA = record(schedule_name=STRING, window_start=DATE, window_end=DATE)
WINDOW_KEY = WINDOW_SCHEMA.fieldNames()
RESPONSE_SCHEMA = record(
    record(response_id=BIGINT, request_id=BIGINT),
    WINDOW_SCHEMA,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

FLAT_FEATURE_SCHEMA = record(
    record(type=STRING, id=STRING),
    _prefix_fields(PROPERTY_PREFIX, PROPERTIES_SCHEMA),
    record(geometry_type=STRING),
    POSITION_SCHEMA,
)
FLAT_SCHEMA = record(FLAT_FEATURE_SCHEMA, _prefix_fields("metadata_", METADATA_SCHEMA))
FLAT_MESSAGE_SCHEMA = record(DELIVERY_SCHEMA, FLAT_FEATURE_SCHEMA)
RAW_BATCH_SCHEMA = record(
    record(batch_id=BIGINT, window_start=DATE, window_end=DATE), FLAT_SCHEMA
)

WAREHOUSE_SCHEMA = record(
    record(id=STRING),
    PROPERTIES_SCHEMA,
    POSITION_SCHEMA,
    region=STRING,
    time=TIMESTAMP,
    updated=TIMESTAMP,
)

# The legacy schema stores these four numeric columns as strings and swaps latitude and longitude.
LEGACY_TEXT_COLUMNS = ("tz", LATITUDE, LONGITUDE, DEPTH)
LEGACY_WAREHOUSE_SCHEMA = record(
    WAREHOUSE_SCHEMA, dict.fromkeys(LEGACY_TEXT_COLUMNS, STRING)
)

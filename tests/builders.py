"""Test data builders with sensible defaults. All places, networks and events are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake import schemas
from tremorlake.catalog.events import get_current_events
from tremorlake.functions.times import epoch_ms
from tremorlake.sources.inputs import INPUT_SCHEMAS, input_path

JULY = (date(2019, 7, 1), date(2019, 8, 1))


def ms(moment: str) -> int:
    return epoch_ms(datetime.fromisoformat(moment))


def properties(**values) -> dict:
    """Build a feature's properties. `time` and `updated` also accept ISO 8601 strings."""
    values = {
        "mag": 2.0,
        "place": "5 km N of Alpha, Beta",
        "time": "2019-07-09T12:00",
        "updated": "2019-07-10T00:00",
        "status": "reviewed",
        "net": "aa",
        "type": "earthquake",
        **values,
    }
    timestamps_ms = {
        name: ms(values[name])
        for name in ("time", "updated")
        if isinstance(values[name], str)
    }
    return {**values, **timestamps_ms}


def feature(event_id="e1", coordinates=(20.0, 10.0, 5.0), **values) -> dict:
    geometry = (
        None
        if coordinates is None
        else {"type": "Point", "coordinates": list(coordinates)}
    )
    return {
        "type": "Feature",
        "id": event_id,
        "properties": properties(**values),
        "geometry": geometry,
    }


def document(*features, **fields) -> str:
    metadata = {"generated": ms("2019-08-01"), "status": 200, "count": len(features)}
    payload = {
        "type": "FeatureCollection",
        "metadata": metadata,
        "features": features,
        **fields,
    }
    return json.dumps(payload, ensure_ascii=False)


def response(
    response_id, body, request_id=None, status=200, window=JULY, schedule="monthly"
) -> dict:
    return {
        "response_id": response_id,
        "request_id": response_id if request_id is None else request_id,
        "schedule_name": schedule,
        "window_start": window[0],
        "window_end": window[1],
        "fetched_at": datetime(2020, 1, 1, 0, response_id % 60),
        "http_status": status,
        "body": body,
    }


def message(update_id, event_id="e1", received_at="2019-07-10T00:05", **values) -> dict:
    envelope = {
        "update_id": update_id,
        "received_at": datetime.fromisoformat(received_at),
    }
    return {**envelope, **feature(event_id, **values)}


def make_raw_row(
    event_id="e1",
    batch_id=1,
    window=JULY,
    latitude=10.0,
    longitude=20.0,
    depth=5.0,
    **values
) -> dict:
    return {
        "batch_id": batch_id,
        "window_start": window[0],
        "window_end": window[1],
        "type": "Feature",
        "id": event_id,
        **{
            schemas.PROPERTY_PREFIX + name: value
            for name, value in properties(**values).items()
        },
        schemas.LATITUDE: latitude,
        schemas.LONGITUDE: longitude,
        schemas.DEPTH: depth,
        "metadata_generated": epoch_ms(window[1]),
    }


def make_legacy_row(event_id="e1", stored=("20.0", "10.0", "5.0"), **values) -> dict:
    """Build a legacy row. `stored` holds the latitude, longitude and depth columns as strings."""
    return {
        "id": event_id,
        "mag": 2.0,
        "time": datetime(2019, 7, 9, 12),
        "updated": datetime(2019, 7, 10),
        "region": "Beta",
        **dict(zip(schemas.POSITION_SCHEMA.names, stored)),
        **values,
    }


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, *rows) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_BATCH_SCHEMA)


def make_events_df(spark: SparkSession, *raw_rows) -> DataFrame:
    return get_current_events(make_raw_df(spark, *raw_rows))


def make_messages_df(spark: SparkSession, *rows) -> DataFrame:
    return make_df(spark, rows, schemas.MESSAGE_SCHEMA)


def make_responses_df(spark: SparkSession, *rows) -> DataFrame:
    return make_df(spark, rows, schemas.RESPONSE_SCHEMA)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all five input tables as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, ()), schema),
            input_path(folder, name),
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows sorted with nulls first, as tuples, or as scalars if one column is requested."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(folder) -> set[str]:
    """Return the relative paths of data files under `folder`. Each write uses new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}

"""Audits of feed responses and their GeoJSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    from_json,
    get,
    inline,
    isnull,
    json_object_keys,
    left,
    lit,
    map_entries,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tremorlake.functions.times import in_window
from tremorlake.schemas import (
    BIGINT,
    METADATA_SCHEMA,
    PROPERTIES_SCHEMA,
    STRING,
    WINDOW_KEY,
    record,
)
from tremorlake.sinks.table import Table
from tremorlake.sources import features as feature_rows
from tremorlake.sources import feed
from tremorlake.workspace import materialize

# The six values of a bounding box, in feed order.
BBOX_COLUMNS = (
    "min_longitude",
    "min_latitude",
    "min_depth",
    "max_longitude",
    "max_latitude",
    "max_depth",
)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# JSON type by first character, after strings are prefixed with "s". Anything else is a number.
_VALUE_KINDS = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def audit_responses(responses: DataFrame, quarantine: Table) -> DataFrame:
    """Return each response's verdict and whether a load selects it; quarantine unusable ones."""
    is_usable = col("usable")
    verdicts = materialize(
        feed.with_verdict(responses)
        .withColumn("feature_count", when(is_usable, col("feature_count")))
        .withColumn("body", when(~is_usable, col("body")))
        .drop("document")
    )
    quarantine.replace(verdicts.filter(~is_usable), scope=verdicts)
    latest_responses = feed.get_latest_responses(verdicts.filter(is_usable)).select(
        "response_id", lit(True).alias("chosen")
    )
    return (
        verdicts.join(latest_responses, "response_id", "left")
        .fillna({"chosen": False})
        .select("response_id", "request_id", "verdict", "feature_count", "chosen")
    )


def extract_envelopes(responses: DataFrame) -> DataFrame:
    """Extract the envelope of each body matching the feed schema, regardless of HTTP status."""
    document = col("document")
    keys = sort_array(array_distinct(json_object_keys("body")))
    return (
        feed.parse_documents(responses)
        .filter("fits")
        .select(
            "response_id",
            document["type"].alias("doc_type"),
            *(
                document["metadata"][name].alias(f"metadata_{name}")
                for name in METADATA_SCHEMA.names
            ),
            *(
                get(document["bbox"], i).alias(name)
                for i, name in enumerate(BBOX_COLUMNS)
            ),
            array_join(keys, ",").alias("top_keys"),
            "feature_count",
            get(document["features"], 0)["id"].alias("first_id"),
        )
    )


def check_envelopes(responses: DataFrame) -> DataFrame:
    """Check each usable document's declared count, bounding box and window against its features."""
    features = col("document.features")
    times = features["properties"]["time"]
    ids = array_compact(features["id"])
    positions = F.filter(
        features["geometry"]["coordinates"],
        lambda position: array_size(array_compact(F.slice(position, 1, 3))) == 3,
    )
    axes = [_axis_values("positions", axis) for axis in range(3)]
    bounds = F.array(*map(array_min, axes), *map(array_max, axes))
    return (
        feed.get_usable_documents(responses)
        .withColumn("positions", positions)
        .select(
            "response_id",
            "feature_count",
            (col("document.metadata.count") == col("feature_count")).alias("count_ok"),
            when(size("positions") > 0, col("document.bbox") == bounds).alias(
                "bbox_ok"
            ),
            _array_size(F.filter(times, lambda time: ~in_window(time))).alias(
                "outside_window"
            ),
            _array_size(F.filter(times, isnull)).alias("missing_time"),
            (_array_size(ids) - _array_size(array_distinct(ids))).alias("repeated_ids"),
        )
    )


def reconcile_loads(responses: DataFrame) -> DataFrame:
    """Count the features in each window's latest usable documents by load outcome."""
    documents = feed.get_latest_responses(feed.get_usable_documents(responses))
    exploded = documents.select(
        *WINDOW_KEY,
        col("document.metadata.count").alias("declared"),
        posexplode_outer("document.features").alias("position", "feature"),
    ).select(*WINDOW_KEY, "declared", "position", "feature.*")

    # A document with no features explodes to a single row with a null position.
    is_feature = col("position").isNotNull()
    is_first_row = ~is_feature | (col("position") == 0)
    outcome = when(
        is_feature, coalesce(feature_rows.rejection_reason(), lit("loadable"))
    )
    outcomes = (*feature_rows.REJECTION_REASONS, "loadable")
    loadable_id = when(col("outcome") == "loadable", col("id"))
    return (
        feature_rows.flatten_features(exploded)
        .withColumn("outcome", outcome)
        .groupBy(*WINDOW_KEY)
        .agg(
            count_if(is_first_row).alias("documents"),
            F.sum(when(is_first_row, col("declared"))).alias("declared"),
            count_if(is_feature).alias("features"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
            count_distinct(loadable_id).alias("distinct_ids"),
        )
        .fillna({"declared": 0})
    )


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Count features by property key and JSON type, with the first and last window for each.

    Documents are parsed without the feed schema so that nonconforming ones are included. Spark can
    read any value as a string, but that loses the distinction between "1" and 1. Every string and
    key is therefore prefixed with "s", so a value's first character identifies its type.
    """
    ok_responses = responses.filter(col("http_status") == feed.HTTP_OK)
    prefixed = ok_responses.withColumn(
        "body", regexp_replace("body", _JSON_STRING, '"s$1"')
    )
    documents = feed.parse_bodies(prefixed, record(sfeatures=ArrayType(STRING)))
    properties = from_json("feature", "sproperties map<string, string>")["sproperties"]
    property_types = transform(
        map_entries(when(col("feature").startswith("{"), properties)),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("key_name"),
            _value_kind(entry["value"]).alias("value_kind"),
        ),
    )
    # Most features share a few schemas, so aggregate by schema before exploding the keys.
    schema_counts = (
        documents.select("window_start", explode("document.sfeatures").alias("feature"))
        .groupBy("window_start", property_types.alias("shape"))
        .agg(count("*").alias("features"))
    )
    return (
        schema_counts.select(
            "window_start", "features", inline(array_distinct("shape"))
        )
        .groupBy("key_name", "value_kind")
        .agg(
            F.sum("features").alias("features"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
        .withColumn("known", col("key_name").isin(PROPERTIES_SCHEMA.names))
    )


def _array_size(array: Column) -> Column:
    return array_size(array).cast(BIGINT)


def _axis_values(positions: str, axis: int) -> Column:
    return transform(positions, lambda position: position[axis])


def _value_kind(value: Column) -> Column:
    type_map = create_map(
        *(lit(text) for pair in _VALUE_KINDS.items() for text in pair)
    )
    json_type = coalesce(try_element_at(type_map, left(value, lit(1))), lit("number"))
    return when(value.isNull(), "null").otherwise(json_type)

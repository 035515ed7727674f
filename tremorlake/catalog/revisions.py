"""Change detection, revision history and point-in-time snapshots for events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from tremorlake.catalog.events import is_withdrawn, messages_to_versions, to_versions
from tremorlake.functions.times import (
    epoch_ms,
    from_epoch_ms,
    month_start,
    timestamp_literal,
)
from tremorlake.operators.ordered import ordered_scan
from tremorlake.operators.ranking import latest_per_key
from tremorlake.schemas import BOOLEAN, DATE, DOUBLE, INT, STRING, TIMESTAMP, record
from tremorlake.sinks.table import Table

HISTORY_SCHEMA = record(
    id=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    version_no=INT,
    mag=DOUBLE,
    place=STRING,
    status=STRING,
    is_current=BOOLEAN,
)

# Fields tracked for changes, in output order, mapped to their column paths in a message.
TRACKED_FIELDS = {
    "alert": "properties.alert",
    "coordinates": "geometry.coordinates",
    "mag": "properties.mag",
    "magType": "properties.magType",
    "place": "properties.place",
    "status": "properties.status",
    "time": "properties.time",
    "type": "properties.type",
}

# Tie-breakers for equal update times: prefer messages to raw rows, then the highest `sequence_no`.
_PRECEDENCE_COLUMNS = ("is_message", "sequence_no")


def detect_revision_changes(messages_df: DataFrame) -> DataFrame:
    """Return the changed fields for each message that differs from its event's previous one."""
    tracked_values = struct(
        *(col(path).alias(name) for name, path in TRACKED_FIELDS.items())
    )
    revisions_df = (
        messages_df.select(
            "update_id", "id", "properties.updated", tracked_values.alias("new")
        )
        .dropna(subset=["id", "updated"])
        .distinct()
    )
    with_previous_df = ordered_scan(
        revisions_df,
        ["id"],
        ["updated", "update_id"],
        previous={"old": "new", "previous_update_id": "update_id"},
    )
    old, new = col("old"), col("new")
    changed_fields = (
        when(~old[name].eqNullSafe(new[name]), name) for name in TRACKED_FIELDS
    )
    return with_previous_df.select(
        "update_id",
        "id",
        "previous_update_id",
        concat_ws(",", *changed_fields).alias("changed_fields"),
        old.mag.alias("old_mag"),
        new.mag.alias("new_mag"),
    ).filter(col("previous_update_id").isNotNull() & (col("changed_fields") != ""))


def build_revision_history(raw_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its update time until the next."""
    versions_df = _union_versions(raw_df, messages_df).filter(
        col("updated_ms").isNotNull()
    )
    deduplicated_df = latest_per_key(
        versions_df, ["id", "updated_ms"], _PRECEDENCE_COLUMNS
    ).select(
        "id", from_epoch_ms("updated_ms").alias("valid_from"), "mag", "place", "status"
    )
    intervals_df = ordered_scan(
        deduplicated_df,
        ["id"],
        ["valid_from"],
        following={"valid_to": "valid_from"},
        running={"version_no": lit(1)},
    )
    return intervals_df.withColumns(
        {
            "version_no": col("version_no").cast(INT),
            "is_current": col("valid_to").isNull() & ~is_withdrawn(),
        }
    ).select(*HISTORY_SCHEMA.names)


def write_history(spark: SparkSession, history_df: DataFrame, path: str) -> Table:
    """Overwrite the table at `path` with `history_df`, partitioned by the month of `valid_from`."""
    schema = record(HISTORY_SCHEMA, valid_month=DATE)
    table = Table(spark, path, schema, ["valid_month"], ["id", "valid_from"])
    table.replace(
        history_df.withColumn("valid_month", month_start("valid_from")), scope=lit(True)
    )
    return table


def get_catalog_as_of(
    raw_df: DataFrame, messages_df: DataFrame, as_of: date
) -> DataFrame:
    """Return a catalog snapshot using only data that arrived strictly before `as_of` (UTC)."""
    versions_df = _union_versions(
        raw_df.filter(col("metadata_generated") < epoch_ms(as_of)),
        messages_df.filter(col("received_at") < timestamp_literal(as_of)),
    )
    return (
        latest_per_key(versions_df, ["id"], ["updated_ms", *_PRECEDENCE_COLUMNS])
        .filter(~is_withdrawn())
        .select(
            "id",
            from_epoch_ms("time_ms").alias("time"),
            from_epoch_ms("updated_ms").alias("updated"),
            "mag",
            "status",
            "region",
            when(col("is_message"), "message").otherwise("batch").alias("origin"),
        )
    )


def _union_versions(raw_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Union the batch and message versions, dropping rows with a null id."""
    common_columns = ("id", "time_ms", "updated_ms", "mag", "place", "status", "region")
    batch_df = to_versions(raw_df).select(*common_columns, lit(False), "batch_id")
    updates_df = messages_to_versions(messages_df).select(
        *common_columns, lit(True), "update_id"
    )
    return (
        batch_df.union(updates_df)
        .toDF(*common_columns, *_PRECEDENCE_COLUMNS)
        .filter(col("id").isNotNull())
    )

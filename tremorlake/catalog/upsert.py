"""Upsert messages into the warehouse, maintaining one row per event."""

from operator import ge

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, year

from tremorlake.catalog.events import is_withdrawn, messages_to_versions
from tremorlake.operators.ranking import latest_per_key
from tremorlake.schemas import BIGINT, INT, STRING, TIMESTAMP, record
from tremorlake.sinks.merge import ChangeSet, append_missing, plan_upsert
from tremorlake.sinks.quarantine import quarantine_messages
from tremorlake.sinks.table import Table
from tremorlake.sinks.warehouse import Warehouse, to_warehouse_rows
from tremorlake.sources.features import (
    FRACTIONAL_COUNT,
    MISSING_TIME,
    flatten_features,
    has_fractional_count,
    cast_counts_to_integers,
)
from tremorlake.workspace import ScratchTables


def write_base_snapshot(raw_df: DataFrame, warehouse: Warehouse) -> None:
    """Write the latest raw row per id, ignoring rows with a null event time."""
    valid_df = raw_df.filter(col("properties_time").isNotNull())
    latest_df = latest_per_key(valid_df, ["id"], ["properties_updated", "batch_id"])
    warehouse.replace(to_warehouse_rows(latest_df))


def merge_messages(
    messages_df: DataFrame, warehouse: Warehouse, quarantine_path: str
) -> None:
    """Upsert or delete each event based on its latest message, unless the stored row is newer.

    Only affected date partitions are rewritten; an event whose date changes is removed from its
    old partition. Withdrawals are recorded in a tombstone table, so that in later merges a stale
    message cannot restore a deleted event, while a newer one can.
    """
    flagged_df = flatten_features(messages_df).withColumn(
        "fault", _message_rejection_reason()
    )
    valid_df = cast_counts_to_integers(quarantine_messages(flagged_df, quarantine_path))
    latest_df = latest_per_key(valid_df, ["id"], ["properties_updated", "update_id"])
    updates_df = to_warehouse_rows(latest_df)

    tombstone_table = _get_tombstone_table(warehouse)
    if tombstone_table.exists():
        version = struct("updated", "update_id")
        latest_tombstones_df = (
            tombstone_table.read().groupBy("id").agg(F.max(version).alias("withdrawn"))
        )
        updates_df = updates_df.join(latest_tombstones_df, "id", "left").filter(
            col("withdrawn").isNull() | (version >= col("withdrawn"))
        )
    withdrawn_df = to_warehouse_rows(valid_df).filter(is_withdrawn())
    append_missing(
        tombstone_table, withdrawn_df.withColumn("year", year("updated")), ["update_id"]
    )

    updates_df = updates_df.select(*warehouse.schema.names)
    with plan_upsert(
        warehouse, updates_df, ["id"], ["updated"], beats=ge, deletes=is_withdrawn()
    ) as change_set:
        change_set.apply()


def remove_withdrawn(messages_df: DataFrame, warehouse: Warehouse) -> None:
    """Delete all rows, even newer ones, for each event whose latest message is a withdrawal."""
    latest_df = latest_per_key(
        messages_to_versions(messages_df), ["id"], ["updated_ms", "update_id"]
    )
    warehouse.recover()
    with ScratchTables(warehouse.spark) as scratch:
        withdrawn_ids_df = scratch.write(latest_df.filter(is_withdrawn()).select("id"))
        event_partitions_df = warehouse.read().select("id", *warehouse.partition_by)
        deletes_df = scratch.write(
            event_partitions_df.join(withdrawn_ids_df, "id", "left_semi").distinct()
        )
        ChangeSet(warehouse, ["id"], deletes_df, incoming=warehouse.read([])).apply()


def _get_tombstone_table(warehouse: Warehouse) -> Table:
    schema = record(id=STRING, updated=TIMESTAMP, update_id=BIGINT, year=INT)
    path = f"{warehouse.path.rstrip('/')}.withdrawn"
    return Table(warehouse.spark, path, schema, ["year"], ["id"])


def _message_rejection_reason() -> Column:
    return (
        when(col("id").isNull(), "missing_id")
        .when(col("properties_time").isNull(), MISSING_TIME)
        .when(col("properties_updated").isNull(), "missing_updated")
        .when(has_fractional_count(), FRACTIONAL_COUNT)
    )

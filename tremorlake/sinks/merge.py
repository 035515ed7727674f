"""Idempotent row-level changes to a partitioned table."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from operator import gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, struct, when

from tremorlake.operators.ranking import first_per_key
from tremorlake.sinks.table import Table
from tremorlake.workspace import ScratchTables


def append_missing(table: Table, df: DataFrame, key: Sequence[str]) -> None:
    """Deduplicate `df` by `key` and append the rows whose key is not yet in the table.

    Rows with the same key must be exact duplicates. They then share a partition, so only the key
    columns of the partitions present in `df` are read.
    """
    partition_sizes = table.partitions_of(df)
    table.recover()
    # A struct key makes the comparison null-safe. Deduplication and the join share one shuffle.
    key_struct = struct(*key).alias("_key")
    existing_keys_df = table.read(partition_sizes).select(key_struct)
    deduplicated_df = first_per_key(
        df.select(*table.schema.names, key_struct), ["_key"], order=key
    )
    table.append(
        deduplicated_df.join(existing_keys_df, "_key", "left_anti"), partition_sizes
    )


@dataclass
class ChangeSet:
    """Rows to delete from and insert into a table. The `key` columns are never null.

    Attributes:
        outgoing: The key and partition columns of the existing rows to delete.
        incoming: The full rows to insert.
    """

    table: Table
    key: Sequence[str]
    outgoing: DataFrame
    incoming: DataFrame

    @cached_property
    def partitions(self) -> Collection[str]:
        """The labels of the partitions affected by a delete or an insert."""
        partition_columns = self.table.partition_by
        changes_df = self.outgoing.select(*partition_columns).union(
            self.incoming.select(*partition_columns)
        )
        return self.table.partitions_of(changes_df)

    def outcome(self) -> DataFrame:
        """Return the contents of the affected partitions with the changes applied."""
        existing_df = self.table.read(self.partitions)
        unchanged_df = existing_df.join(
            self.outgoing.select(*self.key), list(self.key), "left_anti"
        )
        return unchanged_df.unionByName(self.incoming.select(*self.table.schema.names))

    def apply(self) -> None:
        if self.table.exists():
            self.table.rewrite(self.outcome(), self.partitions)
        else:
            self.table.append(self.incoming, self.table.partitions_of(self.incoming))


@contextmanager
def plan_upsert(
    table: Table,
    candidates: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    beats: Callable[[Column, Column], Column] = gt,
    deletes: Column | None = None,
) -> Iterator[ChangeSet]:
    """Yield a change set for the candidates that are new or supersede a row in any partition.

    Args:
        table: The target table. Only its key and version columns are fully scanned. If a key has
            several rows, a candidate must supersede the highest version, and then replaces them all.
        candidates: At most one row per key, with the table's columns. Evaluated only once.
        key: The columns that identify a row.
        version: The columns that determine precedence, compared in order with nulls lowest.
        beats: Returns whether a candidate's version supersedes the existing version.
        deletes: A condition for candidates that delete the existing row instead of replacing it.
    """
    table.recover()
    is_new = col("_held").isNull()
    is_delete = lit(False) if deletes is None else deletes
    should_apply = when(is_new, ~is_delete).otherwise(
        beats(struct(*version), col("_held"))
    )
    with ScratchTables(table.spark) as scratch:
        # With accurate size statistics, the planner can join a small batch without shuffling the table.
        candidates = scratch.write(candidates)
        existing_versions_df = (
            table.read()
            .join(candidates.select(*key), list(key), "left_semi")
            .groupBy(*key)
            .agg(
                F.max(struct(*version)).alias("_held"),
                collect_set(struct(*table.partition_by)).alias("_held_in"),
            )
        )
        changes_df = scratch.write(
            candidates.join(existing_versions_df, list(key), "left").filter(
                should_apply
            )
        )
        outgoing_df = changes_df.select(*key, inline("_held_in"))
        yield ChangeSet(table, key, outgoing_df, incoming=changes_df.filter(~is_delete))

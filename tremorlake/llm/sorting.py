"""Global row numbering in sort order, with one shuffle and no single-partition bottleneck.

Suffix sorting calls this repeatedly. The table is range partitioned, each task numbers its own
partition, and global offsets are computed from one summary row per partition. Skewed keys spread
across multiple partitions because the trailing sort columns make the sort key unique.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when
from pyspark.sql.pandas.types import to_arrow_schema

from tremorlake.schemas import BIGINT, STRING, record
from tremorlake.workspace import ScratchTables

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup, so shuffle files are deleted as each query finishes."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if original_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, original_value)


@dataclass(frozen=True)
class SortedScan:
    """A distributed prefix scan that adds a zero-based `position` and window-style columns.

    Attributes:
        order: Columns to sort by. Together they must form a unique key.
        keep: Input columns to include in the result.
        firsts: Maps output columns to group keys, which must be non-null integer columns forming a
            prefix of `order`. Each output holds the position of the group's first row.
        counts: Maps output columns to boolean columns whose true values in prior rows are counted.
        previous: Maps output columns to integer or integer array columns to lag by one row. The
            output is null for the first row.
    """

    order: Sequence[str]
    keep: Sequence[str]
    firsts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    counts: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)

    def run(self, df: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Run the scan, materializing it before use because range partition bounds are sampled."""
        scan_schema = record(
            dict.fromkeys(["position", *self.firsts, *self.counts], BIGINT),
            {
                name: df.schema[source].dataType
                for name, source in self.previous.items()
            },
        )
        schema = record(
            df.select(*self.keep).schema, scan_schema, slice=BIGINT, summary=STRING
        )
        sorted_df = df.repartitionByRange(*self.order).sortWithinPartitions(*self.order)
        scanned_df = scratch.write(sorted_df.mapInArrow(self._scan_slice, schema))

        summaries = (
            scanned_df.where(col("summary").isNotNull())
            .select("slice", "summary")
            .collect()
        )
        carry_schema = to_arrow_schema(record(slice=BIGINT, carry=scan_schema))
        carries = pa.Table.from_pylist(
            list(self._carries(sorted(summaries))), carry_schema
        )

        carry = col("carry")
        is_partition_start = col("position") == 0
        global_columns = {
            name: col(name) + carry[name] for name in ["position", *self.counts]
        }
        for name in self.firsts:
            global_position = col(name) + carry["position"]
            global_columns[name] = when(col(name) == 0, carry[name]).otherwise(
                global_position
            )
        for name in self.previous:
            global_columns[name] = when(is_partition_start, carry[name]).otherwise(
                col(name)
            )
        return (
            scanned_df.where(col("summary").isNull())
            .join(
                broadcast(df.sparkSession.createDataFrame(carries).coalesce(1)), "slice"
            )
            .select(
                *self.keep,
                *(column.alias(name) for name, column in global_columns.items())
            )
        )

    def _scan_slice(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partition-local scan results, followed by a summary row for the partition."""
        partition_id = TaskContext.get().partitionId()
        tracked_columns = sorted({*self.previous.values()}.union(*self.firsts.values()))
        state = dict.fromkeys(["position", *self.firsts, *self.counts], 0)
        first_row = last_row = None
        for batch in filter(len, batches):
            current = batch.select(tracked_columns)
            previous_row = pa.RecordBatch.from_pylist([last_row or {}], current.schema)
            lagged = pa.concat_batches([previous_row, current[:-1]])
            first_row = first_row or current[:1].to_pylist()[0]
            last_row = current[-1:].to_pylist()[0]

            scan_columns = {"position": state["position"] + np.arange(len(batch))}
            state["position"] += len(batch)
            for name, keys in self.firsts.items():
                key_changed = np.zeros(len(batch), bool)
                for key in keys:
                    key_changed |= np.asarray(
                        pc.not_equal(current[key], lagged[key]).fill_null(True)
                    )
                group_starts = np.where(
                    key_changed, scan_columns["position"], state[name]
                )
                scan_columns[name] = np.maximum.accumulate(group_starts)
                state[name] = int(scan_columns[name][-1])
            for name, source in self.counts.items():
                flags = np.asarray(batch[source])
                scan_columns[name] = state[name] + np.cumsum(flags) - flags
                state[name] += int(flags.sum())
            scan_columns |= {
                name: lagged[source] for name, source in self.previous.items()
            }
            scan_columns["slice"] = np.full(len(batch), partition_id)
            scan_columns["summary"] = pa.nulls(len(batch), pa.string())
            result = pa.record_batch(
                {name: batch[name] for name in self.keep} | scan_columns
            )
            yield result
        if state["position"]:
            summary = {
                "slice": partition_id,
                "summary": json.dumps([first_row, last_row, state]),
            }
            yield pa.RecordBatch.from_pylist([summary], result.schema)

    def _carries(self, summaries: Iterable[tuple[int, str]]) -> Iterator[dict]:
        """Yield the global scan values for the first row of each partition."""
        carry = dict.fromkeys(["position", *self.firsts, *self.counts], 0)
        previous_row = {}
        for partition_id, summary in summaries:
            first_row, last_row, state = json.loads(summary)
            for name, keys in self.firsts.items():
                if any(first_row[key] != previous_row.get(key) for key in keys):
                    carry[name] = carry["position"]
            lag_values = {
                name: previous_row.get(source) for name, source in self.previous.items()
            }
            yield {"slice": partition_id, "carry": carry | lag_values}

            for name in self.firsts:
                if state[name]:
                    carry[name] = carry["position"] + state[name]
            for name in ["position", *self.counts]:
                carry[name] += state[name]
            previous_row = last_row

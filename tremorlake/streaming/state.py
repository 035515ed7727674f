"""State keyed by event id, with an update cost that scales with batch size, not state size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tremorlake.operators.skew import salted_join
from tremorlake.schemas import INT, record
from tremorlake.sinks.table import Table

NUM_BUCKETS = 16
MAX_EXTRA_FILES = 32


class BucketedAppendLog:
    """An append-only, merge-on-read log that is hash-bucketed by `id`.

    Args:
        merge_fn: Reduces each id's rows to its current state. Duplicate rows must not change the
            result, so that a micro-batch can safely be appended twice.
        num_buckets: Number of hash buckets. Must not change for the lifetime of the table.
        max_extra_files: A bucket is compacted once its file count exceeds what its rows require
            by more than this.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        num_buckets: int = NUM_BUCKETS,
        max_extra_files: int = MAX_EXTRA_FILES,
    ) -> None:
        self.table = Table(spark, path, record(columns, bucket=INT), ["bucket"], ["id"])
        self.settle = merge_fn
        self.buckets = num_buckets
        self.spare_files = max_extra_files

    def append(self, df: DataFrame) -> None:
        """Append rows. Existing rows are only read or rewritten for bucket compaction."""
        self.table.append(self._bucketed(df))
        file_counts = self.table.file_counts()
        candidates = [
            label for label, count in file_counts.items() if count > self.spare_files
        ]
        if not candidates:
            return
        partition_sizes = self.table.partitions_of(self.table.read(candidates))
        target_table = self.table.with_full_files(self.table.rows_per_file)
        min_files = {
            label: size / target_table.rows_per_file
            for label, size in partition_sizes.items()
        }
        to_compact = [
            label
            for label in min_files
            if file_counts[label] > min_files[label] + self.spare_files
        ]
        target_table.rewrite(self.settle(self.table.read(to_compact)), to_compact)

    def read(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return merged rows for all ids, or for those in `ids_df`, scanning only their buckets."""
        if ids_df is None:
            return self.settle(self.table.read())
        stored_df = self.table.read_partitions_of(self._bucketed(ids_df))
        return self.settle(salted_join(stored_df, ids_df, ["id"], "left_semi"))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(xxhash64("id"), lit(self.buckets)).cast(INT)
        )

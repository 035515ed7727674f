"""Base class for streaming jobs.

Revisions arrive weeks late and out of order, and none may be dropped. That rules out watermarks,
so executor state would grow without bound. These jobs keep their state in partitioned tables
instead, and merge each micro-batch into the affected partitions. Every merge is idempotent, which
gives exactly-once results when Spark replays an unfinished batch after a restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tremorlake.schemas import DATE, record
from tremorlake.sinks.table import Table
from tremorlake.workspace import cached

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """Streams Parquet files from a directory, storing its tables and checkpoint under `root`."""

    source_schema: StructType

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge a prepared micro-batch into the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self,
        source_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        Args:
            source_dir: Directory to monitor for new files.
            trigger_interval: Processing-time trigger interval, such as "1 minute". If omitted,
                the query processes all available files and stops.
            files_per_batch: Maximum files per micro-batch. Each batch is cached during the merge.
        """
        reader = self.spark.readStream.schema(self.source_schema)
        # By default Spark ignores files over a week older than the newest one it has seen.
        reader = reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(reader.parquet(source_dir))
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Process the files that arrived since the last run, then stop."""
        self.start(source_dir, files_per_batch=files_per_batch).awaitTermination()

    def monthly_table(
        self, name: str, data_schema: StructType, cluster_by: Sequence[str]
    ) -> Table:
        """Define a table under the job's root, partitioned by an added `month` column."""
        schema = record(data_schema, month=DATE)
        return Table(self.spark, f"{self.root}/{name}", schema, ["month"], cluster_by)

    def daily_table(
        self, name: str, data_schema: StructType, cluster_by: Sequence[str]
    ) -> Table:
        """Define a table under the job's root, partitioned by an added `day` column."""
        schema = record(data_schema, day=DATE)
        return Table(self.spark, f"{self.root}/{name}", schema, ["day"], cluster_by)

    def _on_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            self.absorb(batch_df)

"""Helpers for storing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tremorlake.files import Location, ManagedDirectory

SHARED_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local sessions use a temporary directory and others raise RuntimeError.
    """
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_KEY, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tremorlake-"))
    return context.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_dir(spark)}/tremorlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back to truncate lineage.

    Parquet enables column pruning and gives the planner accurate sizes to choose join strategies.
    """
    return _write_and_read_back(rows, scratch_dir(rows.sparkSession, "step"))


class ScratchTables:
    """Context manager for temporary Parquet tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = Location(spark, f"{shared_dir(spark)}/tremorlake")
        self._folders: list[ManagedDirectory] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.clear()

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a temporary table. The final result must not read from it."""
        self._folders.append(ManagedDirectory(self._parent))
        return _write_and_read_back(rows, self._folders[-1].uri)

    def clear(self, keep_last: int = 0) -> None:
        """Delete all but the latest `keep_last` tables, e.g. to clean up earlier iterations."""
        while len(self._folders) > keep_last:
            self._folders.pop(0).remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary table that is deleted when the `with` block exits."""
    with ScratchTables(rows.sparkSession) as scratch:
        yield scratch.write(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across consecutive writes. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

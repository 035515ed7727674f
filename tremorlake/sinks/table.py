"""A table partitioned into Hive-style `column=value` directories that any engine can read.

Only one writer at a time is supported per table.
"""

import json
import math
import secrets
import threading
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import StructType

from tremorlake.files import Location, ManagedDirectory
from tremorlake.operators.reshape import conform_to_schema
from tremorlake.operators.skew import estimate_key_sizes
from tremorlake.schemas import STRING, record
from tremorlake.workspace import staged

# Each task sorts its rows before writing. This many flattened events take about 300 MB.
ROWS_PER_SORT = 250_000

# Writes with the same attempt ID share a temporary directory and would commit each other's stale files.
_WRITE_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"

# By default a malformed line, or one with a string over 20 million characters, is read as nulls.
_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition's column values as strings. None represents both null and the empty string.
PartitionValues = tuple[str | None, ...]

# Selects partitions by a predicate on the partition columns, a DataFrame of values, or labels.
PartitionScope = Column | DataFrame | Collection[str]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.RLock()


@dataclass(frozen=True)
class Table:
    """A partitioned table, defined by its location and physical layout.

    Attributes:
        schema: The full schema, including the `partition_by` columns.
        partition_by: The partition columns. A partition is the unit of replacement and is
            identified by a label: its values as a JSON array of strings.
        cluster_by: The columns used to split a partition into files and to sort within each file.
        rows_per_file: The approximate target number of rows per file.
        split_above: The row count above which a write may split a partition into files smaller
            than the target, to use all cores and keep each task's sort small.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    cluster_by: Sequence[str] = ()
    rows_per_file: int = 2_000_000
    split_above: int = 20_000
    file_format: str = "parquet"
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if not self.partition_by:
            raise ValueError(
                "Without partitions, a replacement would clear the whole path"
            )

    def with_full_files(self, rows_per_file: int) -> "Table":
        """Return the same table set to write `rows_per_file` rows per file, even if cores stay idle."""
        return Table(
            **vars(self)
            | {"rows_per_file": rows_per_file, "split_above": rows_per_file}
        )

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the files for the given partition labels.

        Partitions affected by an unfinished rewrite are read from its staged copy.
        """
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [directory.uri for directory in self._folders(partitions).values()]
        df = self._scan(paths).select(*self.schema.names) if paths else self._no_rows()
        for pending_dir in self._unfinished():
            staged_df, staged_partitions = self._saved_in(pending_dir)
            staged_df = (
                staged_df
                if partitions is None
                else staged_df.filter(self.within(partitions))
            )
            df = df.filter(~self.within(staged_partitions)).union(staged_df)
        return df

    def read_with_files(self) -> DataFrame:
        """Read a Parquet table with the `file_path` and `row_index` metadata columns."""
        if not self.exists():
            return self._no_rows().withColumns(
                {"file_path": lit(""), "row_index": lit(0)}
            )
        metadata_columns = ("_metadata.file_path", "_metadata.row_index")
        return self._scan([self.path]).select(*self.schema.names, *metadata_columns)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in `df`."""
        return self.read(self.partitions_of(df))

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` by partition label. Collects one row per partition to the driver."""
        counts_df = df.groupBy(*self.partition_by).count()
        return dict(counts_df.select(self._label(), "count").collect())

    def labels(self) -> list[str]:
        """Return the labels of existing partitions with no null value, without listing files."""
        return [
            encode_partition_label(*values)
            for values in self._folders()
            if None not in values
        ]

    def stored(self, partitions: Collection[str]) -> list[str]:
        """Filter the partition labels to those whose directory exists."""
        partition_dirs = self._folders(partitions)
        return [
            label
            for label in partitions
            if _decode_partition_label(label) in partition_dirs
        ]

    def file_counts(self) -> dict[str, int]:
        """Count the data files by partition label, skipping partitions with a null value."""
        non_null_dirs = (
            item for item in self._folders().items() if None not in item[0]
        )
        return {
            encode_partition_label(*values): len(_list_data_files(directory))
            for values, directory in non_null_dirs
        }

    def within(self, partitions: Collection[str]) -> Column:
        """Build a partition pruning filter that matches the given labels."""
        return self._label().isin(list(partitions))

    def append(self, df: DataFrame, sizes: Mapping[str, int] | None = None) -> None:
        """Append rows, creating the table if it does not exist.

        `df` is evaluated once into a staging table, which is then counted and repartitioned. If it
        is cheap to recompute, pass `sizes`, an upper bound on the row count of each partition.
        """
        self.recover()
        self._counted(df, sizes, lambda df, sizes: self._write(df, "append", sizes))
        self._changed()

    def replace(
        self,
        df: DataFrame,
        scope: PartitionScope = (),
        shuffle: bool = True,
        sizes: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, leaving the files of all others untouched.

        Partitions in `scope` are truncated if they receive no rows. To recover from an
        interruption, rerun the job. That requires `df` to come from another source: use `rewrite`
        for rows read from this table. Disable `shuffle` if each task already holds rows for only a
        few partitions. See `append` for `sizes`.
        """
        self.recover()
        if shuffle:
            self._counted(
                df, sizes, lambda df, sizes: self._overwrite(df, scope, sizes)
            )
        else:
            self._overwrite(df, scope, None)

    def rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with `df`, which may be derived from this table.

        Spark swaps partition directories one at a time, so a crash mid-swap would lose one. The new
        data is therefore first staged next to the table, where the next writer can recover it.
        """
        if not partitions:
            return
        pending_dir = ManagedDirectory(self._pending())
        conform_to_schema(df, self.schema).write.parquet((pending_dir / "rows").uri)
        (pending_dir / "partitions.json").create_text(json.dumps(list(partitions)))
        self._publish(pending_dir)
        pending_dir.remove()

    def recover(self) -> None:
        """Complete any rewrite that an earlier run left unfinished. Called before every change."""
        for pending_dir in self._unfinished():
            self._publish(pending_dir)

    def _changed(self) -> None:
        """Hook called after each change to the table's files."""

    def _counted(
        self,
        df: DataFrame,
        sizes: Mapping[str, int] | None,
        write_fn: Callable[[DataFrame, Mapping[str, int]], None],
    ) -> None:
        if sizes is not None:
            write_fn(df, sizes)
            return
        with staged(conform_to_schema(df, self.schema)) as staged_df:
            write_fn(staged_df, self.partitions_of(staged_df))

    def _pending(self) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}.pending")

    def _unfinished(self) -> list[Location]:
        return [
            pending_dir
            for pending_dir in self._pending().children()
            if (pending_dir / "partitions.json").exists()
            and not (pending_dir / "published").exists()
        ]

    def _saved_in(self, pending_dir: Location) -> tuple[DataFrame, list[str]]:
        staged_df = self.spark.read.schema(self.schema).parquet(
            (pending_dir / "rows").uri
        )
        return staged_df, json.loads((pending_dir / "partitions.json").read_text())

    def _publish(self, pending_dir: Location) -> None:
        staged_df, partitions = self._saved_in(pending_dir)
        self._overwrite(staged_df, partitions, self.partitions_of(staged_df))
        (pending_dir / "published").create_text("")

    def _overwrite(
        self, df: DataFrame, scope: PartitionScope, sizes: Mapping[str, int] | None
    ) -> None:
        incoming_partitions = set(map(_decode_partition_label, sizes or ()))
        old_files = {
            values: _list_data_files(directory)
            for values, directory in self._folders_in(scope).items()
            if values not in incoming_partitions
        }
        self._write(df, "overwrite", sizes)
        # A partition that still contains an old file received no rows.
        stale_partitions = [
            values for values, files in old_files.items() if files and files[0].exists()
        ]
        if stale_partitions:
            self._overwrite_with_nothing(stale_partitions)
        self._changed()

    def _folders(
        self, partitions: Collection[str] | None = None
    ) -> dict[PartitionValues, Location]:
        """Find the directories of all partitions, or of the given ones, without listing files."""
        partition_dirs = {(): Location(self.spark, self.path)}
        for depth, column in enumerate(self.partition_by, 1):
            partition_dirs = {
                (*values, _parse_partition_value(child.name)): child
                for values, directory in partition_dirs.items()
                for child in directory.children()
                if child.name.startswith(f"{column}=")
            }
            if partitions is not None:
                prefixes = {
                    _decode_partition_label(label)[:depth] for label in partitions
                }
                partition_dirs = {
                    values: partition_dirs[values]
                    for values in partition_dirs
                    if values in prefixes
                }
        return partition_dirs

    def _folders_in(self, scope: PartitionScope) -> dict[PartitionValues, Location]:
        if not self.exists():
            return {}
        if isinstance(scope, Column):
            string_schema = pa.schema(dict.fromkeys(self.partition_by, pa.string()))
            partition_specs = [
                dict(zip(self.partition_by, values)) for values in self._folders()
            ]
            partitions_df = self.spark.createDataFrame(
                pa.Table.from_pylist(partition_specs, string_schema)
            )
            partition_schema = StructType(
                [self.schema[name] for name in self.partition_by]
            )
            scope = (
                conform_to_schema(partitions_df, partition_schema)
                .fillna("")
                .filter(scope)
            )
        return self._folders(
            self.partitions_of(scope) if isinstance(scope, DataFrame) else scope
        )

    def _overwrite_with_nothing(self, partitions: Collection[PartitionValues]) -> None:
        """Truncate each partition explicitly, since dynamic overwrite skips those that get no rows."""
        partition_spec = ", ".join(f"`{name}` = ?" for name in self.partition_by)
        statement = f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}"
        # The statement accepts a null partition value only for a string column.
        target_schema = record(self.schema, dict.fromkeys(self.partition_by, STRING))
        target_df = self._files([self.path], target_schema)
        empty_df = self._no_rows().drop(*self.partition_by)
        with _limit_listing_parallelism(self.spark):
            for values in partitions:
                self.spark.sql(
                    statement, list(values), table=target_df, nothing=empty_df
                )

    def _write(self, df: DataFrame, mode: str, sizes: Mapping[str, int] | None) -> None:
        """Write `df`, first repartitioning it based on the partition `sizes` if they are given."""
        df = conform_to_schema(df, self.schema)
        if sizes is None:
            self._save(df, mode)
        elif self._has_many_ties(df, sizes):
            # Stage the rows so that the generated IDs are deterministic across task retries.
            with staged(df) as staged_df:
                self._save(
                    self._shared_out(staged_df, sizes, monotonically_increasing_id()),
                    mode,
                )
        elif sizes:
            self._save(self._shared_out(df, sizes, spark_partition_id()), mode)

    def _save(self, df: DataFrame, mode: str) -> None:
        (
            df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
            .write.format(self.file_format)
            .partitionBy(*self.partition_by)
            .options(compression=self.compression, partitionOverwriteMode="dynamic")
            .option(_WRITE_ATTEMPT_KEY, secrets.randbits(31))
            .save(self.path, mode=mode)
        )

    def _has_many_ties(self, df: DataFrame, sizes: Mapping[str, int]) -> bool:
        """Check for skew: an input partition with enough rows of one sort key to overload a task."""
        max_task_rows = max(ROWS_PER_SORT, self.split_above)
        if all(size <= max_task_rows for size in sizes.values()):
            return False
        keys = (*self.partition_by, *self.cluster_by, "_source")
        skew_threshold = max_task_rows // 2
        key_sizes_df = estimate_key_sizes(
            df.withColumn("_source", spark_partition_id()), keys, skew_threshold
        )
        return not key_sizes_df.filter(col("size") > skew_threshold).isEmpty()

    def _shared_out(
        self, df: DataFrame, sizes: Mapping[str, int], tiebreaker: Column
    ) -> DataFrame:
        """Assign each small partition to a single task, and range-partition the large ones evenly.

        `tiebreaker` splits rows with the same sort key and must be deterministic across task retries.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        target_rows = min(sum(sizes.values()) / parallelism, ROWS_PER_SORT)
        rows_per_task = min(self.rows_per_file, max(self.split_above, target_rows))
        large_partitions = {
            label: size for label, size in sizes.items() if size > rows_per_task
        }
        small_partitions = {
            label: size for label, size in sizes.items() if size <= rows_per_task
        }
        shuffled_dfs = []
        if sum(small_partitions.values()) > ROWS_PER_SORT:
            shuffled_dfs.append(
                self._packed(
                    df.filter(~self.within(large_partitions)),
                    small_partitions,
                    target_rows,
                )
            )
        elif small_partitions:
            num_tasks = max(
                math.ceil(sum(small_partitions.values()) / rows_per_task),
                min(len(small_partitions), parallelism),
            )
            shuffled_dfs.append(
                df.filter(~self.within(large_partitions)).repartition(
                    num_tasks, *self.partition_by
                )
            )
        if large_partitions:
            large_df = df.filter(self.within(large_partitions)).withColumn(
                "_source", tiebreaker
            )
            num_tasks = math.ceil(sum(large_partitions.values()) / rows_per_task)
            range_columns = (*self.partition_by, *self.cluster_by, "_source")
            shuffled_dfs.append(
                large_df.repartitionByRange(num_tasks, *range_columns).drop("_source")
            )
        return reduce(DataFrame.union, shuffled_dfs)

    def _packed(
        self, df: DataFrame, sizes: Mapping[str, int], target_rows: float
    ) -> DataFrame:
        """Bin-pack whole partitions into tasks of up to `target_rows`, which hashing may far exceed."""
        labels = sorted(sizes, key=sizes.get)
        task_ids = []
        task_id = 0
        task_rows = 0
        for label in labels:
            if task_rows and task_rows + sizes[label] > target_rows:
                task_id, task_rows = task_id + 1, 0
            task_ids.append(task_id)
            task_rows += sizes[label]
        assignments_df = self.spark.createDataFrame(
            pa.table({"_label": labels, "_task": task_ids})
        )
        return (
            df.join(broadcast(assignments_df), self._label() == col("_label"), "left")
            .repartitionById(task_id + 1, coalesce("_task", lit(0)).cast("int"))
            .drop(*assignments_df.columns)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        # Empty strings and nulls share a partition directory, so both are read as empty strings.
        return self._files(paths, self.schema).fillna("", list(self.partition_by))

    def _files(self, paths: list[str], schema: StructType) -> DataFrame:
        options = _STRICT_JSON_OPTIONS if self.file_format == "json" else {}
        with _limit_listing_parallelism(self.spark):
            reader = self.spark.read.option("basePath", self.path)
            return reader.load(paths, self.file_format, schema, **options)

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _label(self) -> Column:
        string_values = (col(name).cast(STRING) for name in self.partition_by)
        return to_json(array(*string_values))


def encode_partition_label(*values: object) -> str:
    """Encode partition values as a label. The values must not be null."""
    return json.dumps(list(map(str, values)), separators=(",", ":"), ensure_ascii=False)


def _decode_partition_label(label: str) -> PartitionValues:
    return tuple(value or None for value in json.loads(label))


def _list_data_files(directory: Location) -> list[Location]:
    return [
        file for file in directory.children() if not file.name.startswith((".", "_"))
    ]


def _parse_partition_value(dir_name: str) -> str | None:
    value = unquote(dir_name.partition("=")[2])
    return None if value == _HIVE_DEFAULT_PARTITION else value


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap listing parallelism. Spark's default of one task per directory is much slower."""
    with _LISTING_LOCK:
        original_value = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original_value), spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_value)

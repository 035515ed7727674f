"""Parquet readers that enforce a declared schema."""

import re
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnan, lit, raise_error, when
from pyspark.sql.types import DataType, FractionalType, StructField, StructType

from tremorlake.operators.reshape import require_columns
from tremorlake.schemas import STRING


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files that share one schema, failing if any file is missing a column.

    Spark would otherwise fill the missing column with nulls. Every footer is validated on the
    executors, and at most one invalid file is reported to the driver.
    """
    inferred_df = spark.read.parquet(path)
    files = inferred_df.inputFiles()
    if len(files) > 1:
        files_df = spark.createDataFrame(pd.DataFrame({"file": files}))
        check_columns = partial(_find_files_missing_columns, required=schema.names)
        invalid_files_df = files_df.mapInPandas(
            check_columns, "file string, columns array<string>"
        )
        for file, columns in invalid_files_df.orderBy("file").take(1):
            require_columns(columns, schema.names, file)
    require_columns(inferred_df.columns, schema.names, files[0] if files else path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_drifted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory of Parquet files with schema drift, casting them to the declared schema.

    Writers that infer types store all-null columns as integers and integers with nulls as doubles.
    Footers are read on the executors, then files with the same schema are scanned and cast
    together. A missing column or a lossy cast fails the job.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if not files:
        return spark.createDataFrame([], schema)
    # Collects only one row per file, comparable to the file listing of any Spark scan.
    fingerprints = (
        spark.createDataFrame(pd.DataFrame({"file": files}))
        .mapInPandas(_fingerprint_schemas, "file string, layout bigint")
        .toPandas()
    )
    scans = [
        _scan(spark, path, list(group), schema)
        for _, group in fingerprints.groupby("layout")["file"]
    ]
    return reduce(DataFrame.union, scans)


def _read_footer_schema(file: str) -> pa.Schema:
    return pq.read_schema(re.sub(r"^s3[an]:", "s3:", file))


def _find_files_missing_columns(
    batches: Iterator[pd.DataFrame], required: list[str]
) -> Iterator[pd.DataFrame]:
    """Yield files missing a required column. Hive-style partition columns count as present."""
    for batch in batches:
        for file in batch["file"]:
            columns = _read_footer_schema(file).names + re.findall(r"/(\w+)=", file)
            if not set(columns).issuperset(required):
                yield pd.DataFrame({"file": [file], "columns": [columns]})


def _fingerprint_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash each file's column names and types into a `layout` column."""
    for batch in batches:
        signatures = batch["file"].map(
            lambda file: str([(f.name, f.type) for f in _read_footer_schema(file)])
        )
        yield batch.assign(
            layout=pd.util.hash_array(signatures.to_numpy()).view("int64")
        )


def _scan(
    spark: SparkSession, base_path: str, files: list[str], schema: StructType
) -> DataFrame:
    df = spark.read.option("basePath", base_path).parquet(*map(unquote, files))
    require_columns(df.columns, schema.names, files[0])
    source_schema = df.schema
    casts = {
        field.name: _checked_cast(field, source_schema[field.name].dataType)
        for field in schema
        if field.dataType != source_schema[field.name].dataType
    }
    return df.withColumns(casts).select(*schema.names)


def _checked_cast(target_field: StructField, source_type: DataType) -> Column:
    """Cast a column to its declared type, using a round-trip check to reject lossy casts."""
    value = col(target_field.name)
    if isinstance(source_type, FractionalType) and not isinstance(
        target_field.dataType, FractionalType
    ):
        # Writers that infer types encode missing values as NaN.
        value = when(~isnan(value), value)
    converted = value.try_cast(target_field.dataType)
    is_lossless = (
        converted.isNotNull()
        if source_type == STRING
        else converted.try_cast(source_type) == value
    )
    error_message = concat(
        lit(
            f"{target_field.name} must be {target_field.dataType.simpleString()}, but holds "
        ),
        value.cast(STRING),
        lit(" in "),
        "_metadata.file_path",
    )
    return when(value.isNull() | is_lossless, converted).otherwise(
        raise_error(error_message)
    )

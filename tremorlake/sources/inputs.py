"""The five input tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas
from tremorlake.files import Location

INPUT_SCHEMAS = {
    "load_schedules": schemas.SCHEDULE_SCHEMA,
    "feed_responses": schemas.RESPONSE_SCHEMA,
    "raw_quakes": schemas.RAW_BATCH_SCHEMA,
    "quake_updates": schemas.MESSAGE_SCHEMA,
    "legacy_warehouse": schemas.LEGACY_WAREHOUSE_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a file or directory, using its declared schema."""
    path = input_path(data_dir, name)
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
    if name == "feed_responses" and Location(spark, path).is_file():
        # A single file may have only one row group, which would run all parsing in one task.
        return df.repartition(spark.sparkContext.defaultParallelism, "response_id")
    return df

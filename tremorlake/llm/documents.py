"""Read corpus tables and join operator results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, lit, struct, xxhash64, zip_with

from tremorlake.sources.inputs import input_path

DOC_KEY_COLUMNS = ("doc_id", "digest")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(input_path(data_dir, name))


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key (`doc_id` and a `digest` of the text), followed by `columns`."""
    return docs.select("doc_id", xxhash64("text").alias("digest"), *columns)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join `findings` to `docs` on the document key.

    The document columns are nested in the `row` struct to avoid name collisions. A shuffle hash
    join avoids sorting the texts; each task holds only its partition of the narrow findings table.
    """
    nested_docs = select_with_doc_key(docs, struct("*").alias("row"))
    return _with_join_key(nested_docs).join(
        _with_join_key(findings).hint("shuffle_hash"), "identity", how
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `excluded_keys`."""
    return join_findings(
        docs, excluded_keys.select(*DOC_KEY_COLUMNS), "left_anti"
    ).select("row.*")


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the `start` and `size` of each gap around the sorted, disjoint `spans` in [0, length)."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length))
    return zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), (stop - start).alias("size")),
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    """Pack the key columns into a struct. Null fields compare equal, so the join is null-safe."""
    return df.withColumn("identity", struct(*DOC_KEY_COLUMNS)).drop(*DOC_KEY_COLUMNS)

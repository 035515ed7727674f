"""Co-occurrence pairs from sorted arrays, for reports with one row per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, sequence, size

ENTRIES_PER_BLOCK = 256


def explode_pairs(
    df: DataFrame, column: str, block: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Explode an array into one row per element pair, where `first` precedes `second`.

    Pass deduplicated arrays with a count column, so the cost scales with the number of distinct
    arrays rather than rows. Long arrays are split into blocks, and block pairs are repartitioned
    before being exploded, so no single task generates all pairs of a long array.
    """

    def explode_block_offsets(start: Column) -> Column:
        return explode(sequence(start, size(column), lit(block)))

    other_cols = [name for name in df.columns if name != column]
    block_pairs = (
        df.filter(size(column) > 1)
        .withColumn("_left_at", explode_block_offsets(lit(1)))
        .withColumn("_right_at", explode_block_offsets(col("_left_at")))
        .withColumns(
            {side: F.slice(column, f"{side}_at", block) for side in ("_left", "_right")}
        )
        .drop(column)
        .repartition("_left", "_right")
    )
    return (
        block_pairs.select("*", posexplode("_left").alias("_i", "first"))
        .select("*", posexplode("_right").alias("_j", "second"))
        .filter(col("_left_at") + col("_i") < col("_right_at") + col("_j"))
        .select(*other_cols, "first", "second")
    )

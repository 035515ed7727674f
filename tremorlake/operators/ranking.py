"""Top-N selection, overall or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tremorlake.functions import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based row number in the column `rank`.

    Spark applies a limit of up to 1000 both before and after the shuffle (`WindowGroupLimit`), so
    even a heavily skewed group shuffles only `n` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`. Rows are reduced before the shuffle."""
    return top_per_group(df, keys, order, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols`. Nulls rank lowest."""
    return first_per_key(df, keys, [desc_nulls_last(column) for column in version_cols])


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the top `n` rows, numbered from 1. The limit is applied before the window function."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(rank), "*")

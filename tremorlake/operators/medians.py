"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tremorlake.operators.ordered import ordered_scan
from tremorlake.schemas import DOUBLE


def describe_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `count_<m>`, `mean_<m>` and `median_<m>` per group for each measure m.

    Groups with only null values are omitted.

    `F.median` collects all distinct values of a group in one task. This instead computes cumulative
    value counts across range partitions and averages the one or two middle values.
    """
    value_counts = (
        df.select(*keys, *(col(name).cast(DOUBLE) for name in measures))
        .unpivot(list(keys), list(measures), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy(*keys, "measure", "value")
        .agg(count("*").alias("copies"))
    )
    cumulative_counts = ordered_scan(
        value_counts,
        [*keys, "measure"],
        ["value"],
        running={"at_or_below": "copies"},
        total={"values": "copies"},
    )
    count_below = col("at_or_below") - col("copies")
    is_middle_value = col("values").between(2 * count_below, 2 * col("at_or_below"))

    agg_exprs = []
    for name in measures:
        frequency = when(col("measure") == name, col("copies"))
        value = when(col("measure") == name, col("value"))
        agg_exprs += [
            coalesce(F.sum(frequency), lit(0)).alias(f"count_{name}"),
            (F.sum(value * frequency) / F.sum(frequency)).alias(f"mean_{name}"),
            avg(when(is_middle_value, value)).alias(f"median_{name}"),
        ]
    return cumulative_counts.groupBy(*keys).agg(*agg_exprs)

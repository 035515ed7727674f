"""Lag, lead and running sums for groups that are too large for one task.

`Window.partitionBy(key)` sends a whole group to one task. Here the table is instead
range-partitioned by (key, order) into equal-sized slices, so a skewed group spans many slices.
Window functions run within each slice, and a table with at most two rows per slice carries values
across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.workspace import materialize

_GROUP = "_group"
_SLICE = "_slice"
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, ColumnOrName] | None = None,
    following: Mapping[str, ColumnOrName] | None = None,
    running: Mapping[str, ColumnOrName] | None = None,
    total: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add lag, lead, running sum and total columns over ordered groups.

    Args:
        df: Input DataFrame.
        keys: Grouping columns. Null is treated as a regular key value.
        order: Ascending sort columns. Should be unique within a group, as tie order is arbitrary.
        previous: Output names mapped to values to lag; null for a group's first row.
        following: Output names mapped to values to lead; null for a group's last row.
        running: Output names mapped to non-null values to sum up to and including the current row.
        total: Output names mapped to non-null values to sum over the whole group.
    """
    within_slice = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    across_slices = Window.partitionBy(_GROUP).orderBy(_SLICE)
    sort_key = struct(*order)
    slice_aggs, carry_cols, output_cols = {}, {}, {}

    for name, value in (previous or {}).items():
        slice_aggs[name] = max_by(value, sort_key)
        carry_cols[name] = lag(name).over(across_slices)
        output_cols[name] = _neighbor_value(
            lag(_wrap_nullable(value)).over(within_slice), name
        )
    for name, value in (following or {}).items():
        slice_aggs[name] = min_by(value, sort_key)
        carry_cols[name] = lead(name).over(across_slices)
        output_cols[name] = _neighbor_value(
            lead(_wrap_nullable(value)).over(within_slice), name
        )
    for name, value in (running or {}).items():
        slice_aggs[name] = F.sum(value)
        carry_cols[name] = F.sum(name).over(
            across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_sum = F.sum(value).over(
            within_slice.rowsBetween(Window.unboundedPreceding, 0)
        )
        output_cols[name] = running_sum + coalesce(col("_carried")[name], lit(0))
    for name, value in (total or {}).items():
        slice_aggs[name] = F.sum(value)
        carry_cols[name] = F.sum(name).over(
            across_slices.rowsBetween(*_UNBOUNDED_FRAME)
        )
        slice_total = F.sum(value).over(within_slice.rowsBetween(*_UNBOUNDED_FRAME))
        output_cols[name] = coalesce(col("_carried")[name], slice_total)

    partitioned = _slice(df, keys, order)
    boundary_values = (
        _slice_boundary_groups(partitioned)
        .groupBy(_SLICE, _GROUP)
        .agg(*(expr.alias(name) for name, expr in slice_aggs.items()))
        .withColumns(carry_cols)
        .select(_SLICE, _GROUP, struct(*carry_cols).alias("_carried"))
    )
    return (
        partitioned.join(broadcast(boundary_values), [_SLICE, _GROUP], "left")
        .withColumns(output_cols)
        .select(*df.columns, *output_cols)
    )


def _slice(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Assign slice ids by range partition. Bounds are sampled, so materialize before reuse."""
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    return materialize(partitioned).withColumn(_GROUP, struct(*keys))


def _slice_boundary_groups(partitioned: DataFrame) -> DataFrame:
    """Return all rows of each slice's last group, the only one that can span the next slice."""
    last_groups = (
        partitioned.groupBy(_SLICE).agg(F.max(_GROUP).alias(_GROUP)).select(_GROUP)
    )
    return partitioned.join(broadcast(last_groups), _GROUP, "left_semi")


def _wrap_nullable(value: ColumnOrName) -> Column:
    """Wrap a value in a struct so lag/lead can distinguish a null value from a missing row."""
    return struct(as_column(value).alias("value"))


def _neighbor_value(neighbor: Column, name: str) -> Column:
    """Return the adjacent row's value, falling back to the carried value at a slice boundary."""
    return when(neighbor.isNotNull(), neighbor["value"]).otherwise(
        col("_carried")[name]
    )

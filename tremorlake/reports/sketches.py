"""Approximate aggregations that use bounded-size sketches to avoid shuffling raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import BinaryType

from tremorlake.functions.text import locality_of
from tremorlake.functions.times import day_of
from tremorlake.schemas import BIGINT, INT, record
from tremorlake.sinks.table import Table

MONTH_KEY = ("event_year", "event_month")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MEASURES = ("mag", "gap", "rms", "depth")

# 2**14 registers: at most 16 KB per sketch, for a standard error below 1%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000

# This many counters keep the frequency error below 0.0005 of the total row count.
_MAX_TRACKED_LOCALITIES = 6000
_MERGE_TASKS = 256


class DistinctCounts:
    """Persisted monthly HyperLogLog sketches of ids and places, mergeable across any months."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = record(
            dict.fromkeys(MONTH_KEY, INT),
            row_count=BIGINT,
            events=BinaryType(),
            places=BinaryType(),
        )
        self.sketches = Table(spark, path, schema, MONTH_KEY)

    def store_months(self, raw_df: DataFrame) -> None:
        """Overwrite the sketches for the months in `raw_df`, which must contain all their rows."""
        event_date = day_of("properties_time")
        self.sketches.replace(
            raw_df.filter(col("properties_time").isNotNull())
            .groupBy(
                year(event_date).alias("event_year"),
                month(event_date).alias("event_month"),
            )
            .agg(
                count("*").alias("row_count"),
                _distinct_sketch("id").alias("events"),
                _distinct_sketch("properties_place").alias("places"),
            )
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct events and places per month, year (null month) and overall (both null)."""
        return (
            self.sketches.read()
            .rollup(*MONTH_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                hll_sketch_estimate(hll_union_agg("events")).alias("approx_events"),
                hll_sketch_estimate(hll_union_agg("places")).alias("approx_places"),
            )
        )


def measure_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of magnitude, gap, residual and depth per network."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        events.unpivot("net", list(MEASURES), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("net", "measure")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_localities(raw_df: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find localities with an estimated row share of at least `min_share`, using a top-k sketch."""
    if min_share < 0.001:
        raise ValueError("The sketch cannot tell shares below 0.001 apart")
    max_tracked = lit(_MAX_TRACKED_LOCALITIES)
    top_k = lit(int(2 / min_share))
    # Merge sketches in two stages so that no single task receives one from every input partition.
    partial_agg_df = (
        raw_df.select(locality_of("properties_place").alias("locality"))
        .filter(col("locality") != "")
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_function(
                "approx_top_k_accumulate", col("locality"), max_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_df = partial_agg_df.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        merged_df.select("rows", inline(estimates).alias("locality", "approx_rows"))
        .filter(col("approx_rows") >= min_share * col("rows"))
        .drop("rows")
    )


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first so that empty strings are not skipped."""
    value_hash = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(value_hash, _REGISTER_BITS)

"""A salted equi-join that distributes skewed keys across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It
does not when one side was just aggregated by the join key, which is typical for a lookup table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tremorlake.workspace import materialize

ROWS_PER_TASK = 250_000
MOST_BROADCAST_KEYS = 100_000

_SAMPLES_PER_RESOLUTION = 32


def estimate_key_sizes(
    df: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    """Estimate each key's row count (`size`) from a sample.

    Accurate to about 20% for keys with at least `resolution` rows. The estimate is only used to
    distribute work, so it never affects results.
    """
    fraction = min(1.0, _SAMPLES_PER_RESOLUTION / resolution)
    sampled = df.select(*keys).sample(fraction, seed=0)
    return sampled.groupBy(*keys).agg((count("*") / fraction).alias("size"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like `df.join(lookup, keys, how)`, salting keys that are skewed in `df`.

    A skewed key's rows are spread over several salts, and its few `lookup` rows are replicated for
    each salt. Skew is detected in an initial pass over the keys of `df`, unless the caller passes
    precomputed counts as `sizes` (the key columns plus `size`).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    keys = list(keys)
    if sizes is None:
        sizes = estimate_key_sizes(df, keys, rows_per_task)
    skewed_keys = sizes.filter(col("size") > rows_per_task)
    if skewed_keys.isEmpty():
        return df.join(lookup, keys, how)

    skewed_keys = materialize(skewed_keys.select(struct(*keys).alias("_key"), "size"))
    can_broadcast = skewed_keys.count() <= MOST_BROADCAST_KEYS
    salt_counts = skewed_keys.select(
        "_key", ceil(col("size") / rows_per_task).alias("_salts")
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        keyed = side.withColumn("_key", struct(*keys))
        if can_broadcast:
            joined = keyed.join(broadcast(salt_counts), "_key", "left")
        else:
            joined = _join_with_uniform_salt(keyed, salt_counts)
        return joined.drop("_key").fillna({"_salts": 1})

    left = (
        with_salt_count(df)
        .withColumn("_salt", _assign_salt(df, col("_salts")))
        .drop("_salts")
    )
    right = (
        with_salt_count(lookup)
        .withColumn("_salt", _explode_salts(col("_salts")))
        .drop("_salts")
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _join_with_uniform_salt(keyed: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Join `salt_counts` when too large to broadcast, using the maximum salt count for all keys."""
    num_salts = lit(salt_counts.agg(F.max("_salts")).first()[0])
    left = keyed.withColumn("_salt", _assign_salt(keyed, num_salts))
    right = salt_counts.withColumn("_salt", _explode_salts(num_salts))
    return left.join(right, ["_key", "_salt"], "left").drop("_salt")


def _assign_salt(df: DataFrame, num_salts: Column) -> Column:
    """Derive a salt by hashing the row and its source partition id.

    The partition id spreads exact duplicates across salts and is stable across task retries.
    """
    return pmod(xxhash64(*df.columns, spark_partition_id()), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))

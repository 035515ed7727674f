"""Test that skew-aware operators match standard Spark results and spread hot keys across tasks."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    mean,
    median,
    spark_partition_id,
)

from tests.builders import make_df, values
from tests.comparison import assert_same_rows, get_physical_plan
from tremorlake.operators.medians import describe_measures
from tremorlake.operators.ordered import ordered_scan
from tremorlake.operators.pairs import explode_pairs
from tremorlake.operators.ranking import latest_per_key, top_per_group
from tremorlake.operators.skew import salted_join
from tremorlake.schemas import BIGINT, DOUBLE, STRING, record

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: about half the rows on one key, a sixth on null, and many rare keys."""
    rng = Random(1)
    rows = (
        {
            "key": rng.choice(
                ["hot", "hot", "hot", None, "warm", f"k{rng.randrange(200)}"]
            ),
            "position": position,
            "value": rng.choice([None, 1.0, float(rng.randrange(500))]),
        }
        for position in rng.sample(range(ROW_COUNT), ROW_COUNT)
    )
    return make_df(spark, rows, record(key=STRING, position=BIGINT, value=DOUBLE))


def count_hot_key_tasks(df) -> int:
    tagged_rows = df.withColumn("task", spark_partition_id()).collect()
    return len({row.task for row in tagged_rows if row.key == "hot"})


def test_ordered_scan_matches_window_functions(skewed, many_slices):
    result_df = ordered_scan(
        skewed,
        ["key"],
        ["position"],
        previous={"before": "value"},
        following={"after": "value"},
        running={"so_far": "position"},
        total={"in_all": lit(1)},
    )
    window_spec = Window.partitionBy("key").orderBy("position")
    expected_columns = {
        "before": lag("value").over(window_spec),
        "after": lead("value").over(window_spec),
        "so_far": F.sum("position").over(window_spec),
        "in_all": count("*").over(Window.partitionBy("key")),
    }
    assert_same_rows(result_df, skewed.withColumns(expected_columns))
    assert count_hot_key_tasks(result_df) >= 3


def test_medians_are_exact(skewed, many_slices):
    stats_df = describe_measures(skewed, ["key"], ["value", "position"])
    agg_exprs = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in ("value", "position")
        for agg_fn in (count, mean, median)
    )
    assert_same_rows(stats_df, skewed.groupBy("key").agg(*agg_exprs))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter(~col("key").eqNullSafe("warm")).groupBy("key").count()
    salted_df = salted_join(skewed, lookup_df, ["key"], how, rows_per_task=100)
    assert_same_rows(salted_df, skewed.join(lookup_df, ["key"], how))


def test_salted_join_handles_hot_key_count_above_broadcast_limit(skewed, monkeypatch):
    monkeypatch.setattr("tremorlake.operators.skew.MOST_BROADCAST_KEYS", 1)
    lookup_df = skewed.groupBy("key").agg(F.max("value").alias("most"))
    salted_df = salted_join(skewed, lookup_df, ["key"], "left", rows_per_task=100)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", "left"))


def test_salted_join_distributes_hot_key_with_duplicate_rows(
    skewed, many_slices, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates_df = skewed.select("key")
    lookup_df = skewed.groupBy("key").count()
    assert count_hot_key_tasks(duplicates_df.join(lookup_df, "key")) == 1
    salted_df = salted_join(
        duplicates_df.repartition(8), lookup_df, ["key"], rows_per_task=100
    )
    assert count_hot_key_tasks(salted_df) >= 3


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_ranking_applies_partial_group_limit_before_shuffle(skewed):
    for top_rows_df in (
        latest_per_key(skewed, ["key"], ["value", "position"]),
        top_per_group(skewed, ["key"], ["position"], 200),
    ):
        assert re.search(
            r"row_number\(\), \d+, Partial", get_physical_plan(top_rows_df)
        )


@pytest.mark.parametrize("block", [1, 3, 256])
def test_explode_pairs_emits_each_pair_once_in_order(spark, block):
    rows = [(list("abcdefg"), 5), (["a"], 7), ([], 8), (None, 9)]
    pairs_df = explode_pairs(
        spark.createDataFrame(rows, "list array<string>, n int"), "list", block
    )
    assert values(pairs_df) == [(5, *pair) for pair in combinations("abcdefg", 2)]

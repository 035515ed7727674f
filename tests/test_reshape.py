from datetime import datetime

import pytest

from tests.builders import values
from tremorlake.operators import reshape
from tremorlake.schemas import DOUBLE, STRING, record


def test_flatten_structs_recurses_and_preserves_arrays(spark):
    schema = "a struct<b: struct<c: int>, list: array<int>>, `with.dot` int"
    flat_df = reshape.flatten_structs(
        spark.createDataFrame([(((1,), [2, 3]), 4), (None, 5)], schema)
    )
    assert flat_df.columns == ["a_b_c", "a_list", "with.dot"]
    assert [tuple(row) for row in flat_df.collect()] == [
        (1, [2, 3], 4),
        (None, None, 5),
    ]


def test_flatten_structs_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        reshape.flatten_structs(spark.createDataFrame([], "a struct<b: int>, a_b int"))


def test_split_array_fills_missing_elements_with_null(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([4],), (None,)], "list array<int>")
    split_df = reshape.split_array(df, "list", ["x", "y"])
    assert values(split_df) == [(None, None), (1, 2), (4, None)]


def test_strip_prefix_matches_only_at_start_and_keeps_prefixed_column_on_collision(
    spark,
):
    df = spark.createDataFrame(
        [("Feature", "earthquake", 1)], "type string, p_type string, up_p_x int"
    )
    assert reshape.strip_prefix(df, "p_").first().asDict() == {
        "type": "earthquake",
        "up_p_x": 1,
    }


def test_conform_to_schema_selects_reorders_and_casts_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, extra int")
    assert values(reshape.conform_to_schema(df, record(b=STRING, a=DOUBLE))) == [
        ("2", 1.0)
    ]


def test_conform_to_schema_reports_all_missing_columns(spark):
    with pytest.raises(reshape.MissingColumnError, match="mag, place"):
        reshape.conform_to_schema(spark.range(1), record(mag=DOUBLE, place=STRING))


def test_add_datetime_columns_preserves_epoch_columns(spark):
    df = reshape.add_datetime_columns(spark.range(1500, 1501), ["id"])
    assert df.first().asDict() == {
        "id": 1500,
        "id_datetime": datetime(1970, 1, 1, 0, 0, 1, 500000),
    }

from collections import Counter
from dataclasses import replace
from operator import ge
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error, udf, when

from tests.builders import list_data_files, make_df, values
from tremorlake.schemas import BIGINT, INT, STRING, record
from tremorlake.sinks.merge import append_missing, plan_upsert
from tremorlake.sinks.table import Table

SCHEMA = record(id=STRING, version=BIGINT, day=INT)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["day"], ["id"])


@pytest.fixture
def rows(spark):
    return lambda *tuples: make_df(
        spark, (dict(zip(SCHEMA.names, row)) for row in tuples), SCHEMA
    )


def list_partition_files(table, day) -> set[str]:
    return list_data_files(f"{table.path}/day={day}")


def test_table_reads_as_empty_until_first_append(table, rows):
    assert values(table.read()) == []
    table.append(rows(("a", 1, 1), ("b", 1, None)))
    table.append(rows(("a", 1, 1)))
    assert values(table.read()) == [("a", 1, 1), ("a", 1, 1), ("b", 1, None)]


def test_replace_overwrites_only_partitions_in_input_or_scope(table, rows):
    table.append(rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, None)))
    initial_files = list_partition_files(table, 3)

    table.replace(rows(("e", 2, 1)))
    assert values(table.read(), "id") == ["b", "c", "d", "e"]

    table.replace(rows(("f", 3, 1)), scope=~col("day").eqNullSafe(3))
    assert values(table.read(), "id") == ["c", "f"]
    assert list_partition_files(table, 3) == initial_files


def test_partition_values_cannot_cause_path_traversal(spark, tmp_path, rows):
    (tmp_path / "bystander.txt").write_text("stays")
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["id"])
    table.append(rows(("x/../..", 1, 1), ("", 1, 1), ("*", 1, 1), ("kept", 1, 1)))
    assert values(table.read(), "id") == ["", "*", "kept", "x/../.."]

    table.replace(rows(), scope=col("id") != "kept")

    assert values(table.read(), "id") == ["kept"]
    assert (tmp_path / "bystander.txt").exists()


def test_table_requires_partition_columns(table):
    with pytest.raises(ValueError, match="whole path"):
        replace(table, partition_by=[])


def test_small_write_produces_one_file_per_partition(table, rows, settings):
    settings({"spark.sql.shuffle.partitions": "2000"})
    table.append(rows(*((f"e{i}", 1, i % 2) for i in range(500))))
    assert len(list_data_files(table.path)) == 2


def test_skewed_partition_of_duplicates_is_split_across_tasks(spark, table):
    table = replace(table, rows_per_file=400)
    skewed_day = when(col("id") % 2 == 0, 0).otherwise(col("id") % 200)
    table.append(
        spark.range(4000, numPartitions=8).select(
            lit("copy").alias("id"), lit(1).alias("version"), skewed_day.alias("day")
        )
    )
    file_counts = Counter(path.split("/")[0] for path in list_data_files(table.path))
    assert file_counts.pop("day=0") >= 3
    assert max(file_counts.values()) <= 2


def test_uncommitted_files_from_failed_write_are_ignored(table, rows):
    uncommitted_path = f"{table.path}/_temporary/0/task_1_0001_m_000000/day=1"
    rows(("ghost", 1, 1)).drop("day").write.parquet(uncommitted_path)
    table.append(rows(("a", 1, 1)))
    assert values(table.read(), "id") == ["a"]


def test_rewrite_interrupted_between_partitions_is_recovered_exactly_once(
    table, rows, tmp_path, monkeypatch
):
    table.append(rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 3)))
    existing_df = table.read().filter("day < 3")

    def remove_partition_and_crash(*_args, **_kwargs):
        Path(table.path, "day=1").rename(tmp_path / "lost")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_overwrite", remove_partition_and_crash)
        table.rewrite(
            existing_df.withColumn("version", lit(2)), table.partitions_of(existing_df)
        )

    assert values(table.read(), "id", "version") == [("a", 2), ("b", 2), ("c", 1)]
    table.append(rows(("d", 1, 1)))
    table.append(rows(("e", 1, 2)))
    assert values(table.read(), "id", "version") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
        ("d", 1),
        ("e", 1),
    ]


def test_rewrite_failure_during_staging_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1, 1)))
    failing_df = table.read().withColumn("version", raise_error("stopped").cast(BIGINT))
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(failing_df, table.partitions_of(table.read()))
    table.recover()
    assert values(table.read()) == [("a", 1, 1)]


def test_successful_rewrite_cleans_up_staging_files(table, rows):
    table.append(rows(("a", 1, 1)))
    table.rewrite(table.read(), table.partitions_of(table.read()))
    assert list_data_files(f"{table.path}.pending") == set()


def test_only_missing_keys_are_appended(table, rows):
    append_missing(
        table, rows(("a", 1, 1), ("a", 1, 1), ("b", None, 2)), ["id", "version"]
    )
    append_missing(
        table, rows(("a", 2, 1), ("a", 1, 1), ("b", None, 2)), ["id", "version"]
    )
    assert values(table.read()) == [("a", 1, 1), ("a", 2, 1), ("b", None, 2)]


def test_upsert_inserts_moves_deletes_and_ignores_stale_versions(table, rows):
    table.append(
        rows(
            ("moves", 1, 1),
            ("goes", 1, 2),
            ("newer", 9, 3),
            ("twice", None, 4),
            ("twice", 2, 5),
        )
    )
    initial_files = list_partition_files(table, 3)
    updates_df = rows(
        ("moves", 1, 6),
        ("goes", 2, None),
        ("newer", 8, 3),
        ("twice", 3, 5),
        ("new", 1, 6),
    )

    for _ in range(2):
        with plan_upsert(
            table, updates_df, ["id"], ["version"], ge, isnull("day")
        ) as plan:
            plan.apply()
        assert values(table.read()) == [
            ("moves", 1, 6),
            ("new", 1, 6),
            ("newer", 9, 3),
            ("twice", 3, 5),
        ]
    assert list_partition_files(table, 3) == initial_files


@pytest.mark.parametrize("rows_per_file", [10, 1000], ids=["heavy", "light"])
@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_write_evaluates_input_once(spark, table, write, rows_per_file):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf(INT)
    def compute_day(row_id):
        udf_calls.add(1)
        return min(row_id, 3)

    input_df = (
        spark.range(0, 50, 1, 1)
        .select("id", lit(1), compute_day("id"))
        .toDF(*SCHEMA.names)
    )
    write(table.with_full_files(rows_per_file), input_df)
    assert (udf_calls.value, table.read().count()) == (50, 50)


def test_upsert_evaluates_input_once(spark, table, rows):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf(STRING)
    def format_id(row_id):
        udf_calls.add(1)
        return f"e{row_id}"

    table.append(rows(("e0", 1, 1), ("other", 1, 2)))
    updates_df = (
        spark.range(0, 50, 1, 1)
        .select(format_id("id"), lit(2), lit(1))
        .toDF(*SCHEMA.names)
    )
    with plan_upsert(table, updates_df, ["id"], ["version"]) as plan:
        plan.apply()
    assert (udf_calls.value, table.read().count()) == (50, 51)

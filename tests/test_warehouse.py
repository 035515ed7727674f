"""Tests for loading, reading, repairing and compacting the warehouse."""

from datetime import date, datetime
from itertools import groupby, pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    list_data_files,
    message,
    make_messages_df,
    make_raw_df,
    make_raw_row,
    values,
)
from tests.comparison import get_physical_plan
from tremorlake.catalog.upsert import merge_messages
from tremorlake.ingest import load
from tremorlake.ingest.compaction import compact
from tremorlake.operators.reshape import MissingColumnError
from tremorlake.schemas import BIGINT, LATITUDE, LONGITUDE, WAREHOUSE_SCHEMA, record
from tremorlake.sinks.warehouse import Warehouse, to_warehouse_rows


def append(lake, *rows):
    load.append_rows(
        make_raw_df(lake.spark, *rows), lake.warehouse, lake.untimed_rows_path
    )


def regions_per_file(directory) -> list[list[str]]:
    """Return each file's regions in stored order, collapsing consecutive duplicates."""
    columns = (
        pq.ParquetFile(Path(directory, name)).read()["region"]
        for name in list_data_files(directory)
    )
    return sorted(
        [region for region, _ in groupby(column.to_pylist())] for column in columns
    )


def test_load_appends_files_and_publishes_yearly_tables(spark, lake, tmp_path):
    make_raw_df(
        spark,
        make_raw_row("eve", time="2022-12-31T23:59:59.999"),
        make_raw_row("day", time="2023-01-01"),
        make_raw_row("untimed", time=None),
    ).write.parquet(str(tmp_path / "flat"))

    for _ in range(2):
        table_names = load.load_files(
            str(tmp_path / "flat"), lake.warehouse, lake.untimed_rows_path, "earthquake"
        )

    assert table_names == ["earthquake2022", "earthquake2023"]
    assert (
        values(spark.table("earthquake2022"), "id", "type")
        == [("eve", "earthquake")] * 2
    )
    assert (
        values(spark.read.parquet(f"{lake.warehouse.path}/event_year=2023"), "id")
        == ["day"] * 2
    )
    assert values(spark.read.parquet(lake.untimed_rows_path), "id") == ["untimed"] * 2


def test_load_corrects_schema_drift_and_swapped_coordinates(spark, lake, tmp_path):
    raw_df = make_raw_df(spark, make_raw_row(latitude=-150.5, longitude=61.25, tz=-480))
    for df in (
        raw_df,
        raw_df.withColumn("properties_tz", raw_df.properties_tz.cast("double")),
    ):
        df.write.mode("append").parquet(str(tmp_path / "flat"))

    load_options = {"drifted": True, "swapped": True}
    load.load_files(
        str(tmp_path / "flat"), lake.warehouse, lake.untimed_rows_path, **load_options
    )

    assert (
        values(lake.warehouse.read(), LATITUDE, LONGITUDE, "tz")
        == [(61.25, -150.5, -480)] * 2
    )


def test_load_fails_on_missing_column_before_writing(spark, lake, tmp_path):
    make_raw_df(spark, make_raw_row()).drop("properties_gap").write.parquet(
        str(tmp_path / "flat")
    )
    with pytest.raises(MissingColumnError, match="properties_gap"):
        load.load_files(str(tmp_path / "flat"), lake.warehouse, lake.untimed_rows_path)
    assert not Path(lake.root).exists()


@pytest.mark.parametrize("bad_name", ["a.parquet", "z.parquet"])
def test_load_fails_when_any_file_is_missing_a_column(spark, lake, tmp_path, bad_name):
    (tmp_path / "flat").mkdir()
    arrow_table = make_raw_df(spark, make_raw_row()).toArrow()
    pq.write_table(arrow_table, tmp_path / "flat/m.parquet")
    pq.write_table(
        arrow_table.drop_columns("properties_mag"), tmp_path / "flat" / bad_name
    )
    with pytest.raises(
        MissingColumnError, match=f"{bad_name} lacks the columns properties_mag"
    ):
        load.load_files(str(tmp_path / "flat"), lake.warehouse, lake.untimed_rows_path)
    assert not Path(lake.root).exists()


def test_yearly_tables_stay_current_for_other_sessions_and_can_be_restored(
    spark, lake, tmp_path
):
    def read_ids(year):
        return values(spark.newSession().table(f"shocks{year}"), "id")

    append(lake, make_raw_row("first"))
    assert lake.warehouse.publish("shocks") == ["shocks2019"]
    append(lake, make_raw_row("second"), make_raw_row("gone", time="2019-07-01"))
    append(lake, make_raw_row("next year", time="2020-01-01"))
    assert (read_ids(2019), read_ids(2020)) == (
        ["first", "gone", "second"],
        ["next year"],
    )

    withdrawal_df = make_messages_df(spark, message(1, "gone", status="deleted"))
    merge_messages(withdrawal_df, lake.warehouse, lake.bad_messages_path)
    compact(lake.warehouse)
    assert read_ids(2019) == ["first", "second"]

    spark.sql("DROP TABLE shocks2019")
    assert lake.warehouse.restore_tables() == ["shocks2019", "shocks2020"]
    assert read_ids(2019) == ["first", "second"]

    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.append(lake.warehouse.read())
    with pytest.raises(ValueError, match="shocks2019 exists already"):
        other_warehouse.publish("shocks")


def test_single_day_read_lists_only_that_partition(lake):
    append(lake, *(make_raw_row(time=f"2019-07-0{day}") for day in (7, 8, 9)))
    (file,) = lake.warehouse.read_range(date(2019, 7, 8), date(2019, 7, 9)).inputFiles()
    assert "2019-07-08" in file


def test_range_read_prunes_partitions_and_pushes_down_region_filter(lake):
    times = ("08T23:00", "09T11:59:59.999", "09T12:00", "10T23:59:59.999", "11T00:00")
    other_region_row = make_raw_row("elsewhere", place="Gamma", time="2019-07-10")
    append(
        lake,
        other_region_row,
        *(make_raw_row(time, time=f"2019-07-{time}") for time in times),
    )
    for name in list_data_files(lake.warehouse.path):
        if "2019-07-08" in name or "2019-07-11" in name:
            # Corrupt the out-of-range files so the read fails if it opens them.
            Path(lake.warehouse.path, name).write_text("not Parquet")

    events_df = lake.warehouse.read_range(
        datetime(2019, 7, 9, 12), date(2019, 7, 11), region="Beta"
    )

    assert values(events_df, "id") == ["09T12:00", "10T23:59:59.999"]
    assert "EqualTo(region,Beta)" in get_physical_plan(events_df)


def test_reload_overwrites_only_partitions_in_range(spark, lake):
    week = (date(2019, 7, 7), date(2019, 7, 15))
    append(
        lake,
        make_raw_row("before", time="2019-07-06T23:59"),
        make_raw_row("replaced", time="2019-07-07"),
        make_raw_row("emptied", time="2019-07-14"),
        make_raw_row("after", time="2019-07-15"),
    )
    untouched_files = {
        name
        for name in list_data_files(lake.warehouse.path)
        if "-06/" in name or "-15/" in name
    }
    raw_df = make_raw_df(
        spark,
        make_raw_row("new", window=week, time="2019-07-07"),
        make_raw_row("late", window=week, time="2019-07-06"),
        make_raw_row("from a wider window", time="2019-07-08"),
    )
    for _ in range(2):
        load.reload_range(raw_df, lake.warehouse, *week)
        assert values(lake.warehouse.read(), "id") == ["after", "before", "new"]
    assert len(untouched_files) == 2 and untouched_files < list_data_files(
        lake.warehouse.path
    )


def test_compaction_merges_small_files_and_splits_large_partitions_by_region(lake):
    rng = Random(4)
    append(lake, make_raw_row("alone", time="2019-07-01"))
    untouched_files = list_data_files(lake.warehouse.path)
    for _ in range(8):
        large_partition_rows = (
            make_raw_row(f"h{n}", place=rng.choice("ABBBBCDE")) for n in range(15)
        )
        small_partition_rows = (
            make_raw_row(f"l{n}", place=rng.choice("AB"), time="2019-07-02")
            for n in range(3)
        )
        append(lake, *large_partition_rows, *small_partition_rows)
    rows_before = values(lake.warehouse.read())

    stats_df = compact(lake.warehouse, rows_per_file=40)

    assert values(lake.warehouse.read()) == rows_before
    assert values(stats_df, "row_count", "files_after") == [(1, 1), (24, 1), (120, 3)]
    assert untouched_files < list_data_files(lake.warehouse.path)
    assert all(
        regions == sorted(regions) for regions in regions_per_file(lake.warehouse.path)
    )
    large_partition_regions = regions_per_file(
        f"{lake.warehouse.path}/event_year=2019/event_date=2019-07-09"
    )
    assert all(
        left[-1] <= right[0] for left, right in pairwise(large_partition_regions)
    )


def test_warehouse_opened_as_stored_preserves_extra_columns(spark, lake):
    extended_warehouse = Warehouse(
        spark, lake.warehouse.path, record(WAREHOUSE_SCHEMA, batch_id=BIGINT)
    )
    for batch_id in (1, 2):
        extended_warehouse.append(
            to_warehouse_rows(make_raw_df(spark, make_raw_row(batch_id=batch_id)))
        )
    compact(Warehouse.as_stored(spark, extended_warehouse.path))
    assert (
        values(extended_warehouse.read(), "batch_id"),
        len(list_data_files(extended_warehouse.path)),
    ) == ([1, 2], 1)

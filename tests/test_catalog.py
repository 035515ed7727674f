import math
from datetime import date

import pytest

from tests.builders import (
    list_data_files,
    message,
    make_messages_df,
    make_raw_df,
    make_raw_row,
    values,
)
from tremorlake.catalog import upsert
from tremorlake.catalog.summary import DailySummary
from tremorlake.ingest.normalize import flatten_messages
from tremorlake.sinks.merge import ChangeSet

LATER_DATE = "2019-07-20"


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    base_df = make_raw_df(
        spark,
        make_raw_row("moves", time="2019-07-01"),
        make_raw_row("goes", time="2019-07-02"),
        make_raw_row("newer", time="2019-07-03", updated=LATER_DATE),
        make_raw_row("ties", time="2019-07-04", felt=7),
    )
    upsert.write_base_snapshot(base_df, lake.warehouse)
    unaffected_files = {
        name for name in list_data_files(lake.warehouse.path) if "2019-07-03" in name
    }
    messages_df = make_messages_df(
        spark,
        message(1, "moves", time="2020-01-01", updated=LATER_DATE),
        message(2, "goes", status="deleted"),
        message(3, "newer", status="deleted"),
        message(4, "ties", time="2019-07-04", felt=math.nan),
        message(5, "never stored", status="deleted", time="2019-07-03"),
        message(6, "newer", felt=1.5, updated="2019-08-01"),
        message(7, None),
    )
    for _ in range(2):
        upsert.merge_messages(messages_df, lake.warehouse, lake.bad_messages_path)

        assert values(lake.warehouse.read(), "id", "event_date", "felt") == [
            ("moves", date(2020, 1, 1), None),
            ("newer", date(2019, 7, 3), None),
            ("ties", date(2019, 7, 4), None),
        ]
        quarantined = values(
            spark.read.parquet(lake.bad_messages_path), "update_id", "fault"
        )
        assert quarantined == [(6, "fractional"), (7, "missing_id")]
    assert unaffected_files and unaffected_files < list_data_files(lake.warehouse.path)


def test_flatten_quarantines_messages_with_fractional_values(spark, lake):
    messages_df = make_messages_df(
        spark, message(1, nst=3.0), message(1, nst=3.0), message(2, nst=0.5)
    )
    flat_df = flatten_messages(messages_df, lake.bad_messages_path)
    assert values(flat_df, "update_id", "properties_nst") == [(1, 3), (1, 3)]
    assert values(spark.read.parquet(lake.bad_messages_path), "properties_nst") == [0.5]


@pytest.fixture
def summary(spark, tmp_path):
    daily_summary = DailySummary(spark, str(tmp_path))
    daily_summary.refresh(
        make_messages_df(
            spark,
            message(1, "weakens", time="2019-07-01", mag=6.0),
            message(2, "second", time="2019-07-01", mag=3.0),
            message(3, "moves", time="2019-07-02"),
            message(4, "goes", time="2019-07-03"),
            message(5, "stays", time="2019-07-04"),
            message(6, "gone", time="2019-07-04", status="deleted", updated=LATER_DATE),
        )
    )
    return daily_summary


@pytest.fixture
def revisions(spark):
    return make_messages_df(
        spark,
        message(7, "weakens", time="2019-07-01", mag=1.0, updated=LATER_DATE),
        message(8, "moves", time="2019-07-05", place="Gamma", updated=LATER_DATE),
        message(9, "goes", time="2019-07-03", status="deleted", updated=LATER_DATE),
        message(10, "gone", time="2019-07-04"),
    )


REVISED_SUMMARY = [
    (date(2019, 7, 1), "Beta", 2, 3.0),
    (date(2019, 7, 4), "Beta", 1, 2.0),
    (date(2019, 7, 5), "Gamma", 1, 2.0),
]


def test_refresh_applies_magnitude_decreases_partition_moves_and_deletes(
    summary, revisions, tmp_path
):
    unaffected_files = {
        name for name in list_data_files(tmp_path) if "2019-07-04" in name
    }
    summary.refresh(revisions)
    assert values(summary.read()) == REVISED_SUMMARY
    assert len(unaffected_files) >= 2 and unaffected_files < list_data_files(tmp_path)


def test_refresh_interrupted_between_table_writes_can_be_retried(
    summary, revisions, monkeypatch
):
    def interrupt_apply(_change_set):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ChangeSet, "apply", interrupt_apply)
        summary.refresh(revisions)
    summary.refresh(revisions)
    assert values(summary.read()) == REVISED_SUMMARY


def test_tombstone_suppresses_stale_messages_in_later_merges(spark, lake):
    def merge_and_get_ids(*messages):
        upsert.merge_messages(
            make_messages_df(spark, *messages), warehouse, lake.bad_messages_path
        )
        return values(warehouse.read(), "id")

    warehouse = lake.warehouse
    assert merge_and_get_ids(
        message(2, status="deleted", updated="2019-07-12"), message(5, "e2")
    ) == ["e2"]
    assert merge_and_get_ids(message(3, updated="2019-07-11")) == ["e2"]
    assert merge_and_get_ids(message(1, updated="2019-07-13")) == ["e1", "e2"]

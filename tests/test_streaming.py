"""Order, batching, repeats and stops must not change what a stream leaves in its tables."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    list_data_files,
    document,
    feature,
    message,
    make_raw_row,
    response,
    values,
)
from tests.comparison import assert_matches_sql
from tremorlake.catalog.events import read_events
from tremorlake.sources.inputs import INPUT_SCHEMAS, input_path
from tremorlake.streaming import sql
from tremorlake.streaming.activity import RegionActivity, Swarms
from tremorlake.streaming.loads import FeedIngest, WarehouseLoad
from tremorlake.streaming.revisions import (
    FirstAlerts,
    LiveCatalog,
    MagnitudeShifts,
    ReviewDelays,
)

REFERENCE_SQL = {
    FeedIngest: sql.FEED_INGEST_SQL,
    WarehouseLoad: sql.WAREHOUSE_LOAD_SQL,
    LiveCatalog: sql.LATEST_REVISION_SQL,
    FirstAlerts: sql.FIRST_ALERTS_SQL,
    MagnitudeShifts: sql.MAGNITUDE_SHIFTS_SQL,
    ReviewDelays: sql.REVIEW_DELAY_SQL,
    RegionActivity: sql.REGION_ACTIVITY_SQL,
    Swarms: sql.SWARMS_SQL,
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def send_and_process(job, inbox: Path, *rows) -> None:
    pq.write_table(
        make_arrow_table(rows, job.source_schema),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    job.catch_up(str(inbox))


@pytest.mark.parametrize(
    "job_type", REFERENCE_SQL, ids=lambda job_type: job_type.__name__
)
def test_shuffled_overlapping_deliveries_and_a_stop_inside_a_batch(
    spark, awkward_dir, inbox, root, job_type
):
    def new_job():
        stored = (
            [read_events(spark, awkward_dir)] if job_type is MagnitudeShifts else []
        )
        return job_type(spark, root, *stored)

    (name,) = (
        name
        for name, schema in INPUT_SCHEMAS.items()
        if schema == job_type.source_schema
    )
    history = pq.read_table(input_path(awkward_dir, name))
    order = Random(9).sample(range(history.num_rows), history.num_rows)
    for part in range(3):
        pq.write_table(
            history.take(order[part::3] + order[:10]), inbox / f"{part}.parquet"
        )

    job, absorbed = new_job(), []

    def absorb_then_stop(batch):
        absorbed.append(job_type.absorb(job, batch))
        if len(absorbed) == 2:
            raise RuntimeError("stopped before the progress was saved")

    job.absorb = absorb_then_stop
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job.catch_up(str(inbox), files_per_batch=1)

    restarted = new_job()
    restarted.catch_up(str(inbox), files_per_batch=1)
    assert_matches_sql(restarted.read(), REFERENCE_SQL[job_type], awkward_dir)


def test_a_withdrawal_outlasts_older_messages_but_not_newer_ones(spark, inbox, root):
    job = LiveCatalog(spark, root)
    send_and_process(job, inbox, message(2, status="deleted", updated="2019-07-12"))
    send_and_process(job, inbox, message(3, updated="2019-07-11"))
    assert values(job.read(), "update_id") == []
    send_and_process(job, inbox, message(1, updated="2019-07-13"))
    assert values(job.events.read(), "update_id", "withdrawn") == [(1, False)]


def test_a_batch_only_adds_files_until_its_bucket_is_due_for_compaction(
    spark, inbox, root
):
    job, files = LiveCatalog(spark, root), []
    job.events.spare_files = 2
    for day in (12, 13, 11):
        send_and_process(job, inbox, message(day, updated=f"2019-07-{day}"))
        files.append(list_data_files(job.events.table.path))
    assert files[0] < files[1] and len(files[2]) == 1
    assert values(job.events.table.read(), "update_id") == [13]


def test_a_message_leaves_the_figures_of_other_days_alone(spark, inbox, root):
    job = RegionActivity(spark, root)
    send_and_process(job, inbox, message(1, time="2019-07-05"))
    before = list_data_files(job.figures.path)
    send_and_process(job, inbox, message(2, time="2019-07-20"))
    assert before < list_data_files(job.figures.path)


def test_a_late_row_joins_two_runs_across_the_turn_of_a_month(spark, inbox, root):
    job = Swarms(spark, root)
    send_and_process(
        job,
        inbox,
        make_raw_row("a", time="2019-07-31T18:00"),
        make_raw_row("c", time="2019-08-01T06:00"),
    )
    assert values(job.read(), "events") == []
    send_and_process(job, inbox, make_raw_row("b", time="2019-08-01", mag=4.0))
    assert values(job.runs.read(), "events", "max_mag") == [(3, 4.0)]


def test_a_row_neither_reads_nor_rewrites_the_runs_of_earlier_days(spark, inbox, root):
    job = Swarms(spark, root)
    send_and_process(
        job,
        inbox,
        make_raw_row("a", time="2019-07-05"),
        make_raw_row("b", time="2019-07-19T22:00"),
    )
    earlier = list(Path(root).glob("*/day=2019-07-05/*.parquet"))
    # The damage is made up for the test: reading either file would fail.
    for file in earlier:
        file.write_text("damaged")
    send_and_process(job, inbox, make_raw_row("c", time="2019-07-20T04:00"))
    assert [file.read_text() for file in earlier] == ["damaged", "damaged"]
    assert values(job.runs.read().filter("day > '2019-07-05'"), "events") == [2]


def test_a_late_row_finds_the_run_that_began_days_before_it_and_ends_days_after(
    spark, inbox, root
):
    job = Swarms(spark, root, longest_pause=timedelta(days=2))
    send_and_process(
        job,
        inbox,
        *(make_raw_row(f"e{day}", time=f"2019-07-{day}") for day in range(10, 21, 2)),
    )
    send_and_process(
        job,
        inbox,
        make_raw_row("late", time="2019-07-15"),
        make_raw_row("e10", time="2019-07-15"),
    )
    assert values(job.runs.read(), "events") == [7]


def test_a_message_early_in_a_month_updates_periods_of_the_month_before(
    spark, inbox, root
):
    job = RegionActivity(spark, root)
    send_and_process(job, inbox, message(1, time="2019-07-31T23:00"))
    send_and_process(job, inbox, message(2, time="2019-08-01"))
    assert [count for _, count in values(job.read(), "period_start", "messages")] == [
        1,
        2,
        2,
        2,
        1,
    ]


def test_an_earlier_solution_that_comes_late_can_undo_a_pair(spark, inbox, root):
    job = ReviewDelays(spark, root)
    send_and_process(
        job, inbox, message(2, status="automatic"), message(3, status="reviewed")
    )
    assert values(job.read(), "delay_ms") == [0]
    send_and_process(
        job, inbox, message(1, status="automatic", received_at="2019-06-01")
    )
    assert values(job.read(), "delay_ms") == [None]


def test_what_a_feed_stream_cannot_load_is_quarantined_once(spark, inbox, root):
    job = FeedIngest(spark, root)
    # The error page is made up for the test.
    responses = response(1, "Resting"), response(
        2, document(feature("a", time=None), feature("b"))
    )
    send_and_process(job, inbox, *responses)
    send_and_process(job, inbox, *responses)
    assert values(job.lake.unusable_responses.read(), "response_id", "verdict") == [
        (1, "malformed")
    ]
    assert values(job.lake.bad_features.read(), "id", "fault") == [
        ("a", "missing_time")
    ]
    assert values(job.read(), "id", "feature_no") == [("b", 2)]


def test_rows_without_a_time_are_quarantined_once(spark, inbox, root):
    job = WarehouseLoad(spark, root)
    for _ in range(2):
        send_and_process(job, inbox, make_raw_row("untimed", time=None))
    assert (values(job.untimed.read(), "id"), job.read().count()) == (["untimed"], 0)

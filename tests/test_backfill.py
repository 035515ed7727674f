"""Tests for backfilling from the feed. The error responses are synthetic test data."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from tests.builders import (
    JULY,
    list_data_files,
    document,
    feature,
    response,
    make_responses_df,
    values,
)
from tremorlake.ingest.backfill import ResumableBackfill, backfill, rebuild_from_stage
from tremorlake.ingest.landing import (
    compute_archive_checksums,
    write_archive,
    archived_feed,
    land_responses,
    live_feed,
    recorded_feed,
)
from tremorlake.ingest.normalize import build_exploration_table
from tremorlake.plans.windows import plan_windows, schedule
from tremorlake.sinks.lake import Lake
from tremorlake.sinks.table import Table
from tremorlake.sources.fetch import FeedClient

JUNE = (date(2019, 6, 1), date(2019, 7, 1))
AUGUST = (date(2019, 8, 1), date(2019, 9, 1))


@pytest.fixture
def summer(spark):
    return plan_windows(schedule(spark, "monthly", [1], JUNE[0], AUGUST[0]))


@pytest.fixture
def feed_of(spark):
    return lambda *responses: recorded_feed(make_responses_df(spark, *responses))


def test_backfill_persists_every_stage_and_is_idempotent(lake, summer, feed_of):
    body = document(
        feature("kept"),
        feature("kept"),
        feature("untimed", time=None),
        feature("fractional", nst=2.5),
        feature("outside", time="2019-08-01"),
    ).replace(', "', ',\r\n"')
    feed = feed_of(
        response(1, body),
        response(2, "Resting", window=JUNE),
        response(3, document(feature("unplanned")), schedule="manual"),
    )
    for _ in range(2):
        backfill(lake, summer, feed)

        assert values(lake.archive.read(), "window_start", "body") == [(JULY[0], body)]
        assert values(lake.failed_requests.read(), "window_start", "verdict") == [
            (JUNE[0], "malformed")
        ]
        bad_features_df = lake.bad_features.read()
        assert values(
            bad_features_df, "id", "fault", "properties_nst", "window_start"
        ) == [
            ("fractional", "fractional", 2.5, JULY[0]),
            ("untimed", "missing_time", None, JULY[0]),
        ]
        assert values(lake.warehouse.read(), "id", "region") == [("kept", "Beta")] * 2

    (flat_file,) = list_data_files(lake.flat.path)
    assert flat_file.startswith("schedule_name=monthly/window_start=2019-07-01/")
    footer = pq.read_metadata(Path(lake.flat.path, flat_file))
    assert footer.row_group(0).column(0).compression == "GZIP"
    (warehouse_file,) = list_data_files(lake.warehouse.path)
    assert warehouse_file.startswith("event_year=2019/event_date=2019-07-09/")


def test_large_document_round_trips_through_archive(spark, lake):
    body = document(*[feature(title="x" * 1_000_000)] * 21)
    land_responses(lake, make_responses_df(spark, response(1, body)))
    assert values(compute_archive_checksums(lake.archive.read()), "body_bytes") == [
        len(body)
    ]


def test_rerun_clears_resolved_errors_and_preserves_data_for_failed_windows(
    lake, summer, feed_of
):
    june_body = document(feature("june", time="2019-06-05"))
    initial_feed = feed_of(
        response(1, june_body, window=JUNE),
        response(2, document(feature("old"), feature("untimed", time=None))),
        response(3, None, window=AUGUST),
    )
    backfill(lake, summer, initial_feed)
    rerun_feed = feed_of(
        response(4, "Busy", status=503, window=JUNE),
        response(5, document(feature("new"))),
        response(6, document(), window=AUGUST),
    )
    backfill(lake, summer, rerun_feed)

    assert values(lake.archive.read(), "response_id") == [1, 5, 6]
    assert values(lake.failed_requests.read(), "response_id") == [4]
    assert values(lake.bad_features.read(), "id") == []
    assert values(lake.warehouse.read(), "id") == ["june", "new"]


def test_finer_schedule_overwrites_only_partitions_it_has_events_for(
    spark, lake, summer, feed_of
):
    finer_plan_df = plan_windows(schedule(spark, "finer", [1, 15], JULY[0], JULY[0]))
    feed = feed_of(
        response(
            1, document(feature("coarse"), feature("only coarse", time="2019-07-10"))
        ),
        response(
            2,
            document(feature("fine")),
            window=(JULY[0], date(2019, 7, 15)),
            schedule="finer",
        ),
    )
    backfill(lake, summer.union(finer_plan_df), feed)
    assert values(lake.flat.read(), "id") == ["coarse", "fine", "only coarse"]
    assert values(lake.warehouse.read(), "id") == ["fine", "only coarse"]


def test_live_feed_fetches_each_window(lake, summer):
    bodies = {
        f"starttime={start}&endtime={end}": document(
            feature(str(start), time=str(start))
        )
        for start, end in (JUNE, JULY, AUGUST)
    }
    client = FeedClient(lambda url: (200, bodies[url.partition("geojson&")[2]]))
    backfill(lake, summer, live_feed("https://quakes.example/query", client))
    assert values(lake.warehouse.read(), "id") == [
        "2019-06-01",
        "2019-07-01",
        "2019-08-01",
    ]


def test_legacy_archive_is_loaded_by_filename(lake, summer, tmp_path):
    feed = archived_feed(str(tmp_path / "old"))
    archive_dir = tmp_path / "old/raw/json"
    assert backfill(lake, summer, feed).count() == 0

    archive_dir.mkdir(parents=True)
    (archive_dir / "data_2019-07-01.json").write_text(
        document(feature("july")).replace("{", "{\n")
    )
    (archive_dir / "data_2019-07-07.json").write_text(document(feature("unplanned")))
    (archive_dir / "data_2019-08-01.json").write_text("Resting")
    backfill(lake, summer, feed)

    assert values(lake.warehouse.read(), "id") == ["july"]
    assert values(lake.failed_requests.read(), "window_start") == [AUGUST[0]]


def test_restart_skips_completed_windows_without_duplicating_rows(
    lake, summer, feed_of, monkeypatch
):
    feed = feed_of(
        response(1, document(feature("june", time="2019-06-05")), window=JUNE),
        response(2, document(feature("july"))),
        response(3, document(), window=AUGUST),
    )
    original_append = Table.append

    def interrupt_second_append(table, df):
        if table.exists():
            raise KeyboardInterrupt
        original_append(table, df)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "append", interrupt_second_append)
        ResumableBackfill(lake, feed).run(summer, windows_per_step=1)
    assert values(lake.warehouse.read(), "id") == ["july", "june"]
    june_files = {name for name in list_data_files(lake.root) if "=2019-06-0" in name}

    restarted = ResumableBackfill(lake, feed)
    assert restarted.run(summer) == 2

    assert values(
        restarted.report(), "window_start", "finished_in_run", "row_count"
    ) == [
        (JUNE[0], 1, 1),
        (JULY[0], 2, 1),
        (AUGUST[0], 2, 0),
    ]
    assert len(june_files) == 3 and june_files <= list_data_files(lake.root)


def test_request_id_reused_across_windows_is_deduplicated_across_batches(
    spark, lake, summer
):
    responses_df = make_responses_df(
        spark,
        response(
            1, document(feature("june", time="2019-06-05")), request_id=9, window=JUNE
        ),
        response(2, document(feature("july")), request_id=9),
        response(3, "Resting", request_id=9, window=AUGUST),
    )
    ResumableBackfill(lake, recorded_feed(responses_df, plan=summer)).run(
        summer, windows_per_step=1
    )
    assert values(lake.warehouse.read(), "id") == ["july"]


def test_exploration_accepts_any_timestamp_and_quarantines_only_fractional_values(
    spark, lake
):
    body = document(
        feature("untimed", time=None),
        feature("early", time=-1),
        feature("half", felt=0.5),
    )
    table = build_exploration_table(
        lake, land_responses(lake, make_responses_df(spark, response(1, body)))
    )
    assert values(table.read(), "id") == ["early", "untimed"]
    assert values(spark.read.parquet(f"{lake.root}/exploration/quarantine"), "id") == [
        "half"
    ]


def test_rerun_clears_stale_partitions_loaded_only_by_same_schedule(
    spark, lake, summer, feed_of
):
    finer_plan_df = plan_windows(schedule(spark, "finer", [1], JULY[0], JULY[0]))
    finer_response = response(
        9, document(feature("finer", time="2019-07-20")), schedule="finer"
    )
    backfill(
        lake, summer, feed_of(response(1, document(feature(time="2019-07-09T23:59"))))
    )
    backfill(lake, finer_plan_df, feed_of(finer_response))

    backfill(
        lake, summer, feed_of(response(2, document(feature(time="2019-07-10T00:01"))))
    )
    assert values(lake.warehouse.read(), "id", "event_date") == [
        ("e1", date(2019, 7, 10)),
        ("finer", date(2019, 7, 20)),
    ]
    backfill(lake, summer, feed_of(response(3, document())))
    assert values(lake.warehouse.read(), "id") == ["finer"]


def test_rebuild_uses_stored_files_and_fails_without_writing_if_missing(
    spark, lake, summer, feed_of, tmp_path
):
    output_lake = Lake(spark, str(tmp_path / "output"))
    land_responses(lake, feed_of(response(1, document(feature("kept"))))(summer))
    archive_files = list_data_files(lake.archive.path)
    with pytest.raises(FileNotFoundError, match="raw/parquet"):
        rebuild_from_stage(lake, summer, "load", output_lake)
    with pytest.raises(FileNotFoundError, match="any planned window"):
        archived_feed(lake.root, summer)
    assert not Path(output_lake.root).exists()

    for source_lake, stage in [(lake, "normalize"), (output_lake, "load")]:
        rebuild_from_stage(source_lake, summer, stage, output_lake)
        assert values(output_lake.warehouse.read(), "id") == ["kept"]
    assert list_data_files(lake.archive.path) == archive_files


def test_archive_is_split_into_files_by_byte_size(spark, lake):
    sizes = [2_000_000, *[10] * 40, *[2_000_000] * 19]
    responses_df = make_responses_df(
        spark, *(response(n, "x" * size) for n, size in enumerate(sizes))
    )
    sized_df = responses_df.withColumn("body_bytes", length("body"))
    write_archive(lake.archive, responses_df, sized_df, file_bytes=1_500_000)
    files = Path(lake.archive.path).rglob("part-*.gz")
    assert max(len(gzip.decompress(file.read_bytes())) for file in files) < 3_500_000
    assert lake.archive.read().count() == len(sizes)

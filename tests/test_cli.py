from datetime import date

import pytest

from tests.builders import (
    document,
    feature,
    make_legacy_row,
    message,
    make_raw_row,
    response,
    values,
    write_tables,
)
from tremorlake.cli import main, discover_queries
from tremorlake.reports.dashboard import Dashboard
from tremorlake.sources.inputs import input_path
from tremorlake.streaming.revisions import LiveCatalog


@pytest.fixture
def inputs(tmp_path):
    june = (date(2019, 6, 1), date(2019, 7, 1))
    return write_tables(
        tmp_path,
        feed_responses=[
            response(1, document(feature("fetched"), feature("withdrawn"))),
            response(2, None, status=None, window=june),
        ],
        raw_quakes=[make_raw_row("appended")],
        quake_updates=[message(1, "withdrawn", status="deleted"), message(2, "sent")],
        legacy_warehouse=[make_legacy_row("migrated")],
    )


def run(command: str) -> None:
    main(command.split())


def test_end_to_end_from_backfill_to_dashboard(spark, lake, inputs, tmp_path):
    lake_arg = f"--lake {lake.root}"
    output = f"{tmp_path}/result"
    responses_path = input_path(inputs, "feed_responses")
    july_args = "--first-start 2019-07-01 --last-start 2019-07-01"
    run(f"backfill {lake_arg} --responses {responses_path} {july_args} --resume")
    run(f"load {lake_arg} --input {input_path(inputs, 'raw_quakes')}")
    run(f"compact {lake_arg}")
    run(f"merge {lake_arg} --input {input_path(inputs, 'quake_updates')}")
    run(f"dashboard {lake_arg}")
    run(
        f"read {lake_arg} --start 2019-07-09T12:00 --end 2019-07-10 --region Beta --output {output}"
    )

    assert values(spark.read.parquet(output), "id") == ["appended", "fetched", "sent"]
    headline_df = (
        Dashboard(spark, lake.dashboard_path).read().filter("tile = 'headline'")
    )
    assert values(headline_df, "period", "events") == [("2019", 3), ("all", 3)]

    with pytest.raises(SystemExit, match="cover only 0 days"):
        run(f"reload {lake_arg} --start 2019-07-01 --end 2019-07-15")
    run(f"reload {lake_arg} --start 2019-07-01 --end 2019-08-01")
    assert values(lake.warehouse.read(), "id") == ["fetched", "withdrawn"]


def test_backfill_loads_successful_requests_and_reports_failures(lake, inputs):
    source_arg = f"--responses {input_path(inputs, 'feed_responses')}"
    range_args = "--first-start 2019-06-01 --last-start 2019-07-01"
    with pytest.raises(SystemExit, match="1 requests never succeeded"):
        run(f"backfill --lake {lake.root} {source_arg} {range_args}")
    assert lake.warehouse.read().count() == 2


def test_loads_and_migrates_legacy_warehouse(lake, inputs, tmp_path):
    run(
        f"legacy-load --warehouse {tmp_path}/old --input {input_path(inputs, 'raw_quakes')}"
    )
    run(f"migrate --lake {lake.root} --input {tmp_path}/old")
    assert values(lake.warehouse.read(), "id", "geometry_coordinates_latitude") == [
        ("appended", 10.0)
    ]


def test_stream_processes_available_data_and_stops(spark, inputs, tmp_path):
    run(f"stream live-catalog --inbox {inputs}/quake_*.parquet --root {tmp_path}/live")
    assert values(LiveCatalog(spark, f"{tmp_path}/live").read(), "id") == ["sent"]


def test_queries_are_listed_and_run_by_name(spark, inputs, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    run(f"query region_counts --data-dir {inputs}")
    assert "Beta" in capsys.readouterr().out

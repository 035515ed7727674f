import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.builders import make_raw_df, make_raw_row, values
from tremorlake.reports import queries
from tremorlake.reports.dashboard import STRONGEST_EVENTS, Dashboard
from tremorlake.sinks.warehouse import to_warehouse_rows


@pytest.fixture
def dashboard(spark, tmp_path):
    return Dashboard(spark, str(tmp_path))


def stored(spark, *rows):
    return to_warehouse_rows(make_raw_df(spark, *rows))


def tile(tiles_df, name, period="all"):
    return tiles_df.filter((col("tile") == name) & (col("period") == period))


def test_refresh_deduplicates_events_to_latest_revision(spark, dashboard):
    dashboard.refresh(
        stored(
            spark,
            *[make_raw_row("revised", mag=7.0, updated=None)] * 2,
            *[make_raw_row("revised", mag=5.0, felt=10, tsunami=1)] * 2,
            *[make_raw_row(None, mag=3.0, felt=-1, time="2020-02-02")] * 2,
            make_raw_row(None, mag=-9.99, latitude=120.0, depth=9999.0, time=None),
            make_raw_row("withdrawn", status="deleted"),
        )
    )
    tiles_df = dashboard.read()

    metrics = (
        "events",
        "strong_events",
        "tsunami_events",
        "felt_reports",
        "mean_mag",
        "mean_depth",
    )
    assert values(tile(tiles_df, "headline"), *metrics) == [(3, 1, 1, 10, 4.0, 5.0)]
    assert values(tile(tiles_df, "map"), "label", "events", "latitude") == [
        (None, 1, None),
        ("10,20", 2, 10.0),
    ]
    assert values(tile(tiles_df, "month", "2020"), "label") == ["2020-02-01"]
    assert values(tile(tiles_df, "depth", "undated"), "label") == ["no_depth"]
    assert values(tile(tiles_df, "strongest"), "max_mag") == [3.0, 5.0]


def test_failed_refresh_preserves_previous_snapshot(spark, dashboard):
    with pytest.raises(FileNotFoundError):
        dashboard.read()
    dashboard.refresh(stored(spark, make_raw_row("a")))
    with pytest.raises(Exception, match="stopped"):
        dashboard.refresh(
            stored(spark, make_raw_row()).withColumn(
                "net", raise_error("stopped").cast("string")
            )
        )
    assert values(tile(dashboard.read(), "headline"), "events") == [1]

    dashboard.refresh(stored(spark, make_raw_row("a"), make_raw_row("b")))
    assert values(tile(dashboard.read(), "headline"), "events") == [2]


def test_legacy_warehouse_tile_totals_match_headline(spark, sample_dir):
    tiles_df = queries.dashboard_refresh(spark, sample_dir)
    totals = dict(
        tiles_df.filter("period = 'all'").groupBy("tile").agg(F.sum("events")).collect()
    )
    assert totals.pop("strongest") == STRONGEST_EVENTS
    assert set(totals.values()) == {totals["headline"]}
    # If the legacy schema's swapped coordinates were read as is, many would be out of range.
    mapped_count = (
        tile(tiles_df, "map")
        .filter("label IS NOT NULL")
        .agg(F.sum("events"))
        .first()[0]
    )
    assert mapped_count > 0.95 * totals["headline"]

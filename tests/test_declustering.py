from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, month, year

from tests.builders import list_data_files, make_events_df, ms, make_raw_row, values
from tremorlake.functions.times import DAY_MS
from tremorlake.seismology import queries
from tremorlake.seismology.declustering import decluster
from tremorlake.seismology.exposure import ExposureBins, equal_area_cell, with_exposure
from tremorlake.seismology.triggering import fit_triggering_model
from tremorlake.workspace import materialize

START_MS = ms("2019-01-01")
NUMBERED_EVENT_SCHEMA = (
    "event_no long, time_ms long, latitude double, longitude double, mag double"
)


def test_exposure_matches_brute_force_pair_counts(spark, many_slices):
    rng = Random(7)
    bins = ExposureBins(cells_km=(20.0, 90.0), lags_days=(0, 1, 4), magnitudes=(3.0,))
    rows = (
        make_raw_row(
            str(i),
            time=START_MS + rng.randrange(20) * DAY_MS // 2,
            mag=rng.choice([None, 1.0, 3.0]),
            latitude=rng.uniform(-0.6, 0.6),
            longitude=(rng.uniform(179.4, 180.6) + 180) % 360 - 180,
        )
        for i in range(150)
    )
    offsets = [(0, 0), (-0.5, -0.5), (-0.5, 0.5), (0.5, -0.5), (0.5, 0.5)]
    cells = array(
        *(
            array(*(equal_area_cell(lit(km), *o) for o in offsets))
            for km in bins.cells_km
        )
    )
    numbered_df = make_events_df(spark, *rows).withColumn(
        "event_no", col("id").cast("bigint")
    )
    events = with_exposure(numbered_df, bins).withColumn("cells", cells).collect()

    assert len(events) == 150
    for event in events:
        expected = np.zeros(bins.shape, int)
        for other in events:
            lag_days = (event.time_ms - other.time_ms) / DAY_MS
            for grid, (event_cell, *_) in enumerate(event.cells):
                if 0 < lag_days <= 4 and event_cell in other.cells[grid][1:]:
                    expected[grid, int(lag_days > 1), int(other.mag == 3)] += 1
        assert event.exposure == expected.ravel().tolist()


@pytest.mark.parametrize("events_per_slice", [5, 1000])
def test_exposure_is_exact_with_tied_timestamps_and_cross_slice_lags(
    spark, events_per_slice
):
    rng, bins = Random(9), ExposureBins()
    days = [40] * 60 + [rng.choice([0, 3, 10, 37, 43, 70, 400]) for _ in range(60)]
    events = [
        (i, START_MS + day * DAY_MS, 10.0, 20.0, 3.5 + i % 5)
        for i, day in enumerate(days)
    ]
    exposure_df = with_exposure(
        spark.createDataFrame(events, NUMBERED_EVENT_SCHEMA), bins, events_per_slice
    )

    expected = np.zeros((len(days), *bins.shape), int)
    for i, day in enumerate(days):
        for j, other_day in enumerate(days):
            if other_day < day:
                lag_bin = np.searchsorted(bins.lags_days, day - other_day) - 1
                expected[i, :, lag_bin, j % 5] += 1
    assert values(exposure_df, "event_no", "exposure") == [
        (i, counts.ravel().tolist()) for i, counts in enumerate(expected)
    ]


def test_exposure_materializes_one_row_per_event(spark, tmp_path, monkeypatch):
    events = [(i, START_MS + i * DAY_MS, 10.0, 20.0, 3.0) for i in range(100)]
    monkeypatch.setattr("tremorlake.workspace.shared_dir", lambda _: str(tmp_path))
    assert (
        with_exposure(
            spark.createDataFrame(events, NUMBERED_EVENT_SCHEMA), ExposureBins()
        ).count()
        == 100
    )
    row_counts = (
        pq.read_metadata(tmp_path / file).num_rows for file in list_data_files(tmp_path)
    )
    assert sum(row_counts) == 100


def test_decluster_separates_synthetic_aftershocks_from_background(spark):
    rng = Random(8)
    rows = [
        make_raw_row("no position", latitude=None),
        make_raw_row("no time", time=None),
    ]
    for i in range(1500):
        time, is_strong = START_MS + rng.randrange(700 * DAY_MS), i % 30 == 0
        lat, lon = rng.gauss(10, 0.6), rng.gauss(20, 0.6)
        mag = 6.5 if is_strong else 2.0
        rows.append(
            make_raw_row(
                f"background {i}", time=time, mag=mag, latitude=lat, longitude=lon
            )
        )
        rows += [
            make_raw_row(
                f"triggered {i}-{child}",
                time=time + int(10 ** rng.uniform(-3, 1) * DAY_MS),
                latitude=rng.gauss(lat, 0.05),
                longitude=rng.gauss(lon, 0.05),
            )
            for child in range(15 * is_strong)
        ]

    result = decluster(make_events_df(spark, *rows))

    unscored_df = result.events.where("unscored_because IS NOT NULL")
    assert values(unscored_df, "id", "unscored_because", "background_probability") == [
        ("no position", "no_position", None),
        ("no time", "no_time", None),
    ]
    scored_pdf = result.events.where("unscored_because IS NULL").toPandas()
    ground_truth = scored_pdf.id.str.startswith("background")
    assert (
        len(scored_pdf) == len(rows) - 2
        and scored_pdf.background_probability.between(0, 1).all()
    )
    assert ((scored_pdf.background_probability > 0.5) == ground_truth).mean() > 0.95
    assert scored_pdf.background_probability.sum() == pytest.approx(
        ground_truth.sum(), rel=0.05
    )
    assert scored_pdf.is_background.sum() == pytest.approx(ground_truth.sum(), rel=0.05)
    weak_productivity, *_, strong_productivity, _ = result.model.productivity
    assert weak_productivity < 0.15 and 10 < strong_productivity < 17
    assert (np.diff(result.model.log_likelihoods) > 0).all()


def test_exposure_covers_distant_and_late_events_and_unconverged_fit_raises(spark):
    rows = [
        make_raw_row("1", time=START_MS, mag=8.0),
        make_raw_row("2", time=START_MS + DAY_MS // 24, latitude=10.86),
        make_raw_row("3", time=START_MS + 31 * DAY_MS),
        make_raw_row(
            "4", time=START_MS + 900 * DAY_MS, latitude=-60.0, longitude=-150.0
        ),
    ]
    numbered_df = make_events_df(spark, *rows).withColumn(
        "event_no", col("id").cast("bigint")
    )
    exposure_df = materialize(with_exposure(numbered_df, ExposureBins()))
    for event in exposure_df.where("id > 1").collect():
        assert np.reshape(event.exposure, ExposureBins().shape)[:, :, -1].any()
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_triggering_model(exposure_df, ExposureBins(), max_steps=1)


def test_sample_background_rate_varies_less_than_total_rate(spark, sample_dir):
    monthly_pdf = (
        queries.stochastic_declustering(spark, sample_dir)
        .where(year("time") > 2000)
        .groupBy(year("time"), month("time"))
        .agg(
            count("*").alias("events"),
            F.sum("background_probability").alias("background"),
        )
        .toPandas()
    )
    coeff_of_variation = monthly_pdf.std() / monthly_pdf.mean()
    assert coeff_of_variation.background < 0.7 * coeff_of_variation.events

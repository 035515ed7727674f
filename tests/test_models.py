"""Test each model's accuracy on holdout events and check for data leakage."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_events_df, ms, make_raw_row, values
from tests.comparison import assert_same_rows
from tremorlake.catalog.events import read_events
from tremorlake.functions.times import HOUR_MS
from tremorlake.models import blasts, clusters, forecast, intensity, queries, regions

CUTOFF = date(2020, 1, 1)
EARLIER = ms("2019-06-01")
LATER = ms("2020-01-01")


def area_under_curve(scored_pdf) -> float:
    blast_ranks = scored_pdf.score.rank()[scored_pdf.is_blast]
    blast_count = len(blast_ranks)
    other_count = len(scored_pdf) - len(blast_ranks)
    return (blast_ranks.sum() - blast_count * (blast_count + 1) / 2) / (
        blast_count * other_count
    )


def unit_vectors(latitudes, longitudes) -> np.ndarray:
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def overwrite_from_cutoff(events_df, column, value):
    """Set `column` to `value` for events at or after the cutoff."""
    return events_df.withColumn(
        column, when(col("time_ms") >= LATER, value).otherwise(col(column))
    )


def test_blast_classifier_learns_solar_hour_without_label_leakage(spark):
    rng = Random(6)
    rows = [
        make_raw_row(
            "bare", time=LATER, mag=None, depth=None, latitude=None, longitude=None
        )
    ]
    for i in range(600):
        longitude = rng.uniform(-180, 180)
        is_blast = i % 3 == 0
        solar_hour = rng.uniform(10, 15) if is_blast else rng.uniform(16, 33)
        time_ms = rng.choice([EARLIER, LATER]) + int(
            (24 + solar_hour - longitude / 15) * HOUR_MS
        )
        event_type = (
            rng.choice(["Quarry Blast", "explosion"]) if is_blast else "earthquake"
        )
        rows.append(
            make_raw_row(f"e{i}", time=time_ms, longitude=longitude, type=event_type)
        )
    events_df = make_events_df(spark, *rows)

    scored_df = blasts.score_holdout_events(events_df, CUTOFF)
    relabeled_df = blasts.score_holdout_events(
        overwrite_from_cutoff(events_df, "type", "explosion"), CUTOFF
    )

    assert scored_df.toPandas().score.between(0, 1).all()
    assert area_under_curve(scored_df.toPandas()) > 0.99
    assert_same_rows(scored_df.drop("is_blast"), relabeled_df.drop("is_blast"))


def test_blast_scores_are_low_when_training_data_has_no_blasts(spark):
    events_df = make_events_df(
        spark, make_raw_row("old", time=EARLIER), make_raw_row("new", time=LATER)
    )
    assert values(blasts.score_holdout_events(events_df, CUTOFF), "score") == [
        pytest.approx(0, abs=1e-3)
    ]


def test_blast_classifier_auc_on_sample_data(spark, sample_dir):
    assert (
        area_under_curve(queries.blast_classifier(spark, sample_dir).toPandas()) > 0.95
    )


def test_intensity_model_fits_only_plausible_events_before_cutoff(spark):
    def compute_cdi(mag, depth):
        return 3 + 1.4 * mag - np.log(np.hypot(depth, 10))

    train_features = [
        (mag, depth) for mag in (2.0, 4.0, 6.5) for depth in (-1.0, 30.0, 400.0)
    ]
    events_df = make_events_df(
        spark,
        *(
            make_raw_row(
                f"e{m}{d}", time=EARLIER, mag=m, depth=d, cdi=compute_cdi(m, d)
            )
            for m, d in train_features
        ),
        make_raw_row("filler", time=EARLIER, mag=-9.99, cdi=9.0),
        make_raw_row("misreported", time=LATER, mag=5.0, depth=12.0, cdi=99.0),
        make_raw_row("unreported", time=LATER, mag=5.0, depth=12.0),
    )
    predicted = values(
        intensity.predict_holdout_intensities(events_df, CUTOFF), "predicted_cdi"
    )
    assert predicted == pytest.approx([compute_cdi(5.0, 12.0)] * 2, abs=1e-3)


@pytest.mark.parametrize(
    ("cdi", "expected"), [(None, intensity.NOT_FELT_INTENSITY), (4.0, 4.0)]
)
def test_intensity_model_handles_insufficient_training_data(spark, cdi, expected):
    events_df = make_events_df(
        spark,
        make_raw_row("old", time=EARLIER, cdi=cdi),
        make_raw_row("new", time=LATER),
    )
    assert values(
        intensity.predict_holdout_intensities(events_df, CUTOFF), "predicted_cdi"
    ) == [expected]


def test_intensity_model_rmse_on_sample_data(spark, sample_dir):
    labeled_pdf = queries.intensity_model(spark, sample_dir).dropna().toPandas()
    assert (
        np.sqrt(((labeled_pdf.predicted_cdi - labeled_pdf.cdi) ** 2).mean())
        < 0.5 * labeled_pdf.cdi.std()
    )


def test_regions_are_imputed_from_nearest_training_events(spark):
    events_df = make_events_df(
        spark,
        *(
            make_raw_row(f"b{n}", place="Beta", latitude=10.0, longitude=20.0)
            for n in range(9)
        ),
        make_raw_row("g", place="Gamma", latitude=10.0, longitude=21.0),
        make_raw_row("d", place="Delta", latitude=0.0, longitude=179.99),
        make_raw_row("beside gamma", place=None, latitude=10.01, longitude=21.01),
        make_raw_row("over the date line", place="x,", latitude=0.0, longitude=-179.99),
        make_raw_row(
            "later", place="Epsilon", time=LATER, latitude=10.0, longitude=20.0
        ),
        make_raw_row("untimed and far", time=None, latitude=-90.0, longitude=0.0),
        make_raw_row("off the globe", place=None, latitude=91.0),
    )
    assert values(
        regions.impute_regions(events_df, CUTOFF), "id", "predicted_region"
    ) == [
        ("beside gamma", "Gamma"),
        ("later", "Beta"),
        ("over the date line", "Delta"),
        ("untimed and far", "Beta"),
    ]


def test_region_imputation_accuracy_on_sample_data(spark, sample_dir):
    labeled_pdf = (
        queries.region_imputation(spark, sample_dir).where("region <> ''").toPandas()
    )
    assert (labeled_pdf.region == labeled_pdf.predicted_region).mean() > 0.8


def test_cluster_spans_antimeridian(spark):
    coordinates = [
        (0.0, 179.9),
        (0.0, -179.9),
        (50.0, 10.0),
        (50.0, 10.0),
        (None, 10.0),
    ]
    rows = (
        make_raw_row(f"e{n}", latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    )
    clustered_pdf = (
        clusters.epicenter_clusters(make_events_df(spark, *rows), clusters=2)
        .orderBy("id")
        .toPandas()
    )
    assert list(clustered_pdf.center_latitude) == pytest.approx([0, 0, 50, 50])
    assert list(clustered_pdf.center_longitude.abs()) == pytest.approx(
        [180, 180, 10, 10]
    )


def test_single_location_is_its_own_centroid(spark):
    clustered_df = clusters.epicenter_clusters(
        make_events_df(spark, make_raw_row("a"), make_raw_row("b"))
    )
    assert (
        values(clustered_df, "center_latitude", "center_longitude")
        == [pytest.approx((10, 20))] * 2
    )


def test_clusters_are_compact_and_converged_on_sample_data(spark, sample_dir):
    positions_df = read_events(spark, sample_dir).select("id", "latitude", "longitude")
    clustered_pdf = (
        queries.epicenter_clusters(spark, sample_dir)
        .join(positions_df, "id")
        .toPandas()
    )
    points = unit_vectors(clustered_pdf.latitude, clustered_pdf.longitude)
    centroids = unit_vectors(
        clustered_pdf.center_latitude, clustered_pdf.center_longitude
    )
    cost = ((points - centroids) ** 2).sum()

    max_similarity = (points @ np.unique(centroids, axis=0).T).max(axis=1)
    assert (points * centroids).sum(axis=1) == pytest.approx(max_similarity, abs=1e-12)
    assert set(clustered_pdf.cluster_id) <= set(range(20))
    assert cost < 0.02 * ((points - points.mean(axis=0)) ** 2).sum()
    resultant_lengths = [
        np.linalg.norm(points[clustered_pdf.cluster_id == n].sum(axis=0))
        for n in range(20)
    ]
    assert 2 * (len(points) - sum(resultant_lengths)) > 0.99 * cost


def test_forecast_is_unaffected_by_outlier_months_and_holdout_events(spark):
    counts_by_month = {
        "2019-09": 3,
        "2019-10": 3,
        "2019-11": 3,
        "2019-12": 40,
        "2020-02": 9,
    }
    events_df = make_events_df(
        spark,
        *(
            make_raw_row(f"{m}-{n}", time=f"{m}-01")
            for m, count in counts_by_month.items()
            for n in range(count)
        ),
        make_raw_row("long ago", place="", time=-1),
        make_raw_row("unknown before", place="Gamma", time=LATER),
    )
    assert values(forecast.activity_forecast(events_df, CUTOFF, months_ahead=2)) == [
        ("", date(2020, 1, 1), 0, 0.0),
        ("", date(2020, 2, 1), 0, 0.0),
        ("Beta", date(2020, 1, 1), 0, 3.0),
        ("Beta", date(2020, 2, 1), 9, 3.0),
    ]


def test_forecast_extrapolates_clear_trend_and_clamps_at_zero(spark):
    rows = [
        make_raw_row(f"{place}-{month}-{n}", place=place, time=f"2019-{month:02d}-15")
        for month in range(1, 13)
        for place, count in (("Rising", 100 + 10 * month), ("Fading", 62 - 5 * month))
        for n in range(count)
    ]
    forecast_df = forecast.activity_forecast(
        make_events_df(spark, *rows), CUTOFF, months_ahead=2
    )
    assert values(forecast_df, "forecast") == pytest.approx([0, 0, 230, 240])


def test_forecast_keeps_months_when_other_regions_have_no_events(spark):
    rows = [
        make_raw_row(f"{month}-{n}", time=f"2019-{month:02d}-15")
        for month in range(2, 13)
        for n in range(30)
    ]
    rows += [make_raw_row(place, place=place, time="2019-01-15") for place in "WXYZ"]
    forecast_df = forecast.activity_forecast(
        make_events_df(spark, *rows), CUTOFF, months_ahead=1
    )
    assert values(forecast_df, "forecast") == pytest.approx([0, 0, 0, 0, 30])


def test_forecast_beats_naive_baseline_on_sample_data(spark, sample_dir):
    in_december = col("event_date").between(date(2019, 12, 1), date(2019, 12, 31))
    december_counts_df = (
        read_events(spark, sample_dir).where(in_december).groupBy("region").count()
    )
    pdf = (
        queries.activity_forecast(spark, sample_dir)
        .join(december_counts_df, "region", "left")
        .toPandas()
    )
    baseline = pdf["count"].fillna(0)
    assert (pdf.forecast - pdf.events).abs().mean() < 0.9 * (
        baseline - pdf.events
    ).abs().mean()

"""Compare sketch estimates and samples with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import make_events_df, ms, make_raw_df, make_raw_row, values
from tests.comparison import assert_same_rows
from tremorlake.functions.times import DAY_MS, EPOCH
from tremorlake.reports import sketches
from tremorlake.reports.maps import stratified_sample


@pytest.fixture(scope="module")
def rows():
    """Return rows across a year boundary, with three frequent localities and more rare ones than a sketch tracks."""
    rng = Random(5)

    def generate_place(i):
        frequent = [f"{i % 90} km N of Town {name}" for name in "AABC"]
        return rng.choices(
            [*frequent, "", None, f"Spot {i}"], [1, 1, 1, 0.1, 1, 1, 15]
        )[0]

    return [
        make_raw_row(
            f"e{i}",
            place=generate_place(i),
            time=None if i % 50 == 0 else ms("2019-11-20") + rng.randrange(60 * DAY_MS),
            mag=None if i % 40 == 0 else rng.expovariate(1.2) - 0.5,
            gap=rng.choice([None, 999.0, rng.uniform(0, 360)]),
            net=rng.choice(["aa", "aa", "bb", None]),
            latitude=rng.uniform(-95, 95),
        )
        for i in range(30_000)
    ]


def test_distinct_counts_merge_monthly_sketches_from_separate_runs(
    spark, rows, tmp_path
):
    later_duplicates = [
        {**row, "properties_time": ms("2020-01-05")} for row in rows[:5000]
    ]
    raw_df = make_raw_df(spark, *rows, *later_duplicates)
    counts = sketches.DistinctCounts(spark, str(tmp_path))
    is_before_2020 = col("properties_time") < ms("2020-01-01")
    counts.store_months(raw_df.where(is_before_2020))
    counts.store_months(raw_df.where(~is_before_2020))

    rows_by_period = defaultdict(list)
    for row in (row for row in rows + later_duplicates if row["properties_time"]):
        time = EPOCH + timedelta(milliseconds=row["properties_time"])
        for period in ((time.year, time.month), (time.year, None), (None, None)):
            rows_by_period[period].append(row)
    estimates = counts.estimates().collect()
    assert len(estimates) == len(rows_by_period)
    for year, month, row_count, events, places in estimates:
        period_rows = rows_by_period[year, month]
        assert row_count == len(period_rows)
        assert events == pytest.approx(
            len({row["id"] for row in period_rows}), rel=0.03
        )
        assert places == pytest.approx(
            len({row["properties_place"] for row in period_rows}), rel=0.03
        )


def test_approximate_quantiles_are_within_rank_tolerance(spark, rows):
    events_df = make_events_df(spark, *rows)
    exact_pdf = (
        events_df.select("net", *sketches.MEASURES).fillna({"net": "none"}).toPandas()
    )
    estimates = sketches.measure_quantiles(events_df).collect()

    assert {row.measure for row in estimates} == {"mag", "gap", "depth"} and len(
        estimates
    ) == 9
    for row in estimates:
        sorted_values = np.sort(
            exact_pdf.loc[exact_pdf.net == (row.net or "none"), row.measure].dropna()
        )
        assert row.value_count == len(sorted_values)
        for name, quantile in sketches.QUANTILES.items():
            lower, upper = (
                int((quantile + tol) * len(sorted_values)) for tol in (-0.002, 0.002)
            )
            assert row[name] in sorted_values[lower:upper]


def test_finds_frequent_localities_in_high_cardinality_data(spark, rows):
    places = filter(None, (row["properties_place"] for row in rows))
    exact_counts = Counter(place.split(" of ")[-1] for place in places)
    estimates = dict(values(sketches.frequent_localities(make_raw_df(spark, *rows))))
    expected = {name: exact_counts[name] for name in ("Town A", "Town B", "Town C")}
    assert estimates == pytest.approx(expected, abs=0.0005 * exact_counts.total())


def test_stratified_sample_is_representative_and_order_independent(spark, rows):
    events_df = make_events_df(spark, *rows)
    sample_df = stratified_sample(events_df)
    assert_same_rows(
        sample_df,
        stratified_sample(make_events_df(spark, *reversed(rows)).repartition(3)),
    )

    sample_pdf = sample_df.toPandas()
    eligible_pdf = (
        events_df.where("abs(latitude) <= 90")
        .select("mag", "latitude")
        .dropna()
        .toPandas()
    )
    assert sample_pdf.id.is_unique and sample_pdf.weight.sum() == pytest.approx(
        len(eligible_pdf)
    )
    for mag_class, stratum_pdf in eligible_pdf.groupby(np.floor(eligible_pdf.mag)):
        stratum_sample_pdf = sample_pdf[sample_pdf.mag_class == mag_class]
        assert len(stratum_sample_pdf) == min(len(stratum_pdf), 200)
        assert stratum_sample_pdf.weight.sum() == pytest.approx(len(stratum_pdf))
        assert (stratum_sample_pdf.latitude < 0).mean() == pytest.approx(
            (stratum_pdf.latitude < 0).mean(), abs=0.12
        )

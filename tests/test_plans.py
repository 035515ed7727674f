from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_events_df, make_raw_row, values
from tremorlake.plans.sizing import split_heavy_months
from tremorlake.plans.windows import plan_windows, schedule, with_labels


def get_planned_windows(spark, *schedule_args):
    return values(
        plan_windows(schedule(spark, "any", *schedule_args)),
        "window_start",
        "window_end",
    )


@pytest.mark.parametrize(
    ("cut_days", "first_start", "last_start", "count", "end"),
    [
        ([1], date(2013, 1, 1), date(2023, 11, 1), 131, date(2023, 12, 1)),
        ([1, 15], date(2020, 5, 1), date(2020, 6, 15), 4, date(2020, 7, 1)),
        ([1, 7, 15], date(2019, 7, 1), date(2019, 7, 7), 2, date(2019, 7, 15)),
    ],
)
def test_last_window_ends_at_next_boundary_after_last_start(
    spark, cut_days, first_start, last_start, count, end
):
    windows = get_planned_windows(spark, cut_days, first_start, last_start)
    assert (len(windows), windows[0][0], windows[-1]) == (
        count,
        first_start,
        (last_start, end),
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 28), min_size=1, max_size=5, unique=True),
    st.dates(date(1900, 1, 1), date(2099, 1, 1)),
    st.integers(0, 400),
)
def test_windows_span_consecutive_boundary_dates(
    spark, cut_days, first_start, span_days
):
    last_start = first_start + timedelta(span_days)
    dates = (first_start + timedelta(offset) for offset in range(span_days + 40))
    boundaries = [day for day in dates if day.day in cut_days]
    expected = [window for window in pairwise(boundaries) if window[0] <= last_start]
    assert get_planned_windows(spark, cut_days, first_start, last_start) == expected


@pytest.mark.parametrize("cut_days", [[], [0], [1, 29]])
def test_schedule_rejects_empty_or_out_of_range_cut_days(spark, cut_days):
    with pytest.raises(ValueError, match="from 1 to 28"):
        schedule(spark, "any", cut_days, date(2019, 1, 1), date(2019, 2, 1))


def test_window_labels_use_year_of_start_date(spark):
    december_df = plan_windows(
        schedule(spark, "any", [1], date(2019, 12, 1), date(2019, 12, 1))
    )
    assert tuple(with_labels(december_df, "https://feed.example/q").first())[3:] == (
        "https://feed.example/q?format=geojson&starttime=2019-12-01&endtime=2020-01-01",
        "raw/json/data_2019-12-01.json",
        "raw/parquet/data_2019-12-01.parquet",
        "earthquake2019",
    )


def test_large_month_is_split_before_day_that_would_exceed_cap(spark):
    counts_by_day = {3: 2, 4: 1, 9: 7, 10: 1, 20: 2, 31: 1}
    rows = (
        make_raw_row(f"e{day}-{n}", time=f"2019-07-{day:02d}")
        for day, event_count in counts_by_day.items()
        for n in range(event_count)
    )
    plan = values(split_heavy_months(make_events_df(spark, *rows), cap=3))
    assert [
        (start.day, end.day, event_count) for start, end, event_count, _ in plan
    ] == [
        (1, 9, 3),
        (9, 10, 7),
        (10, 31, 3),
        (31, 1, 1),
    ]

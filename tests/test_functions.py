import math
import sys
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, struct

from tests.builders import make_df, ms
from tremorlake.functions import geo, numbers, text, times
from tremorlake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record


def apply(spark, column_fn, data_type, inputs):
    df = make_df(spark, ({"value": value} for value in inputs), record(value=data_type))
    return df.select(column_fn("value")).toArrow().column(0).to_pylist()


def assert_cases(spark, column_fn, data_type, cases):
    assert apply(spark, column_fn, data_type, cases) == list(cases.values())


def test_strip_matches_python_whitespace(spark):
    spaces = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
    assert text.WHITE_SPACE == spaces
    expected = "\N{ZERO WIDTH SPACE}a b"
    assert_cases(spark, text.strip, STRING, {spaces + expected + spaces: expected})


def test_region_is_text_after_last_comma(spark):
    cases = {
        "10 km N of Alpha, CA": "CA",
        "Mid Ridge": "Mid Ridge",
        "a, b,\tGamma\N{NO-BREAK SPACE}\n": "Gamma",
        "a\N{FULLWIDTH COMMA} b": "a\N{FULLWIDTH COMMA} b",
        "trailing,": "",
        "": "",
        None: None,
    }
    assert_cases(spark, text.region_of, STRING, cases)
    assert_cases(
        spark,
        lambda place: text.region_of(place, trim=False),
        STRING,
        {"Town, AB": " AB"},
    )


def test_locality_is_text_after_first_of_delimiter(spark):
    cases = {
        "3 km N of Isle of Beta, CA ": "Isle of Beta, CA",
        "Offshore": "Offshore",
        "x of ": "",
    }
    assert_cases(spark, text.locality_of, STRING, cases)


def test_list_entries_are_stripped_distinct_and_sorted(spark):
    assert_cases(
        spark,
        text.list_entries,
        STRING,
        {",b, a ,,b,": ["a", "b"], ",": [], None: None},
    )


def test_folding_normalizes_case_and_unicode_but_preserves_accents(spark):
    composed = "z\N{LATIN SMALL LETTER I WITH ACUTE}la"
    cases = {"ZI\N{COMBINING ACUTE ACCENT}LA": composed, "Zila": "zila", None: None}
    assert_cases(spark, text.folded, STRING, cases)


def test_epoch_ms_round_trips_through_utc_timestamp(spark):
    cases = {
        1672531200123: datetime(2023, 1, 1, 0, 0, 0, 123000),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
        1552185000000: datetime(2019, 3, 10, 2, 30),
        -2208988800000: datetime(1900, 1, 1),
        None: None,
    }
    assert_cases(spark, times.from_epoch_ms, BIGINT, cases)
    assert_cases(
        spark,
        times.to_epoch_ms,
        TIMESTAMP,
        {ts: millis for millis, ts in cases.items()},
    )


def test_day_boundary_is_utc_midnight(spark):
    new_year = ms("2023-01-01")
    cases = {
        -1: date(1969, 12, 31),
        new_year - 1: date(2022, 12, 31),
        new_year: date(2023, 1, 1),
    }
    assert_cases(spark, times.day_of, BIGINT, cases)


def test_epoch_ms_converts_timezone_aware_datetime_to_utc():
    tokyo = timezone(timedelta(hours=9))
    assert times.epoch_ms(datetime(1970, 1, 1, 9, tzinfo=tokyo)) == 0
    assert times.epoch_ms(datetime(1970, 1, 2, tzinfo=UTC)) == times.epoch_ms(
        date(1970, 1, 2)
    )


def test_window_includes_start_and_excludes_end(spark):
    start, end = ms("2019-07-01"), ms("2019-08-01")
    bounds = lit(date(2019, 7, 1)), lit(date(2019, 8, 1))
    cases = {start - 1: False, start: True, end - 1: True, end: False, None: None}
    assert_cases(spark, lambda time: times.in_window(time, *bounds), BIGINT, cases)


def test_counts_are_cast_to_nullable_integers(spark):
    assert_cases(
        spark,
        numbers.whole_number,
        DOUBLE,
        {3.0: 3, -2.0: -2, math.nan: None, None: None},
    )
    cases = {
        2.5: True,
        1e30: True,
        math.inf: True,
        3.0: False,
        math.nan: False,
        None: False,
    }
    assert_cases(spark, numbers.is_fractional, DOUBLE, cases)


def test_fractional_count_raises_instead_of_truncating(spark):
    with pytest.raises(SparkRuntimeException, match="Not a whole number: 2.7"):
        spark.range(1).select(numbers.whole_number(lit(2.7))).collect()


def test_numeric_parsers_accept_only_plain_decimal_strings(spark):
    invalid_inputs = [
        "",
        "nan",
        "None",
        "1e3",
        "+5",
        " 5",
        "5.",
        ".5",
        "5\n",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    null_cases = dict.fromkeys([*invalid_inputs, None])
    assert_cases(
        spark,
        numbers.parse_decimal,
        STRING,
        {"-12.50": -12.5, "007": 7.0, **null_cases},
    )
    integer_cases = {"-480": -480, "-480.00": -480, "1.5": None, "9" * 30: None}
    assert_cases(spark, numbers.parse_whole, STRING, {**integer_cases, **null_cases})


def test_decimal_text_has_decimal_point_and_no_exponent(spark):
    cases = {
        10.0: "10.0",
        0.0005: "0.0005",
        -2e-5: "-0.00002",
        1.25e7: "12500000.0",
        None: None,
    }
    assert_cases(spark, numbers.decimal_text, DOUBLE, cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-1e15, 1e15, allow_subnormal=False), min_size=50, max_size=200)
)
def test_decimal_text_is_shortest_round_trip_representation(spark, doubles):
    expected = [format(Decimal(repr(value)), "f") for value in doubles]
    assert apply(spark, numbers.decimal_text, DOUBLE, doubles) == expected


def test_distance_handles_antimeridian_and_poles(spark):
    def make_point(latitude, longitude):
        return struct(
            lit(latitude).alias("latitude"), lit(longitude).alias("longitude")
        )

    pairs = [
        ((0, 179.5), (0, -179.5)),
        ((89.5, 0), (89.5, 180)),
        ((10, 20), (-10, -160)),
    ]
    distances = (
        spark.range(1)
        .select(*(geo.distance_km(make_point(*a), make_point(*b)) for a, b in pairs))
        .first()
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    assert list(distances) == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree]
    )

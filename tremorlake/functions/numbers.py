"""Conversions between doubles, integers and strings that never change a value silently."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    format_string,
    get,
    isnan,
    length,
    lit,
    pmod,
    printf,
    raise_error,
    regexp_extract,
    repeat,
    replace,
    rpad,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.schemas import BIGINT, DOUBLE, INT, STRING

_BIGINT_LIMIT = 2.0**63
_DOUBLE_DIGITS = 17


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def band_of(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending `edges` <= `value`. Null stays null."""
    return sum((as_column(value) >= edge).cast(INT) for edge in edges)


def is_fractional(value: ColumnOrName) -> Column:
    """Check whether a double is fractional or outside the bigint range. False for null and NaN."""
    value = as_column(value)
    inexact = (value % 1 != 0) | (F.abs(value) >= _BIGINT_LIMIT)
    return value.isNotNull() & ~isnan(value) & inexact


def whole_number(value: ColumnOrName) -> Column:
    """Cast a double to a nullable bigint: 3.0 becomes 3, NaN becomes null and 2.7 fails the job."""
    value = as_column(value)
    error_message = concat(lit("Not a whole number: "), value.cast(STRING))
    return when(is_fractional(value), raise_error(error_message)).when(
        ~isnan(value), value.cast(BIGINT)
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string such as "-12.5" as a double, or return null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.cast(DOUBLE))


def parse_whole(text: ColumnOrName) -> Column:
    """Parse an integer string such as "-480" or "-480.0" as a bigint, or return null if invalid."""
    return regexp_extract(text, r"\A(-?[0-9]+)(\.0+)?\z", 1).try_cast(BIGINT)


def decimal_text(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    value = as_column(value)
    text = value.cast(STRING)
    # Spark uses scientific notation for magnitudes < 0.001 or >= 1e7; reformat only those values.
    expanded = transform(
        transform(array(F.abs(value)), _shortest_scientific),
        _expand_scientific_notation,
    )
    sign = when(value < 0, "-").otherwise("")
    return when(text.contains("E"), concat(sign, expanded[0])).otherwise(text)


def _shortest_scientific(value: Column) -> Column:
    candidates = transform(
        sequence(lit(0), lit(_DOUBLE_DIGITS - 1)),
        lambda precision: printf(format_string("%%.%de", precision), value),
    )
    return get(
        F.filter(candidates, lambda candidate: candidate.cast(DOUBLE) == value), 0
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert to plain decimal notation, e.g. "5e-04" to "0.0005", "1.25e+07" to "12500000.0"."""
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    point_pos = substring_index(scientific, "e", -1).cast(INT) + 1
    fraction = when(
        length(digits) > point_pos, substr(digits, point_pos + 1)
    ).otherwise("0")
    below_one = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    at_least_one = concat(rpad(digits, point_pos, "0"), lit("."), fraction)
    return when(point_pos <= 0, below_one).otherwise(at_least_one)

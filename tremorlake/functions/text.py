"""String functions for parsing regions, localities and comma-separated lists."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    element_at,
    lit,
    pandas_udf,
    sort_array,
    split,
    substring_index,
    transform,
)

from tremorlake.functions import ColumnOrName
from tremorlake.schemas import STRING

# The 25 Unicode White_Space characters and the four separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove all Unicode whitespace from both ends; `F.trim` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def region_of(place: ColumnOrName, trim: bool = True) -> Column:
    """Extract the text after the last comma in `place`, or the whole string if it has no comma."""
    region = substring_index(place, ",", -1)
    return strip(region) if trim else region


def locality_of(place: ColumnOrName) -> Column:
    """Remove the distance and bearing prefix: "12 km NE of Town, Region" becomes "Town, Region"."""
    return strip(element_at(split(place, " of ", 2), -1))


def list_entries(text: ColumnOrName) -> Column:
    """Split a string such as ",a, b,,a," into sorted, distinct, trimmed, non-empty entries."""
    entries = transform(split(text, ","), strip)
    return sort_array(array_distinct(array_remove(entries, "")))


def folded(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC and lowercase it.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values.
    """
    return pandas_udf(_normalize_case, STRING)(text)


def _normalize_case(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC").str.lower()

"""Projections that reshape rows. Each is a single `select` with no shuffle."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get
from pyspark.sql.types import DataType, StructType

from tremorlake.functions.times import from_epoch_ms


class MissingColumnError(ValueError):
    """Raised when the input is missing a column from its declared schema."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str = "Input"
) -> None:
    """Raise `MissingColumnError` listing all missing required columns, if any."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(f"{source} lacks the columns {', '.join(missing)}")


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into `parent_child` columns. Arrays are left unchanged."""

    def flatten_field(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, value
            return
        for field in data_type:
            yield from flatten_field(
                name + separator + field.name, value[field.name], field.dataType
            )

    columns = [
        leaf
        for field in df.schema
        for leaf in flatten_field(
            field.name, _quoted_column(field.name), field.dataType
        )
    ]
    duplicates = [
        name
        for name, count in Counter(name for name, _ in columns).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several fields flatten to {', '.join(duplicates)}")
    return df.select(*(value.alias(name) for name, value in columns))


def split_array(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace an array with one column per position. Missing elements become null."""
    element_cols = {name: get(column, index) for index, name in enumerate(names)}
    return df.withColumns(element_cols).drop(column)


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove a prefix from column names. On a name collision, keep the prefixed column."""
    names = df.columns
    selected = [
        name for name in names if name.startswith(prefix) or prefix + name not in names
    ]
    return df.select(*map(_quoted_column, selected)).toDF(
        *(name.removeprefix(prefix) for name in selected)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. Raise if any are missing."""
    input_types = {field.name: field.dataType for field in df.schema}
    require_columns(input_types, schema.names)
    casts = {
        field.name: _quoted_column(field.name).cast(field.dataType)
        for field in schema
        if field.dataType != input_types[field.name]
    }
    return df.withColumns(casts).select(*map(_quoted_column, schema.names))


def add_datetime_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `<column>_datetime` column for each epoch-millisecond column."""
    return df.withColumns({f"{name}_datetime": from_epoch_ms(name) for name in columns})


def _quoted_column(name: str) -> Column:
    """Reference a top-level column, quoting its name so dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")

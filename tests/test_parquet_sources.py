import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import values
from tremorlake.operators.reshape import MissingColumnError
from tremorlake.schemas import BIGINT, DATE, STRING, record
from tremorlake.sources.parquet import read_declared, read_drifted

DECLARED_SCHEMA = record(alert=STRING, tz=BIGINT)


def write_parquet_file(base_dir, relative_path, **columns):
    (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), base_dir / relative_path)
    return str(base_dir)


def test_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    input_dir = tmp_path / "raw zone"
    write_parquet_file(input_dir, "day=2019-07-01/a.parquet", alert=["red"], tz=[60])
    write_parquet_file(
        input_dir,
        "day=2019-07-01/b.parquet",
        alert=pa.nulls(3),
        tz=[-480.0, None, math.nan],
    )
    write_parquet_file(
        input_dir,
        "day=2019-07-02/c.parquet",
        tz=pa.nulls(1, pa.int32()),
        alert=["green"],
    )

    schema = record(DECLARED_SCHEMA, day=DATE)
    df = read_drifted(spark, str(input_dir), schema)

    assert df.schema == schema
    expected = [(None, None), (None, None), (None, -480), ("green", None), ("red", 60)]
    assert values(df, "alert", "tz") == expected


@pytest.mark.parametrize("value", [-480.5, 1e30, "west"])
def test_invalid_cast_raises_error_with_file_name(spark, tmp_path, value):
    input_dir = write_parquet_file(tmp_path, "bad.parquet", alert=["red"], tz=[value])
    with pytest.raises(
        SparkRuntimeException, match="tz must be bigint, but holds .*bad.parquet"
    ):
        read_drifted(spark, input_dir, DECLARED_SCHEMA).collect()


def test_missing_column_raises_instead_of_filling_nulls(spark, tmp_path):
    input_dir = write_parquet_file(tmp_path, "b.parquet", alert=["red"])
    with pytest.raises(MissingColumnError, match="tz"):
        read_declared(spark, input_dir, DECLARED_SCHEMA)

    write_parquet_file(tmp_path, "a.parquet", alert=["red"], tz=[1])
    with pytest.raises(MissingColumnError, match="b.parquet lacks the columns tz"):
        read_drifted(spark, input_dir, DECLARED_SCHEMA)

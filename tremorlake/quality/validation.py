"""Validate flattened rows against the data dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from tremorlake.functions.geo import is_valid_coordinate
from tremorlake.functions.times import in_window
from tremorlake.schemas import LATITUDE, LONGITUDE
from tremorlake.sinks.table import Table


def validation_rules() -> dict[str, Column]:
    """Return each rule's failure condition, in reporting order. A null result counts as a pass."""
    event_time = col("properties_time")
    updated_time = col("properties_updated")
    return {
        "no_time": event_time.isNull(),
        "outside_window": ~in_window(event_time),
        "no_updated": updated_time.isNull(),
        "updated_early": updated_time < event_time,
        "no_position": col(LATITUDE).isNull() | col(LONGITUDE).isNull(),
        "bad_position": ~is_valid_coordinate(LATITUDE, LONGITUDE),
        "bad_gap": ~col("properties_gap").between(0, 360),
        "bad_count": (col("properties_felt") < 0) | (col("properties_nst") < 0),
        "bad_tsunami": ~col("properties_tsunami").isin(0, 1),
        "bad_status": ~col("properties_status").isin("automatic", "reviewed"),
    }


def with_failure_reasons(raw: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed rules that is empty for valid rows."""
    failed_rules = (
        when(condition, name) for name, condition in validation_rules().items()
    )
    return raw.withColumn("reasons", concat_ws(",", *failed_rules))


def quarantine_invalid_rows(
    raw: DataFrame, valid_path: str, quarantine_path: str
) -> tuple[Table, Table]:
    """Write valid and invalid rows to separate tables. A rerun overwrites the windows it covers."""
    validated = with_failure_reasons(raw)
    is_valid = col("reasons") == ""
    layout = (["window_start", "window_end"], ["batch_id", "id"])
    valid_table = Table(raw.sparkSession, valid_path, raw.schema, *layout)
    quarantine = Table(raw.sparkSession, quarantine_path, validated.schema, *layout)
    # The raw zone is already partitioned by window, so valid rows can be written without a shuffle.
    valid_table.replace(validated.filter(is_valid), scope=raw, shuffle=False)
    quarantine.replace(validated.filter(~is_valid), scope=raw)
    return valid_table, quarantine

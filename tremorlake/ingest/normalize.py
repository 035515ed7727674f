"""The second ingestion stage: flatten documents to one validated row per event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, when

from tremorlake.operators.reshape import add_datetime_columns
from tremorlake.schemas import (
    DOCUMENT_SCHEMA,
    FLAT_SCHEMA,
    TIMESTAMP,
    WINDOW_KEY,
    record,
)
from tremorlake.sinks.lake import Lake
from tremorlake.sinks.quarantine import quarantine_messages
from tremorlake.sinks.table import Table
from tremorlake.sources.features import (
    EPOCH_COLUMNS,
    FRACTIONAL_COUNT,
    OUTSIDE_WINDOW,
    explode_features,
    flatten_features,
    has_fractional_count,
    rejection_reason,
    cast_counts_to_integers,
)
from tremorlake.workspace import staged

EXPLORATION_SCHEMA = record(
    FLAT_SCHEMA, {f"{name}_datetime": TIMESTAMP for name in EPOCH_COLUMNS}
)


def normalize_archive(
    lake: Lake, windows: DataFrame, source: Lake | None = None
) -> None:
    """Rebuild the flat raw zone for `windows` from the archive of `source` (default: `lake`).

    Features outside their window are dropped, not quarantined, because another window loads them.
    Each body is parsed once, into a staging table that feeds both outputs. The archive is already
    split into evenly sized files by window, so the events need no shuffle.
    """
    validated_df = _read_archived_features(source or lake, windows).withColumn(
        "fault", rejection_reason()
    )
    reason = col("fault")
    with staged(validated_df) as features:
        _quarantine_rows(
            features.filter(reason != OUTSIDE_WINDOW), lake.bad_features, windows
        )
        lake.flat.replace(
            cast_counts_to_integers(features.filter(reason.isNull())),
            windows,
            shuffle=False,
        )


def build_exploration_table(lake: Lake, windows: DataFrame) -> Table:
    """Flatten archived documents for exploration, with datetime columns and no time filter."""
    events_table = lake.flat_zone("exploration/events", EXPLORATION_SCHEMA)
    quarantine = lake.flat_zone("exploration/quarantine", lake.bad_features.schema)
    is_fractional = has_fractional_count()
    with staged(_read_archived_features(lake, windows)) as features:
        invalid_df = features.filter(is_fractional).withColumn(
            "fault", lit(FRACTIONAL_COUNT)
        )
        _quarantine_rows(invalid_df, quarantine, windows)
        events = add_datetime_columns(
            cast_counts_to_integers(features.filter(~is_fractional)), EPOCH_COLUMNS
        )
        events_table.replace(events, windows, shuffle=False)
    return events_table


def flatten_messages(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Flatten messages to the flat raw zone schema, quarantining those with fractional counts."""
    reason = when(has_fractional_count(), FRACTIONAL_COUNT)
    flat_df = flatten_features(messages).withColumn("fault", reason)
    return cast_counts_to_integers(quarantine_messages(flat_df, quarantine_path))


def _read_archived_features(lake: Lake, windows: DataFrame) -> DataFrame:
    """Read and flatten the archived features for `windows`.

    Bodies were validated on landing, so one that no longer parses fails the job.
    """
    document = from_json("body", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    documents = lake.archive.read_partitions_of(windows).withColumn(
        "document", document
    )
    return flatten_features(explode_features(documents, ["response_id", *WINDOW_KEY]))


def _quarantine_rows(
    invalid_df: DataFrame, quarantine: Table, windows: DataFrame
) -> None:
    quarantine.replace(invalid_df, windows, sizes=quarantine.partitions_of(invalid_df))

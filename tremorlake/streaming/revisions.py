"""Streaming jobs that track revisions to each event.

Micro-batches are appended, and each event's current row is resolved at read time (merge-on-read).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from tremorlake.catalog.events import is_withdrawn, messages_to_versions
from tremorlake.functions.times import (
    from_epoch_ms,
    month_start,
    ms_between,
    to_epoch_ms,
)
from tremorlake.operators.ranking import first_per_key, latest_per_key
from tremorlake.operators.skew import salted_join
from tremorlake.schemas import (
    BIGINT,
    BOOLEAN,
    DELIVERY_SCHEMA,
    DOUBLE,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from tremorlake.sinks.merge import append_missing
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.state import BucketedAppendLog
from tremorlake.workspace import materialize, staged

_ARRIVAL_ORDER = ("received_at", "update_id")


class LiveCatalog(StreamJob):
    """Maintains the latest version of each event.

    A withdrawn event is kept as a tombstone, flagged `withdrawn`, so that an older message cannot
    restore it but a newer one can.
    """

    source_schema = MESSAGE_SCHEMA
    columns = record(
        id=STRING,
        update_id=BIGINT,
        time=TIMESTAMP,
        updated=TIMESTAMP,
        mag=DOUBLE,
        status=STRING,
        region=STRING,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        state_schema = record(self.columns, withdrawn=BOOLEAN)
        self.events = BucketedAppendLog(spark, f"{root}/events", state_schema, _newest)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        derived_cols = {
            "time": from_epoch_ms("time_ms"),
            "updated": from_epoch_ms("updated_ms"),
            "withdrawn": is_withdrawn(),
        }
        versions_df = messages_to_versions(stream_df).dropna(
            subset=["id", "updated_ms"]
        )
        return versions_df.withColumns(derived_cols).select(
            *self.columns.names, "withdrawn"
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self.events.append(_newest(batch_df))

    def read(self) -> DataFrame:
        return self.events.read().filter(~col("withdrawn")).select(*self.columns.names)


class FirstAlerts(StreamJob):
    """Keeps one alert per hazardous event: the earliest message that meets the alert criteria."""

    source_schema = MESSAGE_SCHEMA
    columns = record(
        id=STRING,
        update_id=BIGINT,
        received_at=TIMESTAMP,
        mag=DOUBLE,
        place=STRING,
        delay_ms=BIGINT,
    )

    def __init__(self, spark: SparkSession, root: str, min_mag: float = 5) -> None:
        super().__init__(spark, root)
        self.min_mag = min_mag
        self.alerts = BucketedAppendLog(
            spark, f"{root}/alerts", self.columns, _get_earliest_messages
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        has_warning = (col("tsunami") == 1) | col("alert").isin("orange", "red")
        return (
            messages_to_versions(stream_df)
            .filter(col("id").isNotNull() & ~is_withdrawn())
            .filter((col("mag") >= self.min_mag) | has_warning)
            .withColumn("delay_ms", to_epoch_ms("received_at") - col("time_ms"))
            .select(*self.columns.names)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self.alerts.append(_get_earliest_messages(batch_df))

    def read(self) -> DataFrame:
        return self.alerts.read().select(*self.columns.names)


class MagnitudeShifts(StreamJob):
    """Flags revisions whose magnitude differs from a stored catalog by at least `min_shift`."""

    source_schema = MESSAGE_SCHEMA
    columns = record(
        update_id=BIGINT, id=STRING, stored_mag=DOUBLE, new_mag=DOUBLE, mag_shift=DOUBLE
    )

    def __init__(
        self, spark: SparkSession, root: str, events: DataFrame, min_shift: float = 0.25
    ) -> None:
        """Materialize the baseline catalog once. `events` must have one version per id."""
        super().__init__(spark, root)
        self.min_shift = min_shift
        baseline_df = events.select("id", "updated_ms", "mag").dropna()
        self.catalog = materialize(
            baseline_df.toDF("id", "stored_updated_ms", "stored_mag")
        )
        self.shifts = self.monthly_table("shifts", self.columns, ["update_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = month_start("received_at").alias("month")
        new_mag = col("mag").alias("new_mag")
        versions_df = messages_to_versions(stream_df)
        return versions_df.select(
            "update_id", "id", "updated_ms", new_mag, month
        ).dropna()

    def absorb(self, batch_df: DataFrame) -> None:
        shifts_df = (
            salted_join(batch_df, self.catalog, ["id"])
            .filter(col("updated_ms") > col("stored_updated_ms"))
            .withColumn("mag_shift", col("new_mag") - col("stored_mag"))
            .filter(F.abs("mag_shift") >= self.min_shift)
        )
        append_missing(self.shifts, shifts_df, ["update_id"])

    def read(self) -> DataFrame:
        return self.shifts.read().select(*self.columns.names)


class ReviewDelays(StreamJob):
    """Pairs each event's first automatic solution with the first review within `max_review_delay`.

    A late message can supply an earlier first solution, which may change the matching review.
    All solutions are therefore retained, and pairs are recomputed for each event in a micro-batch.
    """

    source_schema = MESSAGE_SCHEMA
    columns = record(
        id=STRING,
        automatic_at=TIMESTAMP,
        automatic_mag=DOUBLE,
        reviewed_at=TIMESTAMP,
        reviewed_mag=DOUBLE,
        delay_ms=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_review_delay: timedelta = timedelta(days=7),
    ) -> None:
        super().__init__(spark, root)
        self.patience = max_review_delay
        solution_schema = record(DELIVERY_SCHEMA, id=STRING, status=STRING, mag=DOUBLE)
        self.solutions = BucketedAppendLog(
            spark, f"{root}/solutions", solution_schema, DataFrame.distinct
        )
        pair_schema = record(self.columns, solutions=BIGINT)
        self.pairs = BucketedAppendLog(
            spark, f"{root}/pairs", pair_schema, _get_current_pairs
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            messages_to_versions(stream_df)
            .withColumn("status", lower("status"))
            .filter(col("id").isNotNull() & col("status").isin("automatic", "reviewed"))
            .select(*DELIVERY_SCHEMA.names, "id", "status", "mag")
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self.solutions.append(batch_df)
        with staged(
            self.solutions.read(batch_df.select("id").distinct())
        ) as solutions_df:
            counts_df = solutions_df.groupBy("id").agg(count("*").alias("solutions"))
            self.pairs.append(self._paired(solutions_df).join(counts_df, "id"))

    def read(self) -> DataFrame:
        return self.pairs.read().select(*self.columns.names)

    def _paired(self, solutions_df: DataFrame) -> DataFrame:
        status = col("status")
        automatic_at = col("automatic_at")
        earliest_df = first_per_key(
            solutions_df.filter(status == "automatic"), ["id"], _ARRIVAL_ORDER
        )
        automatic_df = earliest_df.select("id", *_solution_columns("automatic"))
        candidates_df = salted_join(
            solutions_df.filter(status == "reviewed"), automatic_df, ["id"]
        ).filter(col("received_at").between(automatic_at, automatic_at + self.patience))
        reviews_df = first_per_key(candidates_df, ["id"], _ARRIVAL_ORDER).select(
            "id", *_solution_columns("reviewed")
        )
        pairs_df = automatic_df.join(reviews_df, "id", "left")
        return pairs_df.withColumn("delay_ms", ms_between(automatic_at, "reviewed_at"))


def _newest(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["id"], ["updated", "update_id"])


def _get_earliest_messages(messages: DataFrame) -> DataFrame:
    return first_per_key(messages, ["id"], _ARRIVAL_ORDER)


def _get_current_pairs(pairs: DataFrame) -> DataFrame:
    """Return the latest pair per event, ranked by solution count since it never decreases."""
    return latest_per_key(pairs, ["id"], ["solutions"])


def _solution_columns(prefix: str) -> tuple[Column, Column]:
    return col("received_at").alias(f"{prefix}_at"), col("mag").alias(f"{prefix}_mag")

"""Streaming aggregations of seismic activity by region."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    window,
)

from tremorlake.catalog.events import is_withdrawn, messages_to_versions, to_versions
from tremorlake.functions.numbers import floor_div
from tremorlake.functions.times import day_of, from_epoch_ms
from tremorlake.operators.skew import salted_join
from tremorlake.schemas import (
    BIGINT,
    DOUBLE,
    MESSAGE_SCHEMA,
    RAW_BATCH_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from tremorlake.sinks.merge import ChangeSet, append_missing
from tremorlake.sinks.table import encode_partition_label
from tremorlake.streaming.job import StreamJob
from tremorlake.workspace import staged

_RUN_KEY = ("region", "first_ms")


class RegionActivity(StreamJob):
    """Counts messages per region over sliding event-time windows.

    Processed messages are stored so that redeliveries can be deduplicated. Each micro-batch
    recomputes the windows that start on the affected days.
    """

    source_schema = MESSAGE_SCHEMA
    columns = record(
        period_start=TIMESTAMP,
        period_end=TIMESTAMP,
        region=STRING,
        messages=BIGINT,
        max_mag=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_hours: int = 24,
        slide_hours: int = 6,
    ) -> None:
        if window_hours % slide_hours or window_hours > 28 * 24:
            raise ValueError(
                "A period must be a multiple of the step, and no longer than a month"
            )
        super().__init__(spark, root)
        self.period = f"{window_hours} hours"
        self.step = f"{slide_hours} hours"
        message_schema = record(
            update_id=BIGINT, time=TIMESTAMP, region=STRING, mag=DOUBLE
        )
        self.counted = self.daily_table("counted", message_schema, ["update_id"])
        self.figures = self.daily_table(
            "figures", self.columns, ["region", "period_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            messages_to_versions(stream_df)
            .filter(col("time_ms").isNotNull() & ~is_withdrawn())
            .withColumns({"time": from_epoch_ms("time_ms"), "day": col("event_date")})
            .select(*self.counted.schema.names)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        append_missing(self.counted, batch_df, ["update_id"])
        windows_df = self._in_periods(batch_df).select("day", "period_end").distinct()
        partition_filter = self.figures.within(self.figures.partitions_of(windows_df))
        # Every window of an affected day is recomputed, and the last ones extend into later days.
        last_day = date_add(col("period_end").cast("date"), 1)
        required_days_df = windows_df.select(
            explode(sequence("day", last_day)).alias("day")
        )
        partial_agg_df = (
            self.counted.read_partitions_of(required_days_df)
            .groupBy(window("time", self.step)["start"].alias("time"), "region")
            .agg(count("*").alias("messages"), F.max("mag").alias("max_mag"))
        )
        self.figures.replace(
            self._in_periods(partial_agg_df)
            .filter(partition_filter)
            .groupBy("day", "period_start", "period_end", "region")
            .agg(F.sum("messages").alias("messages"), F.max("max_mag").alias("max_mag"))
        )

    def read(self) -> DataFrame:
        return self.figures.read().select(*self.columns.names)

    def _in_periods(self, df: DataFrame) -> DataFrame:
        """Expand each row into its sliding windows, adding the window bounds and start date."""
        start = col("period.start")
        end = col("period.end")
        windowed_df = df.withColumn("period", window("time", self.period, self.step))
        return windowed_df.withColumns(
            {"period_start": start, "period_end": end, "day": start.cast("date")}
        )


class Swarms(StreamJob):
    """Detects swarms by sessionizing each region's events with a maximum gap of `longest_pause`.

    The `runs` table stores all sessions, even short ones, since a late row can extend one or merge
    two. It is partitioned by session end date, so a micro-batch skips sessions that ended well
    before its rows. Only changed sessions are recomputed, and only their partitions are rewritten.
    """

    source_schema = RAW_BATCH_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        longest_pause: timedelta = timedelta(hours=6),
        min_events: int = 3,
    ) -> None:
        super().__init__(spark, root)
        self.pause_ms = longest_pause // timedelta(milliseconds=1)
        self.min_events = min_events
        event_schema = record(region=STRING, time_ms=BIGINT, id=STRING, mag=DOUBLE)
        session_schema = record(
            region=STRING,
            first_ms=BIGINT,
            last_ms=BIGINT,
            events=BIGINT,
            max_mag=DOUBLE,
        )
        self.sightings = self.daily_table(
            "sightings", event_schema, ["region", "time_ms", "id"]
        )
        self.runs = self.daily_table("runs", session_schema, _RUN_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            to_versions(stream_df)
            .filter(col("time_ms").isNotNull() & (col("region") != ""))
            .withColumn("day", col("event_date"))
            .select(*self.sightings.schema.names)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        partition_sizes = self.sightings.partitions_of(batch_df)
        if not partition_sizes:
            return
        # Duplicate rows don't affect session bounds, maximum magnitudes or distinct id counts.
        self.sightings.append(batch_df, partition_sizes)
        self.runs.recover()
        with staged(self._changed_spans(batch_df)) as intervals_df:
            replaced_df = intervals_df.filter(~col("is_new")).withColumn(
                "day", day_of("last_ms")
            )
            sessions_df = intervals_df.select("region", "run.*").distinct()
            with staged(self._counted(sessions_df)) as recomputed_df:
                ChangeSet(
                    self.runs, _RUN_KEY, outgoing=replaced_df, incoming=recomputed_df
                ).apply()

    def read(self) -> DataFrame:
        swarms_df = self.runs.read().filter(col("events") >= self.min_events)
        return swarms_df.select(
            "region",
            from_epoch_ms("first_ms").alias("first_time"),
            from_epoch_ms("last_ms").alias("last_time"),
            "events",
            "max_mag",
        )

    def _runs_in_reach(self, batch_df: DataFrame) -> DataFrame:
        """Read stored sessions in the batch's regions that end late enough to be affected by it."""
        min_partition = encode_partition_label(
            batch_df.agg(day_of(F.min("time_ms") - self.pause_ms)).first()[0]
        )
        recent_df = self.runs.read(
            [day for day in self.runs.labels() if day >= min_partition]
        )
        return recent_df.join(
            batch_df.select("region").distinct(), "region", "left_semi"
        )

    def _changed_spans(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's intervals and affected stored sessions, with merged bounds in `run`.

        A slot is a time bucket as wide as the maximum gap, so its rows share a session. A region
        therefore has at most two intervals per slot, regardless of its row count.
        """
        new_intervals_df = batch_df.groupBy(
            "region", self._slot("time_ms").alias("slot")
        ).agg(F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms"))
        interval_cols = ("region", "first_ms", "last_ms")
        intervals_df = new_intervals_df.select(
            *interval_cols, lit(True).alias("is_new")
        ).union(self._runs_in_reach(batch_df).select(*interval_cols, lit(False)))

        region_window = Window.partitionBy("region").orderBy("first_ms", "is_new")
        prev_max_end = F.max("last_ms").over(
            region_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("region", "run_no")
        session_bounds = struct(
            F.min("first_ms").over(session_window).alias("first_ms"),
            F.max("last_ms").over(session_window).alias("last_ms"),
        )
        return (
            intervals_df.withColumn(
                "after_pause", col("first_ms") - prev_max_end > self.pause_ms
            )
            .withColumn("run_no", count_if("after_pause").over(region_window))
            .withColumns(
                {
                    "run": session_bounds,
                    "changed": bool_or("is_new").over(session_window),
                }
            )
            .filter("changed")
            .select(*interval_cols, "is_new", "run")
        )

    def _counted(self, sessions_df: DataFrame) -> DataFrame:
        """Compute each session's event count and max magnitude, reading only the days it covers."""
        days = sequence(day_of("first_ms"), day_of("last_ms"))
        events_df = self.sightings.read_partitions_of(
            sessions_df.select(explode(days).alias("day"))
        )
        slots = explode(sequence(self._slot("first_ms"), self._slot("last_ms")))
        session_events_df = salted_join(
            events_df.withColumn("slot", self._slot("time_ms")),
            sessions_df.withColumn("slot", slots),
            ["region", "slot"],
        )
        return (
            session_events_df.groupBy("region", "first_ms", "last_ms")
            .agg(count_distinct("id").alias("events"), F.max("mag").alias("max_mag"))
            .withColumn("day", day_of("last_ms"))
        )

    def _slot(self, epoch_ms_col: str) -> Column:
        return floor_div(epoch_ms_col, self.pause_ms)

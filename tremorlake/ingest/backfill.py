"""End-to-end backfills that load all planned windows at once, from the feed to the warehouse.

Each stage reads the previous stage's stored output and overwrites its own, so a backfill can be
rerun in full or from any stage.
"""

import json
from collections import defaultdict
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from tremorlake.files import Location
from tremorlake.ingest.landing import Feed, land_responses
from tremorlake.ingest.normalize import normalize_archive
from tremorlake.plans.windows import BASE_SCHEDULE, window_days
from tremorlake.schemas import INT, WINDOW_SCHEMA, WINDOW_KEY, record
from tremorlake.sinks.lake import Lake
from tremorlake.sinks.table import Table, encode_partition_label
from tremorlake.sinks.warehouse import (
    Warehouse,
    list_day_partition_labels,
    to_warehouse_rows,
)
from tremorlake.workspace import materialize

RESTART_STAGES = ("normalize", "load")


def backfill(
    lake: Lake, windows: DataFrame, feed: Feed, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land, flatten and load the windows, and return those for which the feed had a document."""
    landed_windows = land_responses(lake, feed(windows))
    normalize_archive(lake, landed_windows)
    load_windows(lake, landed_windows, warehouse or lake.warehouse)
    return landed_windows


def rebuild_from_stage(
    source: Lake, windows: DataFrame, from_stage: str, output: Lake
) -> None:
    """Rerun the pipeline from `from_stage` without calling the feed. `output` may be `source`.

    "normalize" reads the archive of `source`, and "load" reads its flat raw zone; that input is not
    modified. Windows without stored input are skipped. If none has any, the rebuild fails before
    writing.
    """
    if from_stage not in RESTART_STAGES:
        raise ValueError(
            f"A rebuild starts from one of {RESTART_STAGES}, not {from_stage!r}"
        )
    zone = source.archive if from_stage == "normalize" else source.flat
    stored_partitions = zone.stored(zone.partitions_of(windows))
    if not stored_partitions:
        raise FileNotFoundError(f"{zone.path} holds none of the planned windows")
    windows = windows.filter(zone.within(stored_partitions))
    if from_stage == "normalize":
        normalize_archive(output, windows, source)
        source = output
    load_windows(source, windows, output.warehouse)


def load_windows(lake: Lake, windows: DataFrame, warehouse: Warehouse) -> None:
    """Load windows from the flat raw zone: the monthly schedule first, then the others by name.

    Each load overwrites the day partitions it has events for. A finer schedule therefore overrides
    the monthly one where they overlap instead of duplicating rows, and no partition mixes
    schedules. A day that now has no events is cleared only if the same schedule loaded it last.
    """
    # Safe to collect: a plan has at most one row per schedule and calendar day.
    ranges_by_schedule = defaultdict(list)
    for schedule, start, end in windows.select(*WINDOW_KEY).distinct().collect():
        ranges_by_schedule[schedule].append((start, end))
    log_dir = Location(lake.spark, f"{warehouse.path.rstrip('/')}.loaded_by")
    for schedule in sorted(
        ranges_by_schedule, key=lambda name: (name != BASE_SCHEDULE, name)
    ):
        rows = to_warehouse_rows(
            lake.flat.read(
                [
                    encode_partition_label(schedule, *bounds)
                    for bounds in ranges_by_schedule[schedule]
                ]
            )
        )
        partition_sizes = warehouse.partitions_of(rows)
        loaded_by = _update_load_log(log_dir, dict.fromkeys(partition_sizes, schedule))
        days = (
            day
            for bounds in ranges_by_schedule[schedule]
            for day in list_day_partition_labels(*bounds)
        )
        stale_days = [
            day
            for day in days
            if loaded_by.get(day) == schedule and day not in partition_sizes
        ]
        warehouse.replace(rows, stale_days, sizes=partition_sizes)
        _update_load_log(log_dir, dict.fromkeys(stale_days))


def _update_load_log(
    log_dir: Location, changes: dict[str, str | None]
) -> dict[str, str | None]:
    """Apply `changes` and return the schedule that last loaded each day.

    The latest log file holds a full snapshot.
    """
    latest_version = log_dir.next_number() - 1
    snapshot = (
        json.loads((log_dir / str(latest_version)).read_text())
        if latest_version
        else {}
    )
    if snapshot | changes != snapshot:
        (log_dir / str(latest_version + 1)).create_text(json.dumps(snapshot | changes))
    return snapshot | changes


@dataclass(frozen=True)
class ResumableBackfill:
    """A backfill that checkpoints finished windows so that a restart skips them.

    A window is checkpointed after it is loaded. If interrupted in between, it is reloaded, which
    overwrites its day partitions. A window with no document from the feed stays pending. One with
    both documents and failed requests counts as finished; use `backfill` to reload it.
    """

    lake: Lake
    feed: Feed

    @property
    def finished(self) -> Table:
        schema = record(WINDOW_SCHEMA, finished_in_run=INT)
        path = f"{self.lake.root}/progress/windows"
        return Table(self.lake.spark, path, schema, ["finished_in_run"])

    def run(self, windows: DataFrame, windows_per_step: int | None = None) -> int:
        """Load the pending windows, oldest first, and return the run number.

        Progress is checkpointed after each step; by default all pending windows form one step.
        """
        runs_dir = Location(self.lake.spark, f"{self.lake.root}/progress/runs")
        run_number = runs_dir.next_number()
        (runs_dir / str(run_number)).create_text("")
        pending = materialize(
            windows.join(self.finished.read(), WINDOW_KEY, "left_anti")
        )
        start_dates = sorted(
            start for (start,) in pending.select("window_start").distinct().collect()
        )
        for step_dates in batched(
            start_dates, windows_per_step or max(len(start_dates), 1)
        ):
            step_windows = pending.filter(
                col("window_start").between(step_dates[0], step_dates[-1])
            )
            loaded_windows = backfill(self.lake, step_windows, self.feed)
            self.finished.append(
                loaded_windows.withColumn("finished_in_run", lit(run_number))
            )
        return run_number

    def report(self) -> DataFrame:
        """Return the run number, warehouse row count and time range of each finished window."""
        daily_stats = (
            self.lake.warehouse.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("row_count"),
                F.min("time").alias("min_time"),
                F.max("time").alias("max_time"),
            )
        )
        return (
            self.finished.read()
            .withColumn("event_date", explode(window_days()))
            .join(daily_stats, "event_date", "left")
            .groupBy(*WINDOW_KEY, "finished_in_run")
            .agg(
                coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
                F.min("min_time").alias("min_time"),
                F.max("max_time").alias("max_time"),
            )
        )

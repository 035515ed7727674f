"""Load an earthquake feed into a lake, maintain its warehouse, and run reports and streams."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake import schemas
from tremorlake.catalog.events import get_current_events
from tremorlake.catalog.upsert import merge_messages
from tremorlake.ingest import compaction, legacy, load
from tremorlake.ingest.backfill import (
    RESTART_STAGES,
    ResumableBackfill,
    backfill,
    rebuild_from_stage,
)
from tremorlake.ingest.landing import archived_feed, live_feed, recorded_feed
from tremorlake.plans.windows import BASE_SCHEDULE, plan_windows, schedule
from tremorlake.reports.dashboard import Dashboard
from tremorlake.session import build_session
from tremorlake.sinks.lake import Lake
from tremorlake.sinks.warehouse import Warehouse
from tremorlake.sources.fetch import FeedClient
from tremorlake.sources.parquet import read_declared
from tremorlake.streaming.activity import RegionActivity, Swarms
from tremorlake.streaming.job import FILES_PER_BATCH
from tremorlake.streaming.loads import FeedIngest, WarehouseLoad
from tremorlake.streaming.revisions import (
    FirstAlerts,
    LiveCatalog,
    MagnitudeShifts,
    ReviewDelays,
)

Arguments = argparse.Namespace

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "catalog",
    "quality",
    "reports",
    "seismology",
    "models",
    "streaming",
    "sources",
    "sinks",
    "operators",
    "functions",
)
STREAM_JOBS = {
    "feed-ingest": FeedIngest,
    "warehouse-load": WarehouseLoad,
    "live-catalog": LiveCatalog,
    "first-alerts": FirstAlerts,
    "review-delays": ReviewDelays,
    "magnitude-shifts": MagnitudeShifts,
    "region-activity": RegionActivity,
    "swarms": Swarms,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    args.run(SparkSession.getActiveSession() or build_session(args.local_cores), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the `queries` modules, keyed by name."""
    modules = (
        importlib.import_module(f"tremorlake.{name}.queries") for name in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a schedule's windows from the feed through the raw zones into the warehouse."""
    lake = Lake(spark, args.lake)
    start_bounds = (args.first_start, args.last_start)
    windows_df = plan_windows(
        schedule(spark, args.schedule, args.cut_days, *start_bounds)
    )
    if args.from_stage:
        output_lake = Lake(spark, args.output or args.lake)
        rebuild_from_stage(lake, windows_df, args.from_stage, output_lake)
        _publish(output_lake, args.table)
        return
    if args.output:
        raise SystemExit("--output needs --from-stage")
    if args.feed_url:
        feed = live_feed(args.feed_url, FeedClient(connections=args.connections))
    elif args.archive:
        feed = archived_feed(args.archive, windows_df)
    else:
        feed = recorded_feed(
            read_declared(spark, args.responses, schemas.RESPONSE_SCHEMA), windows_df
        )
    if args.resume:
        ResumableBackfill(lake, feed).run(windows_df, args.windows_per_step)
    else:
        backfill(lake, windows_df, feed)
    _publish(lake, args.table)
    failed_count = lake.failed_requests.read_partitions_of(windows_df).count()
    if failed_count:
        raise SystemExit(
            f"{failed_count} requests never succeeded; see {lake.failed_requests.path}"
        )


def run_load(spark: SparkSession, args: Arguments) -> None:
    """Append flat Parquet files to the warehouse."""
    lake = Lake(spark, args.lake)
    load_options = {"drifted": args.drifted, "swapped": args.swapped}
    load.load_files(
        args.input, lake.warehouse, lake.untimed_rows_path, args.table, **load_options
    )


def run_tables(spark: SparkSession, args: Arguments) -> None:
    """Publish the warehouse as yearly tables and restore all previously published tables."""
    lake = Lake(spark, args.lake)
    _publish(lake, args.table)
    print(*_open_warehouse(lake).restore_tables(), sep="\n")


def run_legacy_load(spark: SparkSession, args: Arguments) -> None:
    """Append flat Parquet files to a warehouse that uses the legacy schema."""
    warehouse = Warehouse(spark, args.warehouse, schemas.LEGACY_WAREHOUSE_SCHEMA)
    legacy.append_legacy(load.read_flat(spark, args.input), warehouse)


def run_reload(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a date range from one schedule's windows in the flat raw zone."""
    lake = Lake(spark, args.lake)
    raw_df = lake.flat.read().filter(col("schedule_name") == args.schedule)
    # A reload clears date partitions that no window covers, so guard against a mistyped range.
    covered_days = load.count_covered_days(raw_df, args.start, args.end)
    if covered_days < (args.end - args.start).days and not args.allow_gaps:
        raise SystemExit(
            f"Whole windows cover only {covered_days} days of the range; see --allow-gaps"
        )
    load.reload_range(raw_df, lake.warehouse, args.start, args.end)


def run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge new, revised and withdrawn events into the warehouse."""
    lake = Lake(spark, args.lake)
    messages_df = read_declared(spark, args.input, schemas.MESSAGE_SCHEMA)
    merge_messages(messages_df, _open_warehouse(lake), lake.bad_messages_path)


def run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the warehouse."""
    compaction.compact(_open_warehouse(Lake(spark, args.lake)))


def run_migrate(spark: SparkSession, args: Arguments) -> None:
    """Correct and migrate legacy data into the warehouse, overwriting overlapping dates."""
    lake = Lake(spark, args.lake)
    legacy_df = read_declared(spark, args.input, schemas.LEGACY_WAREHOUSE_SCHEMA)
    legacy.migrate(legacy_df, lake.warehouse, lake.unconverted_values_path)


def run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh and publish the dashboard data."""
    lake = Lake(spark, args.lake)
    Dashboard(spark, lake.dashboard_path).refresh(_open_warehouse(lake).read())


def run_read(spark: SparkSession, args: Arguments) -> None:
    """Read the events in a time range from the warehouse."""
    warehouse = Lake(spark, args.lake).warehouse
    _write_or_show(warehouse.read_range(args.start, args.end, args.region), args.output)


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a live table from Parquet files arriving in a directory."""
    job_class, job_args = STREAM_JOBS[args.job], []
    if job_class is MagnitudeShifts:
        if not args.catalog:
            raise SystemExit("magnitude-shifts needs --catalog")
        job_args = [
            get_current_events(
                read_declared(spark, args.catalog, schemas.RAW_BATCH_SCHEMA)
            )
        ]
    job = job_class(spark, args.root, *job_args)
    job.start(args.inbox, args.interval, args.files_per_batch).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            command_parser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return command_parser

    lake_help = "the root folder of the lake"
    flat_input_help = "flat Parquet files"
    date_kwargs = {"type": date.fromisoformat, "required": True}
    datetime_kwargs = {"type": datetime.fromisoformat, "required": True}
    output_help = (
        "a new folder for the result as Parquet; without it the first rows are shown"
    )
    table_help = "publish each year as a table of this name followed by the year, such as earthquake"

    subparser = add_command("backfill", run_backfill, lake=lake_help)
    subparser.add_argument(
        "--first-start", help="the start of the first window", **date_kwargs
    )
    subparser.add_argument(
        "--last-start", help="the start of the last window", **date_kwargs
    )
    subparser.add_argument(
        "--schedule", default=BASE_SCHEDULE, help="the schedule's name"
    )
    subparser.add_argument(
        "--cut-days", type=int, nargs="+", default=[1], help="days of the month"
    )
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed-url", help="the query address of the feed service"
    )
    source_group.add_argument(
        "--responses", help="a Parquet table of recorded responses"
    )
    source_group.add_argument(
        "--archive", help="an old lake, with raw/json/data_<start>.json files"
    )
    source_group.add_argument(
        "--from-stage", choices=RESTART_STAGES, help="start from the lake's files"
    )
    subparser.add_argument(
        "--output", help="with --from-stage: another lake to write to"
    )
    subparser.add_argument("--table", help=table_help)
    subparser.add_argument("--connections", type=int, default=FeedClient.connections)
    subparser.add_argument(
        "--resume", action="store_true", help="record and skip finished windows"
    )
    subparser.add_argument(
        "--windows-per-step", type=int, default=12, help="between two records"
    )

    subparser = add_command("load", run_load, lake=lake_help, input=flat_input_help)
    subparser.add_argument(
        "--drifted", action="store_true", help="the files disagree in types"
    )
    subparser.add_argument(
        "--swapped", action="store_true", help="they have longitudes as latitudes"
    )
    subparser.add_argument("--table", help=table_help)

    add_command("tables", run_tables, lake=lake_help).add_argument(
        "--table", help=table_help
    )
    add_command(
        "legacy-load", run_legacy_load, warehouse="its folder", input=flat_input_help
    )

    subparser = add_command("reload", run_reload, lake=lake_help)
    subparser.add_argument("--start", help="the first day", **date_kwargs)
    subparser.add_argument("--end", help="the day after the last", **date_kwargs)
    subparser.add_argument(
        "--allow-gaps", action="store_true", help="empty days without a window"
    )
    subparser.add_argument(
        "--schedule", default=BASE_SCHEDULE, help="the schedule's name"
    )

    add_command("merge", run_merge, lake=lake_help, input="a Parquet table of messages")
    add_command("compact", run_compact, lake=lake_help)
    add_command(
        "migrate", run_migrate, lake=lake_help, input="the old warehouse, as Parquet"
    )
    add_command("dashboard", run_dashboard, lake=lake_help)

    subparser = add_command("read", run_read, lake=lake_help)
    subparser.add_argument("--start", help="the first moment, UTC", **datetime_kwargs)
    subparser.add_argument(
        "--end", help="the first moment left out, UTC", **datetime_kwargs
    )
    subparser.add_argument("--region", help="only this region")
    subparser.add_argument("--output", help=output_help)

    subparser = add_command("query", run_query, data_dir="the folder of input tables")
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `list`"
    )
    subparser.add_argument("--output", help=output_help)

    subparser = add_command(
        "stream", run_stream, inbox="the folder to follow", root="the job's folder"
    )
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    subparser.add_argument(
        "--catalog", help="the raw batches that magnitude-shifts compares with"
    )
    return parser


def _publish(lake: Lake, table_prefix: str | None) -> None:
    if table_prefix:
        lake.warehouse.publish(table_prefix)


def _open_warehouse(lake: Lake) -> Warehouse:
    if not lake.warehouse.exists():
        raise SystemExit(f"There is no warehouse at {lake.warehouse.path}")
    return Warehouse.as_stored(lake.spark, lake.warehouse.path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()

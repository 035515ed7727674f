"""The first ingestion stage: fetch feed responses and archive them unchanged."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    shiftleft,
    struct,
    substring_index,
)

from tremorlake.files import Location
from tremorlake.operators.ordered import ordered_scan
from tremorlake.operators.reshape import conform_to_schema
from tremorlake.operators.skew import salted_join
from tremorlake.plans.windows import window_requests
from tremorlake.schemas import RESPONSE_SCHEMA, WINDOW_KEY
from tremorlake.sinks.lake import Lake
from tremorlake.sinks.table import Table
from tremorlake.sources.feed import HTTP_OK, select_final_responses
from tremorlake.sources.fetch import ATTEMPT_BITS, FeedClient
from tremorlake.workspace import materialize

ARCHIVE_FILE_BYTES = 128 << 20

# Maps a DataFrame of windows to a DataFrame of responses.
Feed = Callable[[DataFrame], DataFrame]


def recorded_feed(responses: DataFrame, plan: DataFrame | None = None) -> Feed:
    """Create a feed that replays recorded responses.

    Pass the full `plan` if its windows are loaded in several steps. A request that was repeated
    for another planned window then counts only for that window, as it would in a single step.
    """
    if plan is not None:
        responses = _deduplicate_across_windows(_filter_to_windows(responses, plan))
    return lambda windows: _filter_to_windows(responses, windows)


def live_feed(feed_url: str, client: FeedClient) -> Feed:
    """Create a feed that sends one request per window to the service at `feed_url`."""
    return lambda windows: client.fetch(window_requests(windows, feed_url))


def archived_feed(root: str, plan: DataFrame | None = None) -> Feed:
    """Create a feed that reads a legacy archive, which has one file per window at its `json_path`.

    Pass the full `plan` to fail fast if none of its windows has a file in the archive.
    """

    def list_archive_files(windows: DataFrame) -> list[str]:
        archive = Location(windows.sparkSession, root)
        paths = {
            path for (path,) in window_requests(windows).select("json_path").collect()
        }
        return [
            (archive / path).uri for path in sorted(paths) if (archive / path).exists()
        ]

    if plan is not None and not list_archive_files(plan):
        raise FileNotFoundError(
            f"{root} has no raw/json/data_<start>.json for any planned window"
        )

    def read_responses(windows: DataFrame) -> DataFrame:
        spark = windows.sparkSession
        files = list_archive_files(windows)
        if not files:
            return spark.createDataFrame([], RESPONSE_SCHEMA)
        bodies = spark.read.text(files, wholetext=True).select(
            substring_index("_metadata.file_path", "/", -3).alias("json_path"),
            col("value").alias("body"),
        )
        response_columns = {
            "response_id": shiftleft("request_id", ATTEMPT_BITS),
            "http_status": lit(HTTP_OK),
            "fetched_at": lit(None),
        }
        # Safe to broadcast: there is only one request per planned window.
        matched_df = bodies.join(broadcast(window_requests(windows)), "json_path")
        return conform_to_schema(
            matched_df.withColumns(response_columns), RESPONSE_SCHEMA
        )

    return read_responses


def land_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Archive the last usable response to each request and return the archived windows.

    A window's documents overwrite those of earlier runs. A window without a usable response keeps
    its existing documents, and its requests are quarantined.
    """
    # Materialize the final responses without their bodies, then reread the selected bodies.
    sized_df = responses.withColumn("body_bytes", octet_length("body"))
    requests = materialize(select_final_responses(sized_df).drop("body", "document"))
    selected_df = requests.filter("usable")
    failed_df = requests.filter(~col("usable"))
    lake.failed_requests.replace(
        failed_df, requests, sizes=lake.failed_requests.partitions_of(failed_df)
    )
    write_archive(lake.archive, responses, selected_df)
    return selected_df.select(*WINDOW_KEY).distinct()


def write_archive(
    archive: Table,
    responses: DataFrame,
    selected_df: DataFrame,
    file_bytes: int = ARCHIVE_FILE_BYTES,
) -> None:
    """Archive the responses listed in `selected_df`, overwriting their window partitions.

    `selected_df` needs a `body_bytes` column but no `body`. Gzip is not splittable, so files are
    capped by size: each holds at most `file_bytes` of bodies plus one document. File boundaries
    are computed from the sizes alone, so the bodies are shuffled only once.
    """
    size = coalesce("body_bytes", lit(0))
    sizes_df = selected_df.select(
        *WINDOW_KEY, "response_id", size.alias("size"), lit(0).alias("all")
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    bytes_per_task = min(
        file_bytes, total_bytes // archive.spark.sparkContext.defaultParallelism + 1
    )
    offsets_df = ordered_scan(
        sizes_df, ["all"], [*WINDOW_KEY, "response_id"], running={"stop": "size"}
    )
    task_id = ((col("stop") - col("size")) / bytes_per_task).cast("int").alias("task")
    documents = responses.join(offsets_df.select("response_id", task_id), "response_id")
    archive.replace(
        documents.repartitionById(total_bytes // bytes_per_task + 1, "task"),
        shuffle=False,
    )


def compute_archive_checksums(archive_df: DataFrame) -> DataFrame:
    """Compute each document's size and checksum, to verify an archive against its source."""
    return archive_df.select(
        "request_id",
        "response_id",
        "schedule_name",
        "window_start",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def _filter_to_windows(responses: DataFrame, windows: DataFrame) -> DataFrame:
    # Safe to broadcast: a plan has at most one row per schedule and day, at any event volume.
    return responses.join(broadcast(windows), WINDOW_KEY, "left_semi")


def _deduplicate_across_windows(responses: DataFrame) -> DataFrame:
    """Keep one response for each request with multiple windows. No other bodies are parsed."""
    window_key = struct(*WINDOW_KEY)
    request_flags = responses.groupBy("request_id").agg(
        (F.min(window_key) != F.max(window_key)).alias("spans")
    )
    multi_window_requests = materialize(request_flags.filter("spans"))
    if multi_window_requests.isEmpty():
        return responses
    candidates = salted_join(
        responses, multi_window_requests, ["request_id"], "left_semi"
    )
    superseded_ids = candidates.select("response_id").join(
        select_final_responses(candidates), "response_id", "left_anti"
    )
    return responses.join(materialize(superseded_ids), "response_id", "left_anti")

"""Capture the plans Spark executes, including those for writes and intermediate tables."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

_SQL_EVENTS = "org.apache.spark.sql.execution.ui"
_PLAN_EVENT = f'{{"Event":"{_SQL_EVENTS}.SparkListenerSQLExecutionStart"'.encode()
_BULKY_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    f"{_SQL_EVENTS}.SparkListenerSQLAdaptiveExecutionUpdate",
)


class EventLog:
    """Context manager that writes a running session's event log to `folder`, which must be empty."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self._context = spark.sparkContext
        self._folder = folder
        self._operators: dict[str, set[str]] = defaultdict(set)
        self._bytes_read = 0

    def __enter__(self) -> Self:
        jvm = self._context._jvm
        context = self._context._jsc.sc()
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
            .set("spark.eventLog.excludedPatterns", ",".join(_BULKY_EVENTS))
        )
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "plans",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(self._folder.as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        self._listener.start()
        context.listenerBus().addToEventLogQueue(self._listener)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._context._jsc.sc().removeSparkListener(self._listener)
        self._listener.stop()

    @contextmanager
    def tagged(self, tag: str) -> Iterator[None]:
        """Tag the jobs this thread runs, including those of any streaming queries it starts."""
        self._context.addJobTag(tag)
        try:
            yield
        finally:
            self._context.removeJobTag(tag)

    def operators(self, tag: str) -> set[str]:
        """Return the names of the physical operators in all plans executed under `tag`."""
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        (log_path,) = self._folder.glob("plans*")
        with log_path.open("rb") as log_file:
            log_file.seek(self._bytes_read)
            for line in log_file:
                if not line.endswith(b"\n"):
                    break
                self._bytes_read += len(line)
                if line.startswith(_PLAN_EVENT):
                    event = json.loads(line)
                    for job_tag in event["jobTags"]:
                        self._operators[job_tag].update(
                            _node_names(event["sparkPlanInfo"])
                        )
        return self._operators[tag]


def _node_names(node: dict) -> Iterator[str]:
    yield node["nodeName"]
    for child in node["children"]:
        yield from _node_names(child)

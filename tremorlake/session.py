"""Build a Spark session tuned for these jobs.

The jobs give the same results in any session, regardless of its time zone; these settings only
affect performance.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression dominates planning for wide schemas.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode with `local_cores`, or on the spark-submit master."""
    builder = SparkSession.builder.appName("tremorlake").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()

"""Reconcile planned windows with fetched responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tremorlake.schemas import WINDOW_KEY
from tremorlake.sources.feed import with_verdict


def window_coverage(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the state of each planned or requested window, to identify those to reload.

    A request counts as `landed` if any of its responses is usable. A window is `unplanned`,
    `missing` (never requested), `failed` (no usable response), `partial` or `complete`.
    """
    request_counts = (
        with_verdict(responses)
        .groupBy(*WINDOW_KEY, "request_id")
        .agg(bool_or("usable").alias("usable"))
        .groupBy(*WINDOW_KEY)
        .agg(count("*").alias("requests"), count_if("usable").alias("landed"))
    )
    state = (
        when(col("planned").isNull(), "unplanned")
        .when(col("requests") == 0, "missing")
        .when(col("landed") == 0, "failed")
        .when(col("landed") < col("requests"), "partial")
        .otherwise("complete")
    )
    return (
        windows.withColumn("planned", lit(True))
        .join(request_counts, WINDOW_KEY, "full")
        .fillna(0, ["requests", "landed"])
        .select(*WINDOW_KEY, "requests", "landed", state.alias("state"))
    )

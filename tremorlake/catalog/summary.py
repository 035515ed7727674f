"""A summary table by day and region, updated incrementally as events are revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tremorlake.catalog.events import is_withdrawn, messages_to_versions
from tremorlake.operators.ranking import latest_per_key
from tremorlake.schemas import BIGINT, DATE, DOUBLE, STRING, record
from tremorlake.sinks.merge import plan_upsert
from tremorlake.sinks.table import Table

SUMMARY_SCHEMA = record(event_date=DATE, region=STRING, events=BIGINT, max_mag=DOUBLE)

_EVENT_STATE_SCHEMA = record(
    id=STRING,
    updated_ms=BIGINT,
    update_id=BIGINT,
    status=STRING,
    region=STRING,
    mag=DOUBLE,
    event_date=DATE,
)
_VERSION_COLUMNS = ("updated_ms", "update_id")


class DailySummary:
    """Event count and maximum magnitude per day and region.

    A maximum cannot be recomputed from the summary alone when its event is downgraded or removed,
    so a date-partitioned state table keeps each event's latest version, including withdrawals.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.events = Table(
            spark, f"{root}/events", _EVENT_STATE_SCHEMA, ["event_date"], ["id"]
        )
        self.totals = Table(
            spark, f"{root}/totals", SUMMARY_SCHEMA, ["event_date"], ["region"]
        )

    def refresh(self, messages_df: DataFrame) -> None:
        """Upsert new messages, rewriting only the affected date partitions."""
        valid_df = messages_to_versions(messages_df).dropna(
            subset=["id", "time_ms", "updated_ms"]
        )
        latest_df = latest_per_key(
            valid_df.select(*_EVENT_STATE_SCHEMA.names), ["id"], _VERSION_COLUMNS
        )
        with plan_upsert(
            self.events, latest_df, ["id"], _VERSION_COLUMNS
        ) as change_set:
            totals_df = (
                change_set.outcome()
                .filter(~is_withdrawn())
                .groupBy("event_date", "region")
                .agg(count("*").alias("events"), F.max("mag").alias("max_mag"))
            )
            # Write the event state last, so a retry after a failure still sees the messages as new.
            self.totals.replace(totals_df, scope=change_set.partitions)
            change_set.apply()

    def read(self) -> DataFrame:
        return self.totals.read()

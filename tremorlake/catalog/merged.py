"""A catalog with one preferred report per physical earthquake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lower, struct

from tremorlake.operators.ranking import latest_per_key
from tremorlake.operators.skew import salted_join
from tremorlake.schemas import BIGINT, STRING, WAREHOUSE_SCHEMA, record
from tremorlake.seismology.identity import build_identity_groups
from tremorlake.sinks.warehouse import to_warehouse_rows
from tremorlake.workspace import ScratchTables

SHOCK_SCHEMA = record(WAREHOUSE_SCHEMA, reports=BIGINT, networks=BIGINT)
PREFERRED_ID_SCHEMA = record(id=STRING, preferred_id=STRING)


@dataclass(frozen=True)
class MergedCatalog:
    """The `shocks` table and its `preferred_ids` lookup table, both stored under `path`."""

    spark: SparkSession
    path: str

    def publish(self, raw_df: DataFrame) -> None:
        """Write both tables, which must not exist yet.

        A report is the latest raw row for an id. Reports linked by associated ids form one shock.
        The preferred report is chosen by reviewed status, then latest update, then lowest id.
        """
        latest_df = latest_per_key(raw_df, ["id"], ["properties_updated", "batch_id"])
        preference_key = struct(
            ~lower("status").eqNullSafe("reviewed"),
            col("updated_ms").isNull(),
            -col("updated_ms"),
            "id",
        )
        with ScratchTables(self.spark) as scratch:
            warehouse_df = to_warehouse_rows(
                latest_df.withColumn("updated_ms", col("properties_updated"))
            )
            reports_df = scratch.write(
                warehouse_df.select(*WAREHOUSE_SCHEMA.names, "updated_ms")
            )
            members_df = scratch.write(
                build_identity_groups(raw_df).select("id", "group_id")
            )
            shocks_df = scratch.write(
                reports_df.join(members_df, "id")
                .groupBy("group_id")
                .agg(
                    F.min(preference_key)["id"].alias("preferred_id"),
                    count("*").alias("reports"),
                    count_distinct("net").alias("networks"),
                )
            )
            id_mapping_df = salted_join(members_df, shocks_df, ["group_id"])
            id_mapping_df.select(*PREFERRED_ID_SCHEMA.names).write.parquet(
                f"{self.path}/preferred_ids"
            )
            preferred_df = reports_df.join(
                shocks_df.withColumnRenamed("preferred_id", "id"), "id"
            )
            preferred_df.select(*SHOCK_SCHEMA.names).write.parquet(
                f"{self.path}/shocks"
            )

    def shocks(self) -> DataFrame:
        """Read each shock's preferred report, with its `reports` and `networks` counts."""
        return self.spark.read.schema(SHOCK_SCHEMA).parquet(f"{self.path}/shocks")

    def preferred_ids(self) -> DataFrame:
        """Read the mapping from each report's `id` to its shock's `preferred_id`."""
        return self.spark.read.schema(PREFERRED_ID_SCHEMA).parquet(
            f"{self.path}/preferred_ids"
        )

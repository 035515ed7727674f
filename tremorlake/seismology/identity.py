"""Entity resolution: find the ids that refer to the same physical event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, count, explode_outer

from tremorlake.functions.text import list_entries
from tremorlake.functions.times import SECOND_MS
from tremorlake.operators.boxes import PartnerRange, as_points
from tremorlake.operators.components import connected_components
from tremorlake.operators.neighbors import nearest_partners
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import materialize


def find_cross_network_matches(
    events: DataFrame, tolerance_seconds: int = 16, radius_km: float = 100
) -> DataFrame:
    """Find events that another network reported at almost the same time and location.

    Each event is matched to the candidate nearest in time.
    """
    points = as_points(events, grade="net")
    tolerance_ms = tolerance_seconds * SECOND_MS
    search_range = PartnerRange(
        radius_km, edges_ms=(-tolerance_ms, 0, tolerance_ms + 1), grade="other"
    )
    matches = nearest_partners(points, points, search_range)
    return matches.withColumnsRenamed(
        {"partner_id": "match_id", "partners": "candidates"}
    )


def build_identity_groups(raw: DataFrame) -> DataFrame:
    """Group ids into connected components, treating associated ids as undirected edges.

    Ids with no row of their own can link others, but are excluded from `group_id` and `group_size`.
    """
    associated_ids = array_remove(list_entries("properties_ids"), col("id"))
    edges = materialize(
        raw.select("id", "properties_ids")
        .distinct()
        .select("id", explode_outer(associated_ids).alias("other_id"))
    )
    components = connected_components(edges).toDF("id", "component")
    members = materialize(
        edges.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"]).select(
        "id", "group_id", "group_size"
    )

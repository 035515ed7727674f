"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each pass
merges every node into the neighbor with the minimum hash. That shrinks any graph by a constant
factor, so even a long chain takes a logarithmic number of passes.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tremorlake.operators.skew import ROWS_PER_TASK, salted_join
from tremorlake.workspace import ScratchTables, materialize


def connected_components(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its members.

    `edges` has two columns of the same type; direction, duplicates and self-loops are ignored. The
    graph is contracted until no edges remain, then labels are propagated back through the merges.
    Nodes with more than `rows_per_task` edges are salted across several tasks.
    """
    spark = edges.sparkSession
    with ScratchTables(spark) as node_tables, ScratchTables(spark) as edge_tables:
        edges = edge_tables.write(_normalize_edges(edges.toDF("a", "b")))
        merges = []
        while not merges or not edges.isEmpty():
            nodes = node_tables.write(_min_hash_neighbors(edges, seed=len(merges)))
            merges.append(_MergePass(nodes, rows_per_task))
            edges = edge_tables.write(merges[-1].contract(edges))
            edge_tables.clear(keep_last=1)

        labels = merges.pop().nodes.select("node", col("leader").alias("component"))
        for merge in reversed(merges):
            labels = merge.undo(labels)
        return materialize(labels)


@dataclass
class _MergePass:
    """A contraction pass. `nodes` holds each `node`, its `degree` and its merge target `leader`."""

    nodes: DataFrame
    rows_per_task: int

    def contract(self, edges: DataFrame) -> DataFrame:
        """Return the edges that remain after replacing each endpoint with its leader."""
        for endpoint in ("a", "b"):
            leaders = self.nodes.select("node", "leader").toDF(
                endpoint, f"{endpoint}_leader"
            )
            edges = self._join(edges, leaders, endpoint, "inner")
        return _normalize_edges(edges.select("a_leader", "b_leader").toDF("a", "b"))

    def undo(self, labels: DataFrame) -> DataFrame:
        """Propagate each leader's `component` to the nodes that were merged into it."""
        labeled = self._join(
            self.nodes, labels.toDF("leader", "component"), "leader", "left"
        )
        # An unlabeled leader had no edges left, so it represents an entire component.
        return labeled.select(
            "node", coalesce("component", "leader").alias("component")
        )

    @cached_property
    def _has_hubs(self) -> bool:
        return not self.nodes.filter(col("degree") > self.rows_per_task).isEmpty()

    def _join(self, df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
        """Join on `key`, salting high-degree nodes.

        A node can only be the leader of itself and its neighbors, so its degree works as the key
        size estimate for every join in the pass.
        """
        if not self._has_hubs:
            return df.join(lookup, key, how)
        degrees = self.nodes.select("node", "degree").toDF(key, "size")
        return salted_join(df, lookup, [key], how, self.rows_per_task, degrees)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `degree` and `leader` (minimum hash among itself and its neighbors)."""
    candidates = (
        struct(
            xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("leader")
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["leader"].alias("leader"), count("*").alias("degree"))
    )

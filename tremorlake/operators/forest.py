"""Find node roots and depths in a forest using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tremorlake.operators.skew import salted_join
from tremorlake.workspace import ScratchTables, materialize

# Enough for any depth that fits in an int. Needing more iterations implies a cycle.
_MAX_DOUBLINGS = 30


def trace_roots(links: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` that has a parent.

    `links` has two columns, child and parent, with one row per child. Each pass doubles the path
    length traversed from each node, so a chain of n nodes takes about log2(n) passes.
    """
    with ScratchTables(links.sparkSession) as scratch:
        paths = scratch.write(
            links.toDF("node", "root").withColumns(
                {"depth": lit(1), "done": lit(False)}
            )
        )
        for _ in range(_MAX_DOUBLINGS):
            unresolved = paths.filter(~col("done"))
            if unresolved.isEmpty():
                return materialize(paths.drop("done"))
            next_hops = paths.select(
                col("node").alias("root"), struct("*").alias("next")
            )
            extended_paths = salted_join(
                unresolved, next_hops, ["root"], "left"
            ).select(
                "node",
                coalesce("next.root", "root"),
                col("depth") + coalesce("next.depth", lit(0)),
                coalesce("next.done", lit(True)),
            )
            paths = scratch.write(paths.filter("done").union(extended_paths))
            scratch.clear(keep_last=1)
    raise ValueError("The links form a cycle")

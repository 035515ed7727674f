from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import collect_list

from tests.builders import values
from tremorlake.operators.components import connected_components
from tremorlake.operators.forest import trace_roots


def reference_components(edges) -> set[frozenset]:
    """Compute connected components by merging the node sets of each edge's endpoints."""
    components = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = Random(2)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        *((rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(45)),
        *[(3000, 3000), (3001, None), (1001, 1000)],
    ]
    actual = defaultdict(list)
    labels_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    for node, component in labels_df.collect():
        actual[component].append(node)

    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_splitting_high_degree_nodes_across_tasks_preserves_components(spark):
    edges = [(hub, hub + leaf) for hub in (100, 200, 300) for leaf in range(1, 30)] + [
        (101, 201)
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), rows_per_task=10
    )
    actual = values(
        labels_df.groupBy("component").agg(collect_list("node").alias("all")), "all"
    )
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, reference_components(edges))
    )


def test_trace_roots_returns_root_and_depth_for_deep_and_wide_trees(spark):
    deep_edges = [(node, node - 1) for node in range(1, 40)]
    wide_edges = [(node, 100) for node in range(101, 150)]
    roots_df = trace_roots(
        spark.createDataFrame(deep_edges + wide_edges, "child int, parent int")
    )
    expected = [(node, 0, node) for node, _ in deep_edges] + [
        (node, 100, 1) for node, _ in wide_edges
    ]
    assert values(roots_df, "node", "root", "depth") == expected


@pytest.mark.parametrize("loop", [connected_components, trace_roots])
def test_iterative_algorithm_cleans_up_intermediate_results(
    spark, loop, tmp_path, monkeypatch
):
    monkeypatch.setattr("tremorlake.workspace.shared_dir", lambda _spark: str(tmp_path))
    result_df = loop(spark.createDataFrame(pairwise(range(12)), "a int, b int"))
    assert len(list(tmp_path.glob("tremorlake/*"))) == 1
    assert result_df.count() >= 11

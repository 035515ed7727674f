import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.comparison import get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, stored_rows
from tremorlake.llm import queries
from tremorlake.llm.mixing import (
    apply_curriculum,
    assign_schedules_round_robin,
    plan_curriculum,
)


def count_words(text) -> int:
    return len((text or "").encode().split())


def reference_targets(rows) -> tuple[Counter, dict]:
    """Compute each source's size and target, iteratively redistributing capped sources' excess."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weights[source] * words_per_weight for source in weights
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_edge_case_mix_meets_targets_and_is_ordered_by_position(spark, many_slices):
    rows = [(n, "word " * (n % 9), f"s{n % 4}") for n in range(200)]
    rows += [*make_edge_case_rows(), (300, "", "no")]
    docs = documents(spark, rows)
    plan = plan_curriculum(
        docs, assign_schedules_round_robin(docs, queries.SOURCE_SCHEDULES)
    )
    _, targets = reference_targets(rows)
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(targets)

    mix_df = apply_curriculum(docs, plan)
    assert set(mix_df.columns) == {*docs.columns, "epoch"}
    sampled_rows = mix_df.collect()
    sampled_words = Counter()
    for row in sampled_rows:
        sampled_words[row.source] += count_words(row.text)
    for source, target in targets.items():
        max_doc_words = max(
            count_words(text) for _, text, doc_source in rows if doc_source == source
        )
        assert abs(sampled_words[source] - target) <= max_doc_words / 2

    offsets = {}
    for row, offset in zip(
        sampled_rows,
        accumulate((count_words(row.text) for row in sampled_rows), initial=0),
    ):
        assert row.position == offsets.setdefault(
            (row.doc_id, row.text, row.epoch), offset
        )


def test_mix_follows_schedules_over_time(spark):
    docs = documents(spark, [(n, "a b c d", "xyz"[n % 3]) for n in range(3000)])
    schedules = [("x", [2.0, 0.0, 0.0]), ("y", [0.0, 2.0, 2.0]), ("absent", [1.0])]
    plan = plan_curriculum(
        docs, spark.createDataFrame(schedules, ["source", "schedule"])
    )
    sampled_rows = plan.where("epoch IS NOT NULL").orderBy("position").collect()
    assert Counter(row.source for row in sampled_rows) == {"x": 750, "y": 2250}
    x_share_by_decile = (
        np.array([row.source == "x" for row in sampled_rows])
        .reshape(10, -1)
        .mean(axis=1)
    )
    assert x_share_by_decile == pytest.approx(
        [0.9, 0.7, 0.5, 0.3, 0.1, 0, 0, 0, 0, 0], abs=0.01
    )
    epochs = [row.epoch for row in sampled_rows if row.source == "y"]
    assert epochs == sorted(epochs)


def test_query_meets_targets_on_sample_data_regardless_of_partitioning(
    spark, sample_dir, settings
):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    sizes, targets = reference_targets(rows)
    mix_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(mix_df))
    actual = sorted(mix_df.collect())
    assert [row[:2] for row in actual] == sorted(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert [*{(row.source_size, row.target) for row in source_rows}] == [
            (sizes[source], pytest.approx(target))
        ]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken <= 3 * row.size for row in actual)

    settings({"spark.sql.shuffle.partitions": "3"})
    assert sorted(queries.source_mix(spark, sample_dir).collect()) == actual


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]]))
    assert plan.count() == len(rows) and apply_curriculum(docs, plan).isEmpty()

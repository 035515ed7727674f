from random import Random

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.label_model import LabelingFunction, fit_label_model
from tremorlake.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_scorer,
)


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality test document."""
    text = generate_prose(seed, 100)
    variants = [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    ]
    return [*variants, "".join(f"{word} " * 40 for word in text.split()[:3])][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = Random(1)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.55]

    def simulate_vote(label, accuracy):
        return None if rng.random() < 0.2 else label == (rng.random() < accuracy)

    true_labels = [rng.random() < 0.7 for _ in range(6000)]
    names = list("abcde")
    votes_df = spark.createDataFrame(
        [
            (label, *(simulate_vote(label, accuracy) for accuracy in accuracies))
            for label in true_labels
        ],
        ", ".join(f"{name} boolean" for name in ["good", *names]),
    )
    model = fit_label_model(
        votes_df, [LabelingFunction(name, f"NOT {name}", name) for name in names]
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.03)
    assert model.shares[1] == pytest.approx(0.7, abs=0.03)
    assert votes_df.filter(
        (model.posterior() > 0.5) == votes_df.good
    ).count() > 0.9 * len(true_labels)


def test_scorer_trained_on_bounded_sample_classifies_unseen_and_edge_case_docs(spark):
    train_rows = [
        (
            n,
            (
                generate_corrupted_text(n // 5)
                if n % 5 == 0
                else generate_prose(n, 3 + n % 150)
            ),
        )
        for n in range(600)
    ]
    scorer = train_scorer(
        documents(spark, train_rows + make_edge_case_rows()), training_docs=400
    )
    test_rows = [
        (n, generate_corrupted_text(n) if n < 1040 else generate_prose(n, 60))
        for n in range(1000, 1100)
    ]
    accepted_df = score_quality(documents(spark, test_rows), scorer).filter("kept")
    assert {row.doc_id for row in accepted_df.collect()} == set(range(1040, 1100))

    non_blank_rows = [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    assert collect_row_counts(
        filter_by_quality(documents(spark, make_edge_case_rows()), scorer)
    ) == collect_row_counts(documents(spark, non_blank_rows))


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    predictions = dict(
        queries.quality_scores(spark, sample_dir).select("doc_id", "kept").collect()
    )
    labels = stored_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(predictions[doc_id] == label for doc_id, label in labels) > 0.98 * len(
        labels
    )


@pytest.mark.parametrize("clean", [0, 1, 30])
def test_filter_retains_all_docs_in_small_clean_corpus(spark, clean):
    docs_df = documents(spark, [(n, generate_prose(n, 80)) for n in range(clean)])
    assert filter_by_quality(docs_df, train_scorer(docs_df)).count() == clean

import re
from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
)
from tremorlake.llm import quality_rules as rules
from tremorlake.llm import queries
from tremorlake.workspace import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(doc_id, text, *_):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


# Synthetic test documents, keyed by the quality rules they fail.
TEXT_BY_FAILED_RULE = {
    "": generate_prose(1, 200),
    "too_short": generate_prose(2, 19),
    "repetitive": (generate_prose(3, 20).replace("\n", " ") + " ") * 2,
    "symbol_heavy": generate_prose(4, 80).replace(" ", "## "),
    "few_letter_words": generate_prose(5, 80).replace(" ", " -- "),
    "shouting": generate_prose(6, 80).upper(),
    "exclaiming": generate_prose(7, 80).replace(" ", "! "),
    "exclaiming,truncated_lines": generate_prose(8, 80)
    .replace(" ", "! ")
    .replace("\n", " ")
    + "...",
    "duplicate_lines": "\nMenu\n".join(
        generate_prose(20 + n, 12).replace("\n", " ") for n in range(9)
    ),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        rules.build_ledger(documents(spark, enumerate(TEXT_BY_FAILED_RULE.values())))
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "B\t", "é#\n", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_rows()
    rows += [
        (200, "a b c d e f g"),
        (201, "h a b c d e f g"),
        (202, "h a b c d e f g h"),
    ]
    ledger_df = rules.build_ledger(documents(spark, rows))
    assert collect_row_counts(ledger_df, *BASE_COLUMNS) == Counter(
        reference_metrics(*row) for row in rows
    )


def test_null_and_blank_texts_fail_only_too_short_rule(spark):
    result_df = rules.apply_policy(
        rules.build_ledger(documents(spark, [(None, None), (1, " ")]))
    )
    assert collect_row_counts(result_df, "failed_rules", "kept") == {
        ("too_short", False): 2
    }


def test_each_rule_sets_its_bit_and_policies_differ(ledger):
    decisions = rules.apply_policy(ledger).orderBy("doc_id").collect()
    assert [row.failed_rules for row in decisions] == list(TEXT_BY_FAILED_RULE)
    tolerated_failures = {row.failed_rules for row in decisions if row.kept}
    assert tolerated_failures == {"", "exclaiming", "duplicate_lines"}
    comparison_df = rules.compare_policies(
        ledger, rules.BASE_POLICY, rules.STRICT_POLICY
    )
    assert set(collect_row_counts(comparison_df.drop("words"))) == {
        (True, True, 1),
        (True, False, 6),
        (False, False, 2),
    }


def test_ablation_matches_reapplying_policy_without_rule(ledger):
    def count_accepted(policy):
        return rules.apply_policy(ledger, policy).filter("kept").count()

    policy = rules.CURRENT_POLICY
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(ledger).collect()
    }
    for rule in (
        rules.UPPERCASE_HEAVY,
        rules.EXCLAMATION_HEAVY,
        rules.DUPLICATE_LINES,
        rules.REPEATED_WORDS,
    ):
        fatal, minor = (
            tuple(set(rule_group) - {rule})
            for rule_group in (policy.fatal, policy.minor)
        )
        ablated_policy = replace(policy, fatal=fatal, minor=minor)
        assert ablations[rule.name].regained_docs == count_accepted(
            ablated_policy
        ) - count_accepted(policy)
        assert ablations[rule.name].failed_docs == sum(
            rule.name in names for names in TEXT_BY_FAILED_RULE
        )


def test_query_matches_reference_metrics_and_labels_on_sample(spark, sample_dir):
    ledger_df = queries.quality_ledger(spark, sample_dir)
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = (reference_metrics(*row) for row in rows)
    assert collect_row_counts(ledger_df, *BASE_COLUMNS, "base_failed") == Counter(
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected
    )
    predictions = dict(
        ledger_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = stored_rows(sample_dir, "labels", "doc_id", "quality")
    correct = [
        predictions[doc_id] == label
        for doc_id, label in labels
        if doc_id in predictions
    ]
    assert sum(correct) > 0.99 * len(correct)


def test_ledger_accepts_empty_input_and_rejects_duplicate_rule_bits(spark):
    assert rules.compute_rule_ablations(
        rules.build_ledger(documents(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="bit of its own"):
        rules.build_ledger(
            documents(spark, []), [rules.UPPERCASE_HEAVY, rules.UPPERCASE_HEAVY]
        )

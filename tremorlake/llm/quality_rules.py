"""Rule-based quality filtering: scan the texts once, then apply and analyze policies from a ledger.

The ledger stores each document's metrics and a bitmask of failed rules. Policies and ablations
are evaluated on the bitmask, so changing a policy never requires another pass over the corpus.
"""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tremorlake.llm.measures import compute_text_metrics


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the text metrics that is true when a document fails.

    Persisted ledgers depend on `bit`, so a modified rule must be assigned a new one.
    """

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


TOO_SHORT = Rule(0, "too_short", "n_words < 20")
REPETITIVE = Rule(1, "repetitive", "100 * n_repeat_words > 30 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "n_symbols > 0.25 * n_words")
FEW_LETTER_WORDS = Rule(3, "few_letter_words", "n_letter_words < 0.7 * n_words")
UPPERCASE_HEAVY = Rule(4, "shouting", "n_capitals > 0.6 * n_letters")
REPEATED_WORDS = Rule(5, "echoing", "n_echo_words > 0.3 * n_words")
DUPLICATE_LINES = Rule(6, "duplicate_lines", "n_dup_lines > 0.3 * n_lines")
ODD_WORD_LENGTH = Rule(
    7, "odd_word_length", "word_chars NOT BETWEEN 2.5 * n_words AND 14 * n_words"
)
DIGIT_HEAVY = Rule(8, "digit_heavy", "n_digits > 0.4 * word_chars")
EXCLAMATION_HEAVY = Rule(9, "exclaiming", "n_exclamations > 0.3 * n_words")
BULLET_LIST = Rule(10, "bullet_list", "n_bullet_lines > 0.9 * n_lines")
TRUNCATED_LINES = Rule(11, "truncated_lines", "n_ellipsis_lines > 0.3 * n_lines")

BASE_RULES = (TOO_SHORT, REPETITIVE)
JUNK_RULES = (SYMBOL_HEAVY, FEW_LETTER_WORDS, UPPERCASE_HEAVY, REPEATED_WORDS)
STYLE_RULES = (
    DUPLICATE_LINES,
    ODD_WORD_LENGTH,
    DIGIT_HEAVY,
    EXCLAMATION_HEAVY,
    BULLET_LIST,
    TRUNCATED_LINES,
)
RULES = BASE_RULES + JUNK_RULES + STYLE_RULES


def build_rule_mask(rules: Iterable[Rule]) -> int:
    return reduce(operator.or_, (rule.mask for rule in rules), 0)


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no `fatal` rules and at most `tolerated` of the `minor` rules."""

    version: int
    fatal: tuple[Rule, ...]
    minor: tuple[Rule, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = bit_count(failures.bitwiseAND(build_rule_mask(self.minor)))
        return (failures.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, BASE_RULES)
STRICT_POLICY = Policy(2, RULES)
CURRENT_POLICY = Policy(3, BASE_RULES + JUNK_RULES, STYLE_RULES, tolerated=1)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, all text metrics and the `failures` bitmask for each row of `docs`.

    Rows are processed independently without a shuffle, so null ids and duplicate rows are
    preserved. A null or empty text has all-zero metrics and fails only `too_short`. Save the result
    as a table; the other functions in this module take it as input.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    flags = (when(expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules)
    return (
        docs.select("doc_id", compute_text_metrics("text").alias("measures"))
        .select("doc_id", "measures.*")
        .withColumn("failures", sum(flags, lit(0).cast("long")))
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Evaluate `policy` and add the `kept`, `policy_version` and `failed_rules` columns."""
    failures = col("failures")
    failed_rule_names = (
        when(failures.bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.fatal + policy.minor
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rule_names),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Measure the effect of removing each rule from `policy`. An empty ledger yields no rows.

    `failed_docs` counts the documents that fail the rule. `regained_docs` and `regained_words`
    count the additional documents and words that would be kept without it.
    """
    rule_structs = (
        struct(lit(rule.name).alias("rule"), lit(rule.mask).cast("long").alias("mask"))
        for rule in policy.fatal + policy.minor
    )
    failures, mask = col("failures"), col("mask")
    is_regained = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(bitwise_not(mask))
    )
    return (
        _aggregate_by_failures(ledger)
        .select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            _sum_if(failures.bitwiseAND(mask) != 0, "docs").alias("failed_docs"),
            _sum_if(is_regained, "docs").alias("regained_docs"),
            _sum_if(is_regained, "words").alias("regained_words"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count `docs` and `words` for each observed combination of `kept_before` and `kept_after`."""
    failures = col("failures")
    return (
        _aggregate_by_failures(ledger)
        .groupBy(
            old.keeps(failures).alias("kept_before"),
            new.keeps(failures).alias("kept_after"),
        )
        .agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    )


def _aggregate_by_failures(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.sum(when(condition, col(column_name)).otherwise(0))

"""Queries that run each corpus operator on its full input table with production parameters.

`data_dir` contains `documents` (doc_id, text, source, ...), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
    transform,
    when,
)

from tremorlake.llm import quality_rules
from tremorlake.llm.decontamination import find_contamination
from tremorlake.llm.documents import read_table
from tremorlake.llm.line_dedup import dedup_lines
from tremorlake.llm.mixing import assign_schedules_round_robin, plan_curriculum
from tremorlake.llm.personal_data import PII_KINDS, find_personal_data
from tremorlake.llm.quality_classifier import score_quality, train_scorer
from tremorlake.llm.simhash import near_duplicate_groups
from tremorlake.llm.substring_dedup import remove_duplicate_substrings
from tremorlake.llm.toxicity import learn_lexicon, score_toxicity
from tremorlake.llm.url_filter import classify_urls, label_by_host_words, mine_rules
from tremorlake.llm.url_rules import ALLOW, BLOCK, create_rule_table
from tremorlake.workspace import materialize

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

# Weights at the start, middle and end of training, averaging 5, 2 and 1: high-weight sources decay,
# medium-weight sources peak halfway, and low-weight sources ramp up toward the end.
SOURCE_SCHEDULES = ((6.0, 5.0, 4.0), (1.75, 2.25, 1.75), (0.25, 0.75, 2.25))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 2.
    """
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.words"), lit(0)).alias("longest_match"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and whether the current policy keeps it."""
    ledger = materialize(
        quality_rules.build_ledger(read_table(spark, data_dir, "documents"))
    )
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
        "policy_version",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with 20% of the labels held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, learn_lexicon(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest match in `URL_RULES` or the mined rules."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages,
        create_rule_table(spark, URL_RULES),
        mine_rules(label_by_host_words(pages)),
    )
    return classified.withColumn("mined_tokens", array_join("mined_tokens", " "))


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result per document."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda total, span: total + span.stop - span.start
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts of unobfuscated matches by kind."""

    def format_spans(column_name: str) -> Column:
        entries = transform(
            column_name, lambda span: concat_ws(":", span.kind, span.start, span.stop)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("plain", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return (
        find_personal_data(read_table(spark, data_dir, "documents"))
        .withColumn("plain", F.filter("spans", lambda span: ~span.disguised))
        .select(
            "doc_id",
            *map(count_spans, PII_KINDS),
            sha2(format_spans("plain"), 256).alias("base_sha256"),
            format_spans("spans").alias("spans"),
            (_array_size("spans") - _array_size("plain")).alias("n_disguised"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `kept` flag from a scorer trained on weak labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_scorer(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mix and its first position."""
    docs = read_table(spark, data_dir, "documents")
    return (
        plan_curriculum(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))
        .filter(coalesce("epoch", lit(0)) == 0)
        .withColumn("row", explode(sequence(lit(1), "rows")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "source",
            col("position").alias("first_position"),
        )
    )


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences and return each document's text and removal counts."""
    char_count = coalesce(length("text"), lit(0)).cast("long")
    line_count = when(char_count > 0, _array_size(split("text", "\n"))).otherwise(0)
    docs = read_table(spark, data_dir, "documents")
    docs_with_counts = docs.select(
        "doc_id", "text", line_count.alias("n_lines"), char_count.alias("n_chars")
    )
    return dedup_lines(docs_with_counts).select(
        "doc_id",
        "n_lines",
        (col("n_lines") - line_count).alias("n_removed_lines"),
        (col("n_chars") - char_count).alias("n_removed_chars"),
        "text",
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")

"""Build a training mix from raw documents: filter, deduplicate twice, decontaminate and order.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. Its result
is materialized as Parquet, so losing an executor never recomputes an earlier stage. All stages
but the last preserve their input columns. `sf_dir` contains the `documents` and `benchmark` tables.

Every stage accepts an empty table, null ids and sources, and extra columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tremorlake.llm.decontamination import decontaminate
from tremorlake.llm.documents import read_table
from tremorlake.llm.line_dedup import dedup_lines
from tremorlake.llm.mixing import (
    apply_curriculum,
    assign_schedules_round_robin,
    plan_curriculum,
)
from tremorlake.llm.quality_classifier import filter_by_quality, train_scorer
from tremorlake.llm.queries import SOURCE_SCHEDULES
from tremorlake.llm.simhash import drop_near_duplicates
from tremorlake.workspace import ScratchTables, materialize


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality scorer on `docs` and drop the rows it rejects, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, train_scorer(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Duplicate rows count as one document and get the same edits. `n_chars` is recomputed if present.
    """
    deduped_df = dedup_lines(docs).filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts never match and are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, once per sampled epoch, with `epoch` and `position`.

    Texts without words are never sampled, and duplicate rows are sampled together.
    """
    return apply_curriculum(
        docs,
        plan_curriculum(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES)),
    )


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Only the final output is retained in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
            scratch.clear(keep_last=1)
        return materialize(final_stage(spark, docs, sf_dir))

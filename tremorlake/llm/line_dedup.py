"""Deduplicate runs of lines using a suffix array over line ids.

Text is split on line feeds, and lines are compared by a 128-bit hash after trimming whitespace.
Blank lines are ignored and do not break a run. Documents are ordered by id, nulls last, and the
first occurrence of every line is kept.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    length,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.documents import (
    DOC_KEY_COLUMNS,
    complement_spans,
    select_with_doc_key,
    join_findings,
)
from tremorlake.llm.prefix_doubling import (
    find_longest_previous_factors,
    build_suffix_array,
)
from tremorlake.llm.sorting import SortedScan, short_lived_shuffles
from tremorlake.llm.texts import WHITE_SPACE
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import ScratchTables, materialize

_LINE_HASH_COLUMNS = ("high", "low")


def find_duplicate_runs(docs: DataFrame) -> DataFrame:
    """Find maximal runs of lines that occurred earlier in the same or another document.

    There is no minimum run or line length. Runs with different sources may overlap. Duplicate rows
    are treated as one document, and null or empty texts have no lines.

    Returns:
        The document key; `start` and `stop`, the run's zero-based, half-open line range; `n_lines`
        and `n_chars`, the line and character counts of its non-blank lines; and `source_doc_id` and
        `source_line`, the start of an earlier occurrence.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark), ScratchTables(spark) as scratch:
        lines = _find_duplicate_lines(docs, scratch)
        previous_factors = find_longest_previous_factors(
            build_suffix_array(lines, _LINE_HASH_COLUMNS, scratch), scratch
        )
        # Among runs that end on the same line, the one that starts first contains all the others.
        maximal_runs = (
            previous_factors.groupBy((col("at") + col("length") - 1).alias("last"))
            .agg(F.min("at").alias("at"), min_by("source", "at").alias("source"))
            .withColumn("n_lines", col("last") - col("at") + 1)
        )
        end_lines = lines.selectExpr(
            "at AS last", "line + 1 AS stop", "chars_before + chars AS upto"
        )
        runs = scratch.write(
            maximal_runs.join(lines, "at")
            .join(end_lines, "last")
            .withColumn("n_chars", col("upto") - col("chars_before"))
            .select(
                *DOC_KEY_COLUMNS,
                col("line").alias("start"),
                "stop",
                "n_lines",
                "n_chars",
                "source",
            )
        )
        source_lines = lines.selectExpr(
            "at AS source", "doc_id AS source_doc_id", "line AS source_line"
        )
        return materialize(salted_join(runs, source_lines, ["source"]).drop("source"))


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `docs` with the lines covered by `runs` removed from `text`.

    Everything else, including null text, is unchanged. A text with all lines removed becomes empty.
    """
    lines = col("lines")
    retained_slices = transform(
        complement_spans(col("spans"), size(lines)),
        lambda gap: F.slice(lines, gap["start"] + 1, gap["size"]),
    )
    text = coalesce(array_join(flatten(retained_slices), "\n"), "row.text")
    return (
        join_findings(docs, _merge_runs(runs))
        .withColumn("lines", when(col("spans").isNotNull(), split("row.text", "\n")))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Remove the runs of lines reported by `find_duplicate_runs` from the documents."""
    return delete_runs(docs, find_duplicate_runs(docs))


def _find_duplicate_lines(docs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the lines that occur more than once, with a corpus-wide index in `at`.

    A unique line cannot be part of a duplicate run, so it is dropped and ends the current run.
    """
    trimmed_content = btrim("content", lit(WHITE_SPACE.decode()))
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("line")
    with ScratchTables(docs.sparkSession) as local_scratch:
        lines = local_scratch.write(
            select_with_doc_key(docs, split("text", "\n").alias("lines"))
            .select(*DOC_KEY_COLUMNS, posexplode("lines").alias("line", "content"))
            .withColumn("content", trimmed_content)
            .filter(col("content") != "")
            .select(
                *DOC_KEY_COLUMNS,
                "line",
                length("content").alias("chars"),
                xxhash64("content").alias("high"),
                xxhash64(lit("low"), "content").alias("low"),
            )
            .repartition(*DOC_KEY_COLUMNS)
            .distinct()
            .withColumn("number", row_number().over(doc_window))
        )
        hash_counts = lines.groupBy(*_LINE_HASH_COLUMNS).agg(count("*").alias("size"))
        hash_counts = local_scratch.write(hash_counts.filter(col("size") > 1))
        duplicate_lines = local_scratch.write(
            salted_join(
                lines, hash_counts, _LINE_HASH_COLUMNS, "left_semi", sizes=hash_counts
            )
            .withColumn("run", col("number") - row_number().over(doc_window))
            .withColumn("chars_before", F.sum("chars").over(doc_window) - col("chars"))
            .withColumn(
                "last",
                F.max("number").over(Window.partitionBy(*DOC_KEY_COLUMNS, "run")),
            )
            .withColumn("unnamed", col("doc_id").isNull())
        )
        columns = [
            *DOC_KEY_COLUMNS,
            *_LINE_HASH_COLUMNS,
            "line",
            "chars",
            "chars_before",
        ]
        scan = SortedScan(
            order=["unnamed", *DOC_KEY_COLUMNS, "line"],
            keep=[*columns, "number", "last"],
        )
        return scan.run(duplicate_lines, scratch).selectExpr(
            *columns, "position AS at", "position + last - number + 1 AS end"
        )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into sorted, disjoint `spans`."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("start", greatest("start", prev_max_stop))
        .filter(col("start") < col("stop"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )

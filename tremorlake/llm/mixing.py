"""Source mixing with target weights that vary over the course of training.

A source's schedule lists its weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. The integral of the schedule is the source's overall weight,
and its cumulative integral is the demand for the source up to each point. Inverting the cumulative
demand gives each document its scheduled time. Everything uses the DataFrame API and scales to any
number and size of sources: cumulative sums run over range partitions, never over an entire source
in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tremorlake.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, join_findings
from tremorlake.operators.ordered import ordered_scan
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import ScratchTables, materialize

DEFAULT_MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` to sources round-robin, in code point order with nulls last."""
    if not schedules or not all(weights and min(weights) >= 0 for weights in schedules):
        raise ValueError(
            "Each schedule needs at least one weight, and none may be negative"
        )
    sources = (
        docs.select("source").distinct().withColumn("unnamed", col("source").isNull())
    )
    numbered = _with_cumulative_sums(sources, ["unnamed", "source"], number=lit(1))
    schedule_array = lit(
        [[float(weight) for weight in weights] for weights in schedules]
    )
    schedule_index = pmod(col("number") - 1, lit(len(schedules))).cast("int")
    return numbered.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = DEFAULT_MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and its positions in the training order.

    A budget of `budget_share` of all words is split across sources by overall weight. Each target
    is capped at `max_epochs` times the source's size, and the excess is redistributed by weight.
    Each source is ordered pseudorandomly by `seed` and repeated until its target is met. Documents
    are never split, so a target is missed by at most half a document.

    A null source is treated as a regular source. Sources with no schedule or zero weight are not
    sampled, nor are documents with no words. Duplicate rows are scheduled together, and all count
    toward the target.

    Args:
        docs: Documents with `doc_id`, `text` and `source` columns.
        schedules: One row per `source`, with its `schedule` as an array of non-negative weights.

    Returns:
        One row per document and zero-based `epoch`, or a single row with a null epoch for a
        document that is never sampled. Each row has the document key, `source`, `size` in words,
        the number of input `rows` and sampled `copies`, `source_size`, `target`, `moment` (the
        copy's scheduled time, from 0 to 1) and `position` (the number of training words before it).
    """
    with ScratchTables(docs.sparkSession) as scratch:
        word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
            "long"
        )
        unique_docs = scratch.write(
            select_with_doc_key(
                docs, struct("source").alias("origin"), word_count.alias("size")
            )
            .groupBy(*DOC_KEY_COLUMNS, "origin", "size")
            .agg(count("*").alias("rows"))
            .withColumn("words", col("size") * col("rows"))
            .withColumn("draw", xxhash64(lit(seed), *DOC_KEY_COLUMNS))
        )
        sources = materialize(
            _allocate_source_targets(unique_docs, schedules, budget_share, max_epochs)
        )
        ordered_docs = ordered_scan(
            unique_docs,
            ["origin"],
            ["draw", *DOC_KEY_COLUMNS],
            running={"so_far": "words"},
        )

    # Include a copy if its midpoint falls within the target.
    midpoint = col("so_far") - col("words") / 2
    num_copies = ceil((col("target") - midpoint) / col("source_size"))
    demand = (midpoint + col("epoch") * col("source_size")) / col("target")
    is_sampled = col("epoch").isNotNull()
    doc_counts = sources.select("origin", col("units").alias("size"))
    scheduled = (
        salted_join(ordered_docs, sources, ["origin"], sizes=doc_counts)
        .withColumn(
            "copies", when(col("words") > 0, num_copies).otherwise(0).cast("int")
        )
        .select(
            "*",
            posexplode_outer(array_repeat("words", "copies")).alias("epoch", "read"),
        )
        .withColumn("moment", when(is_sampled, _invert_cumulative_demand(demand)))
        .withColumn("source", col("origin.source"))
        .select(
            *DOC_KEY_COLUMNS,
            "source",
            "size",
            "rows",
            "copies",
            *_PLACEMENT_COLUMNS,
            "read"
        )
    )
    order_by = ["moment", "source", "epoch", *DOC_KEY_COLUMNS]
    with_totals = _with_cumulative_sums(
        scheduled, order_by, so_far=coalesce("read", lit(0))
    )
    return with_totals.withColumn("position", col("so_far") - col("read")).drop(
        "so_far", "read"
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document copy in `plan`, range-partitioned and sorted in training order.

    Adds `epoch` and `position`, overwriting any existing columns with those names.
    """
    placements = plan.filter(col("epoch").isNotNull()).select(
        *DOC_KEY_COLUMNS, "source", "epoch", "position"
    )
    row = (
        col("row")
        .withField("epoch", col("epoch"))
        .withField("position", col("position"))
    )
    return (
        join_findings(docs, placements, "inner")
        .filter(col("row.source").eqNullSafe(col("source")))
        .select(row.alias("row"))
        .select("row.*")
        .orderBy("position")
    )


_PLACEMENT_COLUMNS = ("source_size", "target", "epoch", "moment")


def _with_cumulative_sums(
    df: DataFrame, order_by: Sequence[str], **sums: Column | str
) -> DataFrame:
    """Add cumulative sums over the entire DataFrame."""
    single_group = df.withColumn("whole", lit(0))
    return ordered_scan(single_group, ["whole"], order_by, running=sums).drop("whole")


def _allocate_source_targets(
    unique_docs: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at its capacity.

    Sources saturate in order of capacity per unit weight. Assuming that all sources before a given
    one are saturated yields a candidate level for the rest; the true level is the largest candidate.
    """
    source_sizes = unique_docs.groupBy("origin").agg(
        F.sum("words").alias("source_size"), count("*").alias("units")
    )
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "origin", "left")
        .fillna({"weight": 0.0})
        .withColumn("capacity", col("source_size") * max_epochs)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted_sources = sources.filter(col("weight") > 0)
    running_totals = _with_cumulative_sums(
        weighted_sources.withColumn("full_at", col("capacity") / col("weight")),
        ["full_at", "origin"],
        filled="capacity",
        spent="weight",
    )
    remaining_words = (total_words or 0) * budget_share - (
        col("filled") - col("capacity")
    )
    remaining_weight = col("weight") + greatest(
        (total_weight or 0.0) - col("spent"), lit(0.0)
    )
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", least("capacity", col("weight") * level))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's cumulative integral at every knot (`areas`) and total (`weight`)."""
    weights = col("schedule").cast("array<double>")
    knots = when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    num_segments = size("knots") - 1

    def accumulate_area(areas: Column, segment: Column) -> Column:
        mean_weight = (get("knots", segment - 1) + get("knots", segment)) / 2
        return array_append(areas, element_at(areas, -1) + mean_weight / num_segments)

    initial_areas = array(lit(0.0)).cast("array<double>")
    return (
        schedules.filter(size("schedule") > 0)
        .select(struct("source").alias("origin"), knots.alias("knots"))
        .withColumn(
            "areas",
            aggregate(sequence(lit(1), num_segments), initial_areas, accumulate_area),
        )
        .withColumn("weight", element_at("areas", -1))
    )


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the time at which a source reaches the fraction `demand` of its target.

    Within a segment the weight is linear, so its integral is quadratic. The quadratic formula is
    written in a form that also holds when the weight is constant.
    """
    target_area = demand * col("weight")
    num_segments = size("knots") - 1
    segment = (
        least(size(F.filter("areas", lambda area: area < target_area)), num_segments)
        - 1
    )
    residual = (target_area - get("areas", segment)) * num_segments
    start_weight = get("knots", segment)
    end_weight = get("knots", segment + 1)
    root = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * residual,
            lit(0.0),
        )
    )
    return (segment + 2 * residual / (start_weight + root)) / num_segments

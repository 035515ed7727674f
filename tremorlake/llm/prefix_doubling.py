"""Distributed suffix array construction by prefix doubling, with LCP array and repeat detection.

The input has one row per symbol: its offset `at` in the concatenation of all sequences, the `end`
offset of its sequence, and the symbol itself in one or more integer columns. A suffix stops at the
end of its sequence.
"""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tremorlake.llm.sorting import SortedScan
from tremorlake.workspace import ScratchTables

SUFFIXES_PER_BLOCK = 1 << 14

_BLOCKS_PER_MERGE = 256
_INTERVAL_COLUMNS = ("position", "at", "lcp", "source")


def build_suffix_array(
    symbols: DataFrame, keys: Sequence[str], scratch: ScratchTables
) -> DataFrame:
    """Return each suffix's offset `at`, sorted `position`, and `lcp` with the preceding suffix.

    Ties are broken by offset. The number of passes is logarithmic in the length of the longest
    sequence, and fully sorted sequences are excluded from later passes.
    """
    ranking_scan = SortedScan(
        order=[*keys, "at"], keep=["at", "end"], firsts={"rank": keys}
    )
    initial_ranks = ranking_scan.run(symbols.select("at", "end", *keys), scratch)
    max_length = symbols.agg(F.max(col("end") - col("at"))).first()[0] or 0
    passes = [initial_ranks.select("at", "end", "rank", lit(0).alias("parted"))]
    prefix_length = 1
    while prefix_length < max_length:
        passes.append(_double_prefix_ranks(passes[-1], prefix_length, scratch))
        prefix_length *= 2

    # `rank` and `parted` never decrease, so their maxima are the values from the last pass.
    ranks = (
        reduce(DataFrame.unionByName, passes)
        .groupBy("at", "end")
        .agg(F.max("rank").alias("rank"), F.max("parted").alias("parted"))
    )
    lag_columns = {"above": "at", "above_end": "end"}
    sorted_suffixes = SortedScan(
        ["rank", "at"], keep=ranks.columns, previous=lag_columns
    ).run(ranks, scratch)
    return _with_lcp(
        sorted_suffixes, symbols.select("at", struct(*keys).alias("symbol")), scratch
    )


def find_longest_previous_factors(
    suffixes: DataFrame, scratch: ScratchTables, block: int = SUFFIXES_PER_BLOCK
) -> DataFrame:
    """Find the `length` and `source` offset of each suffix's longest prefix that occurs earlier.

    An LCP interval is a range of the suffix array whose suffixes share a prefix. Intervals are
    merged bottom-up: each keeps its earliest suffix and reports the others as matches of that
    prefix length. Each block of the array resolves the intervals it fully contains, and passes one
    suffix per open interval to a much larger block in the next round.
    """
    remaining = scratch.write(suffixes)
    num_suffixes, factors = remaining.count(), []
    schema = ", ".join(f"{name} long" for name in _INTERVAL_COLUMNS)
    while True:
        merge_intervals = partial(_merge_lcp_intervals, is_whole=block >= num_suffixes)
        blocks = remaining.select("position", "at", "lcp").groupBy(
            expr(f"position DIV {block}")
        )
        merged = scratch.write(
            blocks.applyInArrow(lambda table: merge_intervals(table), schema)
        )
        factors.append(
            merged.filter(col("source").isNotNull()).select("at", "lcp", "source")
        )
        if block >= num_suffixes:
            return reduce(DataFrame.union, factors).toDF("at", "length", "source")
        remaining = merged.filter(col("source").isNull())
        block *= _BLOCKS_PER_MERGE


def _double_prefix_ranks(
    ranked: DataFrame, prefix_length: int, scratch: ScratchTables
) -> DataFrame:
    """Refine ranks over the first `prefix_length` symbols into ranks over twice as many.

    A rank is the position of the first suffix with the same prefix. Splitting a group therefore
    does not affect ranks outside it, and sequences shorter than `prefix_length` can be skipped.
    `parted` is the last prefix length at which a group still matched the preceding group.
    """
    sequence_window = Window.partitionBy("end").orderBy("at")
    rank_pairs = (
        ranked.withColumn(
            "onward", lead("rank", prefix_length, -1).over(sequence_window)
        )
        .withColumn("start", first("at").over(sequence_window))
        .filter(col("end") - col("start") >= prefix_length)
        .drop("start")
    )
    group_keys = {"old": ["rank"], "new": ["rank", "onward"]}
    scan = SortedScan(
        order=["rank", "onward", "at"], keep=ranked.columns, firsts=group_keys
    )
    rank_delta = col("new") - col("old")
    min_lcp = when(rank_delta > 0, prefix_length).otherwise(col("parted"))
    return scan.run(rank_pairs, scratch).select(
        "at", "end", (col("rank") + rank_delta).alias("rank"), min_lcp.alias("parted")
    )


def _with_lcp(
    sorted_suffixes: DataFrame, symbols: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Compute the longest common prefix (LCP) of each suffix and its predecessor, `above`.

    The LCP is between `parted` and twice that length. If the next suffix in the sequence has
    `above + 1` as its predecessor, both matches end at the same offset, so only the last suffix of
    such a chain is compared.
    """
    start, min_lcp = col("at"), col("parted")
    reverse_window = Window.partitionBy("end").orderBy(desc("at"))
    known_stop = when(col("position") > col("rank"), col("end")).when(
        min_lcp < 2, start + min_lcp
    )
    is_chained = lag("above").over(reverse_window).eqNullSafe(col("above") + 1)
    max_lcp = least(
        2 * min_lcp - 1, col("end") - start, col("above_end") - col("above")
    )
    with_bounds = scratch.write(
        sorted_suffixes.withColumn("stop", known_stop).withColumn(
            "most", when(col("stop").isNull() & ~is_chained, max_lcp)
        )
    )
    mismatches = (
        with_bounds.filter(col("most") > min_lcp)
        .withColumn("offset", explode(sequence(min_lcp, col("most") - 1)))
        .select(
            "at", (start + col("offset")).alias("own"), expr("above + offset AS other")
        )
        .join(symbols.toDF("own", "own_symbol"), "own")
        .join(symbols.toDF("other", "other_symbol"), "other")
        .filter(col("own_symbol") != col("other_symbol"))
        .groupBy("at")
        .agg(F.min("own").alias("mismatch"))
    )
    stop = last(coalesce("stop", "mismatch", start + col("most")), ignorenulls=True)
    return with_bounds.join(mismatches, "at", "left").select(
        "position", "at", (stop.over(reverse_window) - start).alias("lcp")
    )


def _merge_lcp_intervals(block: pa.Table, is_whole: bool) -> pa.Table:
    """Merge adjacent suffixes whose LCP is a local maximum, keeping the earlier offset."""
    rows = list(zip(*block.sort_by("position").to_pydict().values()))
    if is_whole:
        rows.append((None, None, 0))
    open_intervals, factors = [], []
    for position, offset, lcp in rows:
        while (
            len(open_intervals) > 1
            and open_intervals[-2][2] <= open_intervals[-1][2] >= lcp
        ):
            _, inner_offset, inner_lcp, _ = open_intervals.pop()
            earlier, later = sorted((inner_offset, open_intervals[-1][1]))
            open_intervals[-1][1] = earlier
            if inner_lcp:
                factors.append((None, later, inner_lcp, earlier))
        open_intervals.append([position, offset, lcp, None])
    columns = (
        pa.array(column, pa.int64()) for column in zip(*open_intervals, *factors)
    )
    return pa.table(list(columns), list(_INTERVAL_COLUMNS))

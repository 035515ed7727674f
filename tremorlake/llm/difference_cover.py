"""Distributed suffix sorting of multiple sequences using the difference cover modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", JACM 2006, and
Kulla and Sanders, "Scalable parallel suffix array construction", 2007. The suffixes at positions 1
and 2 modulo 3 form the sample. Their leading triples are sorted and given lexicographic names, and
the resulting reduced sequence is sorted recursively. Any non-sample suffix can then be compared
with a sample suffix in two or three steps.

Each symbol is a row (`sequence`, `at`, `symbol`). Positions may be missing, and a suffix ends at the
first gap. Rows keep their `at` during the recursion, while the stride triples at each level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lead, lit, when

from tremorlake.llm.sorting import SortedScan
from tremorlake.workspace import ScratchTables

POSITION_COLUMNS = ("sequence", "at")

_END_SENTINEL = -(1 << 63)
_TRIPLE_COLUMNS = ("symbol", "second", "third")


def rank_suffixes(symbols: DataFrame, depth: int, scratch: ScratchTables) -> DataFrame:
    """Assign each position a `rank` that orders suffixes by at least their first `depth` symbols.

    Suffixes with the same first `depth` symbols may be ranked in any order, or tie.
    """
    partial_ranks = _compute_partial_ranks(symbols, depth, 1, scratch)
    return (
        partial_ranks.repartition("sequence")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.sum("rank").alias("rank"))
    )


def _compute_partial_ranks(
    symbols: DataFrame, depth: int, stride: int, scratch: ScratchTables
) -> DataFrame:
    """Return one or two rows per position, whose `rank` values sum to its final rank."""
    triples = symbols.repartition("sequence").withColumns(
        {
            "second": _lead_or_sentinel("symbol", 1, stride),
            "third": _lead_or_sentinel("symbol", 2, stride),
        }
    )
    rank_scan = SortedScan(
        order=[*_TRIPLE_COLUMNS, *POSITION_COLUMNS],
        keep=POSITION_COLUMNS,
        firsts={"rank": _TRIPLE_COLUMNS},
    )
    if depth <= 3:
        return rank_scan.run(triples, scratch)

    with ScratchTables(symbols.sparkSession) as local_scratch:
        ranked_triples = rank_scan.run(
            triples.filter(_residue(stride) != 0), local_scratch
        )
        reduced_symbols = ranked_triples.select(
            *POSITION_COLUMNS, col("rank").alias("symbol")
        )
        sample_ranks = _compute_partial_ranks(
            reduced_symbols, -(-depth // 3), 3 * stride, local_scratch
        )
        ranked_symbols = (
            symbols.unionByName(sample_ranks, allowMissingColumns=True)
            .repartition("sequence")
            .groupBy(*POSITION_COLUMNS)
            .agg(F.max("symbol").alias("symbol"), F.sum("rank").alias("rank"))
        )
        return _merge_suffixes(ranked_symbols, stride, scratch)


def _merge_suffixes(
    ranked_symbols: DataFrame, stride: int, scratch: ScratchTables
) -> DataFrame:
    """Merge the residue-0 suffixes with the sample suffixes, whose `rank` is within the sample.

    The merge is a single sort over two halves. Half 1 holds residues 0 and 1, which reach a sample
    position after one symbol. Half 2 holds residues 0 and 2, which reach one after two. The final
    rank comes from counting the preceding rows of the other residue in each half.
    """
    residue = col("residue")
    in_first_half = col("half") == 1
    halves = when(residue == 0, lit([1, 2])).otherwise(array(residue))
    merge_rows = (
        ranked_symbols.withColumns(
            {
                "residue": _residue(stride),
                "next_symbol": _lead_or_sentinel("symbol", 1, stride),
                "next_rank": _lead_or_sentinel("rank", 1, stride),
                "rank_after": _lead_or_sentinel("rank", 2, stride),
            }
        )
        .withColumn("half", explode(halves))
        .select(
            *POSITION_COLUMNS,
            "half",
            "rank",
            "symbol",
            when(in_first_half, col("next_rank"))
            .otherwise(col("next_symbol"))
            .alias("second"),
            when(in_first_half, 0).otherwise(col("rank_after")).alias("third"),
            *(
                (in_first_half & (residue == value)).alias(f"first_{value}")
                for value in (0, 1)
            ),
            *(
                (~in_first_half & (residue == value)).alias(f"second_{value}")
                for value in (0, 2)
            ),
        )
    )
    flag_columns = ("first_0", "first_1", "second_0", "second_2")
    merge_scan = SortedScan(
        order=[*_TRIPLE_COLUMNS, *POSITION_COLUMNS, "half"],
        keep=[*POSITION_COLUMNS, "half", "rank"],
        counts={column: column for column in flag_columns},
    )
    preceding_nonsample = when(in_first_half, col("first_0")).otherwise(col("second_0"))
    nonsample_partial_rank = when(
        in_first_half, col("first_0") + col("first_1")
    ).otherwise(col("second_2"))
    rank = coalesce(col("rank") + preceding_nonsample, nonsample_partial_rank)
    return merge_scan.run(merge_rows, scratch).select(
        *POSITION_COLUMNS, rank.alias("rank")
    )


def _residue(stride: int) -> Column:
    return expr(f"CAST(at DIV {stride} % 3 AS INT)")


def _lead_or_sentinel(column: str, offset: int, stride: int) -> Column:
    """Return the value `offset` strides ahead, or a sentinel that sorts first if the suffix ends."""
    stride_window = Window.partitionBy("sequence", col("at") % stride).orderBy("at")
    is_contiguous = (
        lead("at", offset).over(stride_window) == col("at") + offset * stride
    )
    return coalesce(
        when(is_contiguous, lead(column, offset).over(stride_window)),
        lit(_END_SENTINEL),
    )

"""Exact deduplication of long substrings using a distributed suffix array.

1. Parse each text into phrases (`phrases`). A unique phrase cannot be part of a duplicate.
2. Sort the suffixes of the remaining phrase runs using a difference cover (`difference_cover`).
3. Find duplicate phrase runs from the longest common prefixes (LCP) of adjacent suffixes.
4. Duplicates can start and end mid-phrase, so check each window that extends beyond a run to find
   the exact byte boundaries.

Phrases are compared as sequences of 64-bit hashes, and windows by 128-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tremorlake.llm.difference_cover import POSITION_COLUMNS, rank_suffixes
from tremorlake.llm.documents import (
    DOC_KEY_COLUMNS,
    complement_spans,
    select_with_doc_key,
    join_findings,
)
from tremorlake.llm.phrases import (
    PERIODIC_SYMBOL,
    UNDECIDED,
    WITNESS,
    PhraseParse,
    PhraseParser,
    Segments,
)
from tremorlake.llm.sorting import SortedScan, short_lived_shuffles
from tremorlake.llm.texts import map_texts, concat_ranges, utf8
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import ScratchTables, materialize

WINDOW_BYTES = 400

_INT = pa.int32()
_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_PARSE = pa.struct(
    [("cuts", _INTS), ("pickers", _INTS), ("symbols", _LONGS), ("reaches", _INTS)]
)
_SEGMENTS = pa.struct([(name, _LONGS) for name in Segments._fields])
_CLASSIFIED_WINDOWS = pa.struct([("bounds", _LONGS), ("segments", _SEGMENTS)])
_SPANS = pa.list_(pa.struct([("start", _INT), ("stop", _INT)]))
_WINDOWS_PER_BATCH = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`, returning one row per row of `docs`.

    Returns:
        A DataFrame with `doc_id`, `n_bytes` (input size), `spans` (removed ranges), `kept`
        (remaining bytes) and `text` (`kept` decoded as UTF-8). Partial characters left at span
        boundaries become U+FFFD in `text`. Null or empty input yields no spans and an empty `text`.
    """
    texts = docs.select("doc_id", "text")
    text_bytes = utf8("row.text")
    spans = coalesce("spans", array().cast(from_arrow_type(_SPANS)))
    retained_substrings = transform(
        complement_spans(col("spans"), length("data")),
        lambda gap: substring("data", gap["start"] + 1, gap["size"]).cast("string"),
    )
    return (
        join_findings(texts, find_duplicate_spans(texts, window))
        .select("row.doc_id", text_bytes.alias("data"), spans.alias("spans"))
        .withColumn("kept", array_join(retained_substrings, ""))
        .select(
            "doc_id",
            length("data").cast("long").alias("n_bytes"),
            "spans",
            col("kept").cast("binary"),
            make_valid_utf8("kept").alias("text"),
        )
    )


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Return the key and `spans` (`start`, `stop`) of each document with duplicate substrings.

    A span is a maximal range of UTF-8 bytes covered by substrings of `window` bytes that also occur
    elsewhere, in the same document or another. All occurrences are reported, including the first,
    and they may overlap. Substrings never cross documents. Duplicate rows count as occurrences too.
    """
    spark = docs.sparkSession
    parser = PhraseParser(window)
    texts = docs.select("doc_id", "text").where(octet_length("text") >= window)

    def meets_min_length(match: Column) -> Column:
        match_length = get("cuts", match["at"] + match["shared"]) - get(
            "cuts", match["at"]
        )
        return match_length >= parser.shortest_core

    with short_lived_shuffles(spark), ScratchTables(spark) as scratch:
        parsed_docs = scratch.write(
            select_with_doc_key(
                texts, map_texts("text", parser.parse, _PARSE).alias("parse")
            ).select(
                monotonically_increasing_id().alias("sequence"),
                *DOC_KEY_COLUMNS,
                "parse.*",
            )
        )
        classify = partial(_classify_windows, parser)
        columns = [
            *_PARSE.names,
            "matches.at",
            "matches.shared",
            "matches.shared_above",
        ]
        classified_windows = scratch.write(
            parsed_docs.join(
                _adjacent_matches(parsed_docs, scratch), "sequence", "left"
            )
            .where(
                exists("matches", meets_min_length)
                | array_contains("symbols", PERIODIC_SYMBOL)
            )
            .select(
                "sequence",
                *DOC_KEY_COLUMNS,
                _map_lists(classify, columns, _CLASSIFIED_WINDOWS).alias("judged"),
            )
            .select("sequence", *DOC_KEY_COLUMNS, "judged.*")
            .where(size("bounds") > 0)
        )
        scratch.clear(keep_last=1)

        candidates = scratch.write(
            _join_segments_to_texts(texts, _candidate_segments(classified_windows))
        )
        spans = _map_lists(parser.spans, ["bounds", "unique"], _SPANS)
        return materialize(
            classified_windows.join(
                _find_unique_windows(candidates, window), "sequence", "left"
            )
            .select(*DOC_KEY_COLUMNS, spans.alias("spans"))
            .where(size("spans") > 0)
            .distinct()
        )


def _adjacent_matches(parsed_docs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Collect the common-prefix `matches` between adjacent sorted suffixes for each `sequence`."""
    with ScratchTables(parsed_docs.sparkSession) as local_scratch:
        phrases = parsed_docs.select(
            "sequence", posexplode("symbols").alias("at", "symbol")
        )
        phrases = phrases.where(col("symbol") != PERIODIC_SYMBOL)
        symbol_counts = phrases.groupBy("symbol").agg(count("*").alias("size"))
        symbol_counts = local_scratch.write(symbol_counts.where(col("size") > 1))
        duplicate_symbols = symbol_counts.select("symbol").hint("shuffle_hash")
        duplicate_phrases = local_scratch.write(
            salted_join(
                phrases, duplicate_symbols, ["symbol"], "left_semi", sizes=symbol_counts
            )
        )

        max_prefix_length = parsed_docs.agg(F.max(array_max("reaches"))).first()[0] or 0
        ranks = collect_list(struct("at", "rank")).alias("ranks")
        suffix_ranks = (
            rank_suffixes(duplicate_phrases, max_prefix_length, local_scratch)
            .groupBy("sequence")
            .agg(ranks)
        )
        prefix = F.slice("symbols", col("at") + 1, get("reaches", "at"))
        suffixes = (
            parsed_docs.join(suffix_ranks.hint("shuffle_hash"), "sequence")
            .select("sequence", "symbols", "reaches", inline("ranks"))
            .select("rank", *POSITION_COLUMNS, prefix.alias("prefix"))
        )
        lag_columns = {f"{name}_above": name for name in (*POSITION_COLUMNS, "prefix")}
        scan = SortedScan(
            order=["rank", *POSITION_COLUMNS],
            keep=[*POSITION_COLUMNS, "prefix"],
            previous=lag_columns,
        )
        adjacent_suffixes = scan.run(suffixes, scratch)

    symbols_equal = zip_with(
        "prefix", "prefix_above", lambda current, previous: current.eqNullSafe(previous)
    )
    lcp_length = (array_position(array_append(symbols_equal, False), False) - 1).cast(
        "int"
    )
    suffix_pair = array(
        struct(*POSITION_COLUMNS, col("common").alias("above")),
        struct(
            *(col(f"{name}_above").alias(name) for name in POSITION_COLUMNS),
            lit(0).alias("above"),
        ),
    )
    return scratch.write(
        adjacent_suffixes.withColumn("common", explode(array(lcp_length)))
        .where(col("common") > 0)
        .select(inline(suffix_pair), "common")
        .repartition("sequence")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.max("common").alias("shared"), F.max("above").alias("shared_above"))
        .groupBy("sequence")
        .agg(collect_list(struct("at", "shared", "shared_above")).alias("matches"))
    )


def _classify_windows(phrasing: PhraseParser, *lists: np.ndarray) -> tuple:
    return phrasing.judge(PhraseParse(*lists[:4]), *lists[4:])


def _candidate_segments(classified_windows: DataFrame) -> DataFrame:
    """Return all `UNDECIDED` segments and the `WITNESS` segments anchored on the same phrases."""
    fields = (col("segments")[name].alias(name) for name in Segments._fields)
    segments = classified_windows.select(
        "sequence", *DOC_KEY_COLUMNS, inline(arrays_zip(*fields))
    )
    undecided_segments = segments.where(col("kind") == UNDECIDED)
    phrase_boundary = col("cut")
    offset_ranges = undecided_segments.groupBy("symbol").agg(
        F.min(col("start") - phrase_boundary).alias("lowest"),
        F.max(col("stop") - phrase_boundary).alias("highest"),
    )
    witness_segments = (
        salted_join(segments.where(col("kind") == WITNESS), offset_ranges, ["symbol"])
        .withColumn("start", greatest("start", phrase_boundary + col("lowest")))
        .withColumn("stop", least("stop", phrase_boundary + col("highest")))
        .where(col("start") < col("stop"))
    )
    return undecided_segments.union(
        witness_segments.select(*undecided_segments.columns)
    )


def _join_segments_to_texts(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Group `segments` by document and join them to the document's UTF-8 bytes."""
    segments_by_doc = segments.groupBy(*DOC_KEY_COLUMNS).agg(
        F.min("sequence").alias("sequence"),
        collect_set(struct("kind", "start", "stop")).alias("segments"),
    )
    text_bytes = utf8("row.text").alias("data")
    return join_findings(texts, segments_by_doc, "inner").select(
        "sequence", text_bytes, "segments"
    )


def _find_unique_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Collect the start offsets of undecided windows that occur once as `unique`, per `sequence`."""
    window_hashes = candidates.mapInArrow(
        partial(_hash_windows, window=window),
        "high long, low long, sequence long, start int, copies int",
    )
    return (
        window_hashes.groupBy("high", "low")
        .agg(
            *(F.max(name).alias(name) for name in ("sequence", "start")),
            F.sum("copies"),
        )
        .where(col("sum(copies)") == 1)
        .repartition("sequence")
        .groupBy("sequence")
        .agg(collect_list("start").alias("unique"))
    )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    segments, digests = [], []
    for batch in batches:
        for row in zip(*batch.columns):
            sequence_id, text_bytes, doc_segments = (value.as_py() for value in row)
            for kind, start, stop in map(dict.values, doc_segments):
                segments.append(
                    (sequence_id, start, stop - start, 2 if kind == WITNESS else 1)
                )
                windows = (
                    text_bytes[offset : offset + window]
                    for offset in range(start, stop)
                )
                digests.extend(map(xxhash.xxh3_128_digest, windows))
            if len(digests) >= _WINDOWS_PER_BATCH:
                yield _build_window_batch(segments, digests)
                segments, digests = [], []
    if segments:
        yield _build_window_batch(segments, digests)


def _build_window_batch(segments: list[tuple], digests: list[bytes]) -> pa.RecordBatch:
    sequence_ids, starts, sizes, copies = np.array(segments).T
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    return pa.record_batch(
        {
            "high": digest_halves[::2],
            "low": digest_halves[1::2],
            "sequence": np.repeat(sequence_ids, sizes),
            "start": concat_ranges(starts, sizes).astype(np.int32),
            "copies": np.repeat(copies, sizes).astype(np.int32),
        }
    )


def _map_lists(func: Callable, columns: list[str], return_type: pa.DataType) -> Column:
    """Apply `func` row by row to integer array columns, treating null arrays as empty."""

    @arrow_udf(from_arrow_type(return_type))
    def apply(*lists: pa.Array) -> pa.Array:
        end_offsets = (
            np.cumsum(column.value_lengths().fill_null(0)) for column in lists
        )
        row_arrays = (
            np.split(column.flatten().to_numpy(), ends)[:-1]
            for column, ends in zip(lists, end_offsets)
        )
        return pa.array(list(map(func, *row_arrays)), return_type)

    return apply.asNondeterministic()(*columns)

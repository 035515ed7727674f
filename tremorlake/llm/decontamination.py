"""Detect benchmark contamination in a training corpus using per-shard suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard and
binary-searches it for every suffix of every benchmark item. Document text is never shuffled. The
benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from tremorlake.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    exclude_documents,
)
from tremorlake.llm.texts import (
    Words,
    build_byte_table,
    chunk_texts,
    map_chunks,
    concat_ranges,
    utf8,
)
from tremorlake.llm.word_index import Matches, search, build_suffix_array
from tremorlake.operators.ordered import ordered_scan
from tremorlake.workspace import materialize, staged

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_WORD_BYTES = build_byte_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_OCCURRENCES_PER_CHUNK = 1 << 20
_MATCH_TYPE = pa.struct(
    [
        ("doc_word", pa.int64()),
        ("words", pa.int64()),
        ("item_id", pa.string()),
        ("item_word", pa.int64()),
        ("start_byte", pa.int64()),
        ("stop_byte", pa.int64()),
    ]
)
_CONTAMINATION_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per row of `docs`, with the benchmark passages it contains.

    `benchmark` has `item_id` and `text` columns. A match must span at least `window` words or an
    entire shorter item. Null and empty texts have no words and never match. Items that share an id
    count as one. Matches for an item with a null id are counted, but it is not listed in `items`.

    Returns:
        The document key; `n_words`; `matches`, all maximal matches, each with its position in the
        document (`doc_word`, `start_byte`, `stop_byte`), its length in `words` and its position in
        the item (`item_id`, `item_word`); `n_hit`, the number of words covered by any match; and
        `items`, the sorted ids of the matched items as strings.
    """
    block_results = []
    for block in _broadcast_blocks(benchmark, block_bytes):
        search_shard = partial(_find_shard_contamination, block=block, window=window)
        contamination = map_chunks(
            "text", search_shard, _CONTAMINATION_TYPE, SHARD_BYTES
        )
        block_results.append(
            select_with_doc_key(docs, contamination.alias("found")).select(
                *DOC_KEY_COLUMNS, "found.*"
            )
        )
    matches = col("matches")
    return (
        reduce(DataFrame.union, block_results)
        .groupBy(*DOC_KEY_COLUMNS, "n_words")
        .agg(
            sort_array(flatten(collect_set("matches"))).alias("matches"),
            (count("*") / len(block_results)).cast("int").alias("rows"),
        )
        .withColumn("row", explode(F.sequence(lit(1), "rows")))
        .select(
            *DOC_KEY_COLUMNS,
            "n_words",
            matches,
            _count_matched_words(matches).alias("n_hit"),
            sort_array(array_distinct(array_compact(matches["item_id"]))).alias(
                "items"
            ),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` reports no matches."""
    contaminated = find_contamination(docs, benchmark, window).filter(
        size("matches") > 0
    )
    return exclude_documents(
        docs, materialize(contaminated.select(*DOC_KEY_COLUMNS).distinct())
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest match across all shards for each item suffix (`item_id`, `item_word`).

    `words` is the match length, which has no minimum. `doc_id` and `doc_word` locate one
    occurrence. Suffixes whose first word appears in no document are omitted.
    """
    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
    schema = "item_id string, item_word long, words long, doc_id long, doc_word long"
    block_results = (
        texts.mapInArrow(partial(_find_longest_in_partition, block=block), schema)
        for block in _broadcast_blocks(benchmark, block_bytes)
    )
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("item_id", "item_word")
        .agg(F.max(struct("words", "doc_id", "doc_word")).alias("best"))
        .select("item_id", "item_word", "best.*")
    )


@dataclass(frozen=True)
class _Sequence:
    """Texts encoded as a flat array of token ids, with a zero separator after each text."""

    numbers: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "_Sequence":
        """Encode `words` as token ids. Out-of-vocabulary words cannot match, so they map to zero."""
        token_ids = (
            pc.index_in(words.strings(), value_set=vocabulary).fill_null(-1).to_numpy()
            + 1
        )
        return cls(
            np.insert(token_ids, words.firsts[1:], 0),
            words.firsts + range(len(words.firsts)),
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each position."""
        text_idx = np.searchsorted(self.firsts, positions, "right") - 1
        return text_idx, positions - self.firsts[text_idx]


@dataclass(frozen=True)
class _Items:
    ids: pa.Array
    vocabulary: pa.Array
    sequence: _Sequence

    @classmethod
    def of(cls, items: pa.Table) -> "_Items":
        words = _tokenize(items["text"].to_pylist())
        vocabulary = words.strings().unique()
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            _Sequence.of(words, vocabulary),
        )


def _tokenize(texts: list[bytes]) -> Words:
    return Words.of([text.lower() for text in texts], _WORD_BYTES)


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> list[Broadcast]:
    """Broadcast the benchmark in blocks that exceed `block_bytes` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string"), utf8("text").alias("text"), lit(0).alias("all")
    )
    item_bytes = length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    with_offsets = ordered_scan(
        items, ["all"], ["item_id", "text"], running={"stop": item_bytes}
    )
    block = floor((col("stop") - item_bytes) / block_bytes).alias("block")
    sc = benchmark.sparkSession.sparkContext
    with staged(with_offsets.select("item_id", "text", block)) as items:
        block_ids = [
            row.block for row in items.select("block").distinct().collect()
        ] or [0]
        tables = (
            items.filter(col("block") == block_id).toArrow() for block_id in block_ids
        )
        return [sc.broadcast(table) for table in tables]


def _find_shard_contamination(
    texts: list[bytes], block: Broadcast, window: int
) -> pa.StructArray:
    items = _Items.of(block.value)
    words = _tokenize(texts)
    shard = _Sequence.of(words, items.vocabulary)
    maximal_matches = _find_maximal_matches(
        shard.numbers, items.sequence.numbers, window
    )
    shard_pos, query_pos, lengths = maximal_matches[:, np.argsort(maximal_matches[0])]

    doc_idx, doc_word = shard.locate(shard_pos)
    item_idx, item_word = items.sequence.locate(query_pos)
    word_idx = words.firsts[doc_idx] + doc_word
    doc_offset = words.text_starts[doc_idx]
    start_byte = words.starts[word_idx] - doc_offset
    stop_byte = words.stops[word_idx + lengths - 1] - doc_offset
    matches = pa.StructArray.from_arrays(
        [doc_word, lengths, items.ids.take(item_idx), item_word, start_byte, stop_byte],
        _MATCH_TYPE.names,
    )
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(np.int32)
    matches_by_doc = pa.ListArray.from_arrays(offsets, matches)
    return pa.StructArray.from_arrays(
        [words.counts(), matches_by_doc], _CONTAMINATION_TYPE.names
    )


def _find_maximal_matches(
    shard: np.ndarray, queries: np.ndarray, window: int
) -> np.ndarray:
    """Return maximal matches as a (3, n) array of shard positions, query positions and lengths."""
    suffix_array = build_suffix_array(shard)
    match_chunks = [np.zeros((3, 0), np.int64)]
    for matches in search(shard, suffix_array, queries):
        is_item_start = queries[matches.query - 1] == 0
        is_full_item = is_item_start & (queries[matches.query + matches.words] == 0)
        for query_pos, suffix_idx in _iter_occurrences(
            matches, is_full_item | (matches.words >= window)
        ):
            shard_pos = suffix_array[suffix_idx]
            prev_token = queries[query_pos - 1]
            is_left_maximal = (prev_token == 0) | (prev_token != shard[shard_pos - 1])
            lengths = np.full(len(query_pos), matches.words)
            match_chunks.append(
                np.stack([shard_pos, query_pos, lengths])[:, is_left_maximal]
            )
    return np.hstack(match_chunks)


def _iter_occurrences(
    matches: Matches, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the selected intervals into (query position, suffix index) pairs, in bounded chunks."""
    if not mask.any():
        return
    query_pos = matches.query[mask]
    starts = matches.first[mask]
    sizes = matches.stop[mask] - starts
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes) // _OCCURRENCES_PER_CHUNK)) + 1
    )
    for chunk in np.split(np.arange(len(query_pos)), split_points):
        yield np.repeat(query_pos[chunk], sizes[chunk]), concat_ranges(
            starts[chunk], sizes[chunk]
        )


def _find_longest_in_partition(
    batches: Iterable[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield matches longer than any found for the same suffix in the partition's earlier shards."""
    items = _Items.of(block.value)
    queries = items.sequence.numbers
    max_lengths = np.zeros(len(queries), np.int64)
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in chunk_texts(batch["text"], SHARD_BYTES):
            shard = _Sequence.of(_tokenize(texts), items.vocabulary)
            suffix_array = build_suffix_array(shard.numbers)
            lengths, shard_pos = np.zeros((2, len(queries)), np.int64)
            for matches in search(shard.numbers, suffix_array, queries):
                lengths[matches.query] = matches.words
                shard_pos[matches.query] = suffix_array[matches.first]

            improved_idx = np.flatnonzero(lengths > max_lengths)
            max_lengths[improved_idx] = lengths[improved_idx]
            item_idx, item_word = items.sequence.locate(improved_idx)
            doc_idx, doc_word = shard.locate(shard_pos[improved_idx])
            yield pa.record_batch(
                [
                    items.ids.take(item_idx),
                    item_word,
                    lengths[improved_idx],
                    doc_ids.take(doc_idx),
                    doc_word,
                ],
                ["item_id", "item_word", "words", "doc_id", "doc_word"],
            )
            doc_ids = doc_ids[len(texts) :]


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def merge_match(acc: Column, match: Column) -> Column:
        stop = greatest(acc["stop"], match["doc_word"] + match["words"])
        newly_covered = stop - greatest(acc["stop"], match["doc_word"])
        return struct(stop.alias("stop"), (acc["hit"] + newly_covered).alias("hit"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("stop"), zero.alias("hit")), merge_match
    )["hit"]

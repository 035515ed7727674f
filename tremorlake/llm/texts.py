"""Vectorized work on texts inside tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from tremorlake.functions import ColumnOrName, as_column

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Every text counts as this many bytes more, which bounds the number of texts in a chunk.
_BYTES_PER_TEXT = 256


def utf8(text: ColumnOrName) -> Column:
    """The bytes of a text; null has none."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Whole texts in order, in lists that exceed `chunk_bytes` by one text at most."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_TEXT
    _, firsts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True, return_counts=True
    )
    for first, count in zip(firsts, counts):
        yield texts.slice(first, count).to_pylist()


def map_chunks(
    text: ColumnOrName,
    function: Callable[[list[bytes]], object],
    result: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """The column that `function` gives, which takes some texts and returns a value for each."""

    @arrow_udf(from_arrow_type(result))
    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(function(chunk), result)
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        return pa.chunked_array(parts, result).combine_chunks()

    # Marked so that the optimizer does not copy the costly call into each filter that reads it.
    return apply.asNondeterministic()(utf8(text))


def map_texts(
    text: ColumnOrName, function: Callable[[bytes], object], result: pa.DataType
) -> Column:
    """Like `map_chunks`, for a function of one text."""
    return map_chunks(text, lambda texts: list(map(function, texts)), result)


def build_byte_table(members: bytes, negated: bool = False) -> bytes:
    """A table for `bytes.translate` that turns members into 1 and all other bytes into 0."""
    return bytes((byte in members) != negated for byte in range(256))


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Which of the positions below `length` lie in one of the half-open ranges."""
    starts = starts.clip(0, length)
    stops = stops.clip(0, length)
    real = starts < stops
    opened = np.bincount(starts[real], minlength=length + 1)
    return (
        np.cumsum(opened - np.bincount(stops[real], minlength=length + 1))[:length] > 0
    )


NOT_SPACE = build_byte_table(WHITE_SPACE, negated=True)


@dataclass(frozen=True)
class Words:
    """The words of several texts, which lie in `data` with a line break after each.

    Attributes:
        starts, stops: Where each word lies in `data`.
        text_starts: Where each text begins in `data`.
        firsts: The number of each text's first word, and at the end the number of all words.
    """

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    text_starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], word_bytes: bytes = NOT_SPACE) -> "Words":
        data = b"\n".join([*texts, b""])
        edges = np.flatnonzero(np.diff(byte_mask(data, word_bytes), prepend=False))
        starts = edges[::2].copy()
        stops = edges[1::2].copy()
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(data, starts, stops, bounds[:-1], np.searchsorted(starts, bounds))

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.text_starts)), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum a value per word over each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.firsts])

    def strings(self) -> pa.Array:
        edges = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Small numbers that are equal exactly where the values are."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)

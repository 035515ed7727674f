"""Compute character, word and line metrics in a single pass over the text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tremorlake.functions import ColumnOrName
from tremorlake.llm.texts import (
    WHITE_SPACE,
    Words,
    byte_mask,
    build_byte_table,
    coverage_mask,
    map_chunks,
    factorize,
)

# Words are delimited by ASCII whitespace, and lines by line feeds.
TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of eight words that occur twice or more",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letters": "ASCII letters and all code points beyond ASCII",
    "n_capitals": "the letters A to Z",
    "n_digits": "the digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_letter_words": "words with a letter",
    "n_distinct_words": "different words",
    "n_echo_words": "words that equal the word before",
    "n_top_word": "occurrences of the most frequent word",
}

_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LETTERS = build_byte_table(string.ascii_letters.encode() + _UTF8_LEAD_BYTES)
_COUNTED_BYTES = {
    "word_chars": build_byte_table(
        WHITE_SPACE + _UTF8_CONTINUATION_BYTES, negated=True
    ),
    "n_symbols": build_byte_table(b"#*$%&|<>"),
    "n_letters": _LETTERS,
    "n_capitals": build_byte_table(string.ascii_uppercase.encode()),
    "n_digits": build_byte_table(string.digits.encode()),
    "n_exclamations": build_byte_table(b"!"),
}
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of all `TEXT_METRICS`. Every metric is zero for null or empty text."""
    return map_chunks(
        text,
        _compute_batch_metrics,
        pa.struct([(name, pa.int64()) for name in TEXT_METRICS]),
    )


def _compute_batch_metrics(texts: list[bytes]) -> pa.StructArray:
    words = Words.of(texts)
    counts = _character_counts(words) | _word_counts(words) | _line_counts(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in TEXT_METRICS], list(TEXT_METRICS)
    )


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    return {
        name: np.add.reduceat(
            byte_mask(words.data, table), words.text_starts, dtype=np.int32
        )
        for name, table in _COUNTED_BYTES.items()
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    text_idx = words.owners()
    # Each distinct (word, text) pair gets its own token id, assigned in order of first appearance.
    token_ids = factorize(factorize(words.strings()) * len(words.firsts) + text_idx)
    frequency = np.bincount(token_ids)[token_ids]
    max_frequency = np.zeros(len(words.text_starts), np.int64)
    np.maximum.at(max_frequency, text_idx, frequency)
    has_letter = np.logical_or.reduceat(byte_mask(words.data, _LETTERS), words.starts)
    return {
        "n_words": words.counts(),
        "n_repeat_words": words.totals(_in_repeated_windows(token_ids, text_idx)),
        "n_letter_words": words.totals(has_letter),
        "n_distinct_words": words.totals(
            np.diff(np.maximum.accumulate(token_ids), prepend=-1)
        ),
        "n_echo_words": words.totals(np.diff(token_ids, prepend=-1) == 0),
        "n_top_word": max_frequency,
    }


def _in_repeated_windows(ngram_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated 8-grams, found by prefix doubling from unigram ids."""
    n_words = len(ngram_ids)
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    ngram_ids = ngram_ids[starts]
    for half_size in (1, 2, 4):
        id_by_pos = np.full(n_words + half_size, -1)
        id_by_pos[starts] = ngram_ids
        starts = starts[id_by_pos[starts + half_size] >= 0]
        starts = starts[text_idx[starts] == text_idx[starts + half_size]]
        ngram_ids = factorize(
            id_by_pos[starts] * n_words + id_by_pos[starts + half_size]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return coverage_mask(starts, starts + 8, n_words)


def _line_counts(texts: list[bytes]) -> dict[str, list[int]]:
    counts = {
        "n_lines": [],
        "n_dup_lines": [],
        "n_bullet_lines": [],
        "n_ellipsis_lines": [],
    }
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts["n_lines"].append(len(lines))
        counts["n_dup_lines"].append(len(lines) - len(set(lines)))
        counts["n_bullet_lines"].append(
            sum(line.lstrip().startswith(_BULLETS) for line in lines)
        )
        counts["n_ellipsis_lines"].append(
            sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
        )
    return counts

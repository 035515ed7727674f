"""Suffix array construction and vectorized binary search for one shard of words.

Words are integer IDs. Zero is a sentinel that matches nothing and terminates every sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """Query `query[i]` shares exactly `words` leading words with suffixes `first[i]:stop[i]`."""

    words: int
    query: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the positions of all nonzero words, sorted by their suffix up to the next sentinel.

    Uses prefix doubling. The first pass packs as many words as fit into one integer sort key. Each
    later pass doubles the prefix length and sorts only the suffixes that are still tied.
    """
    bits_per_word = max(int(words.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_word
    sentinels = np.flatnonzero(words == 0)
    suffix_lengths = np.repeat(sentinels, np.diff(sentinels, prepend=-1)) - np.arange(
        len(words)
    )

    padded = np.concatenate([words, np.zeros(prefix_length, words.dtype)])
    packed = np.zeros(len(words), np.int64)
    for offset in range(prefix_length):
        packed = packed << bits_per_word | padded[offset : offset + len(words)]

    suffixes = np.flatnonzero(words)
    indices = np.arange(len(suffixes))
    keys = packed[suffixes]
    rank = np.zeros(len(words), np.int64)
    while len(indices):
        order = np.argsort(keys)
        tied = suffixes[indices] = suffixes[indices][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        rank[tied] = np.maximum.accumulate(
            np.where(is_group_start[:-1], indices + 1, 0)
        )
        still_tied = ~(is_group_start[:-1] & is_group_start[1:]) & (
            suffix_lengths[tied] >= prefix_length
        )
        indices = indices[still_tied]
        tied = tied[still_tied]
        keys = rank[tied] * (len(words) + 1) + rank[tied + prefix_length]
        prefix_length *= 2
    return suffixes


def search(
    words: np.ndarray, suffixes: np.ndarray, queries: np.ndarray
) -> Iterator[Matches]:
    """Search for the suffix at every position of `queries`, and yield all matches, shortest first.

    Each query tracks the range of suffixes that match it so far and narrows it word by word with
    two binary searches. Suffixes that leave the range are yielded with their exact match length.
    """
    query_positions = np.flatnonzero(queries)
    first_words = words[suffixes]
    low = np.searchsorted(first_words, queries[query_positions], "left")
    high = np.searchsorted(first_words, queries[query_positions], "right")
    match_length = 1
    while (is_active := low < high).any():
        query_positions = query_positions[is_active]
        low = low[is_active]
        high = high[is_active]
        targets = queries[query_positions + match_length]
        shifted_words = words[match_length:]
        next_low = _lower_bound(shifted_words, suffixes, low, high, targets)
        next_high = _lower_bound(
            shifted_words, suffixes, next_low, high, targets + (targets > 0)
        )
        for start, end in ((low, next_low), (next_high, high)):
            if (nonempty := start < end).any():
                yield Matches(
                    match_length,
                    query_positions[nonempty],
                    start[nonempty],
                    end[nonempty],
                )
        low = next_low
        high = next_high
        match_length = match_length + 1


def _lower_bound(
    words: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the index of the first suffix in each range whose word is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below_target = words[suffixes[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low

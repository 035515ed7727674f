"""Content-defined chunking of text into phrases, so identical byte windows share a phrase sequence.

A suffix array over phrases is about 60x smaller than one over bytes and misses no duplicates.
Cut points are minimizers (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003): each position
selects, among the next `span` positions, the one with the lowest n-gram hash. The minimizers
selected within a window depend only on its bytes. The phrases between them are the window's *core*.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from tremorlake.llm.texts import coverage_mask

# Sentinel symbol for phrases in periodic text, such as "ha ha ha". Such text would be cut at every
# period, so its phrases are excluded from the suffix array and their windows are checked directly.
PERIODIC_SYMBOL = 0

# Status of the windows in a segment: not yet resolved (UNDECIDED), or known duplicates that are the
# first occurrence in suffix array order (WITNESS).
UNDECIDED, WITNESS = 1, 2

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class PhraseParse(NamedTuple):
    """The phrase boundaries and symbols of a text.

    Phrase j has symbol `symbols[j]` and extends from `cuts[j]` through the n-gram at the next cut.
    Cut j is the minimizer for positions [`pickers[j]`, `pickers[j + 1]`). Windows that start in
    phrase j end within the `reaches[j]` phrases starting at j.
    """

    cuts: np.ndarray
    pickers: np.ndarray
    symbols: np.ndarray
    reaches: np.ndarray


class Segments(NamedTuple):
    """Window ranges [`start`, `stop`) whose core begins at offset `cut` with `symbol`."""

    kind: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    cut: np.ndarray
    symbol: np.ndarray


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases for detecting duplicate substrings of `window` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 4:
            raise ValueError("A window needs at least 4 bytes")

    @property
    def span(self) -> int:
        return self.window // 4

    @property
    def hashed_bytes(self) -> int:
        return min(16, 1 << self.span.bit_length() - 1)

    @property
    def last_picker(self) -> int:
        """The last offset in a window whose minimizer depends only on bytes inside the window."""
        return self.window - self.span - self.hashed_bytes + 1

    @property
    def shortest_core(self) -> int:
        """The minimum distance between the first and last cut points of a window."""
        return self.last_picker - self.span + 1

    def parse(self, text: bytes) -> PhraseParse:
        """Split `text` into phrases. It must be at least one window long."""
        hashes = _hash_ngrams(text, self.hashed_bytes)
        minimizers = _sliding_argmin(hashes, self.span)
        minimizer_bounds = np.flatnonzero(np.diff(minimizers, prepend=-1, append=-1))
        cuts = minimizers[minimizer_bounds[:-1]]
        stops = cuts[1:] + self.hashed_bytes
        phrases = map(text.__getitem__, map(slice, cuts[:-1].tolist(), stops.tolist()))
        symbols = np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64).view(
            np.int64
        )
        symbols[hashes[cuts[:-1]] == hashes[cuts[1:]]] = PERIODIC_SYMBOL

        phrase_indices = np.arange(len(symbols))
        barriers = np.append(np.flatnonzero(symbols == PERIODIC_SYMBOL), len(symbols))
        next_barrier = barriers[np.searchsorted(barriers, phrase_indices)]
        lookahead_stops = np.searchsorted(stops, cuts[1:] - 1 + self.window) + 1
        lookaheads = (
            np.minimum(lookahead_stops, next_barrier) - phrase_indices
        ).astype(np.int32)
        return PhraseParse(
            cuts.astype(np.int32),
            minimizer_bounds.astype(np.int32),
            symbols,
            lookaheads,
        )

    def judge(
        self,
        parsed: PhraseParse,
        indices: np.ndarray,
        max_lcp: np.ndarray,
        prev_lcp: np.ndarray,
    ) -> tuple[np.ndarray, Segments]:
        """Classify a text's windows using longest common prefix (LCP) lengths from the suffix array.

        The suffix at each phrase in `indices` shares `max_lcp` phrases with one of its neighbors,
        and `prev_lcp` with its predecessor. A window inside such a match is a duplicate. A window
        whose core is in no match is unique. The few that extend beyond a match are undecided, and
        can only equal another undecided window or a witness.

        Returns:
            The boundaries of the duplicate or undecided window ranges, and the segments.
        """
        cuts, minimizer_bounds, symbols, _ = parsed
        num_windows = minimizer_bounds[-1] - self.last_picker
        match_stops = cuts + self.hashed_bytes - self.window + 1
        is_duplicate = coverage_mask(
            cuts[indices], match_stops[indices + max_lcp], num_windows
        )
        prev_match_stops = np.minimum(
            cuts[indices + 1], match_stops[indices + prev_lcp]
        )
        matches_prev = coverage_mask(cuts[indices], prev_match_stops, num_windows)
        core_stops = np.minimum(
            minimizer_bounds[indices + 1],
            minimizer_bounds[indices + max_lcp + 1] - self.last_picker,
        )
        has_duplicate_core = coverage_mask(
            minimizer_bounds[indices], core_stops, num_windows
        )
        periodic_stops = minimizer_bounds[1:-1][symbols == PERIODIC_SYMBOL]
        is_periodic = coverage_mask(
            periodic_stops - self.last_picker, periodic_stops, num_windows
        )

        kinds = np.where(
            is_duplicate,
            WITNESS * ~matches_prev,
            UNDECIDED * (has_duplicate_core | is_periodic),
        )
        phrase_by_window = np.repeat(np.arange(len(cuts)), np.diff(minimizer_bounds))[
            :num_windows
        ]
        bounds = _find_run_boundaries(kinds + 4 * phrase_by_window * ~is_periodic)
        is_candidate = kinds[bounds[:-1]] > 0
        starts = bounds[:-1][is_candidate]
        stops = bounds[1:][is_candidate]
        first_symbols = np.where(
            is_periodic[starts], PERIODIC_SYMBOL, symbols[phrase_by_window[starts]]
        )
        first_cuts = cuts[phrase_by_window[starts]].astype(np.int64)
        segments = Segments(kinds[starts], starts, stops, first_cuts, first_symbols)
        return _find_run_boundaries(has_duplicate_core | is_periodic), segments

    def spans(
        self, bounds: np.ndarray, unique_windows: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the byte ranges covered by the windows in `bounds`, excluding `unique_windows`."""
        is_duplicate = coverage_mask(bounds[::2], bounds[1::2], bounds[-1])
        is_duplicate[unique_windows] = False
        bounds = _find_run_boundaries(is_duplicate)
        stops = bounds[1::2] + self.window - 1
        bounds = _find_run_boundaries(
            coverage_mask(bounds[::2], stops, len(is_duplicate) + self.window)
        ).tolist()
        return list(zip(bounds[::2], bounds[1::2]))


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the indices where `values` changes, treating it as zero-padded at both ends."""
    return np.flatnonzero(np.diff(values, prepend=False, append=False))


def _hash_ngrams(text: bytes, size: int) -> np.ndarray:
    """Hash the n-gram of `size` bytes at each position. `size` must be a power of two."""
    hashes = np.frombuffer(text, np.uint8) * _HASH_MULTIPLIER
    for step in (1 << power for power in range(size.bit_length() - 1)):
        left = hashes[:-step]
        hashes = ((left ^ left >> 15) + hashes[step:]) * _HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the argmin of each sliding window of `span` hashes, computed by doubling the width."""
    packed_minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while width < span:
        step = min(width, span - width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        width += step
    return packed_minima & (1 << 31) - 1

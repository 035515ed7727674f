from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise, takewhile
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.difference_cover import rank_suffixes
from tremorlake.llm.phrases import UNDECIDED, PhraseParser
from tremorlake.llm.substring_dedup import remove_duplicate_substrings
from tremorlake.workspace import ScratchTables


def reference_substring_dedup(rows, window):
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_hashes = [
        [hash(t[pos : pos + window]) for pos in range(len(t) - window + 1)]
        for t in texts
    ]
    hash_counts = Counter(key for hashes in window_hashes for key in hashes)
    for (doc_id, *_), text, hashes in zip(rows, texts, window_hashes):
        duplicate_mask = bytearray(len(text))
        for pos in (pos for pos, key in enumerate(hashes) if hash_counts[key] > 1):
            duplicate_mask[pos : pos + window] = b"\1" * window
        runs = groupby(range(len(text)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        spans = tuple((run[0], run[-1] + 1) for run in duplicate_runs)
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def make_overlapping_docs(window: int) -> list[tuple]:
    """Build documents from overlapping excerpts of roughly `window` length and periodic strings."""
    rng = Random(window)
    source = generate_prose(1, 2 * window)

    def make_fragment():
        size = rng.choice([window - 1, window, window + 1, rng.randrange(3 * window)])
        start = rng.randrange(len(source))
        periodic = (rng.choice(["a", "ab", "the ", source[: window // 3]]) * size)[
            :size
        ]
        return rng.choice(
            [*[source[start : start + size]] * 3, periodic, str(rng.random())]
        )

    return [
        (n, "".join(make_fragment() for _ in range(rng.randint(1, 4))))
        for n in range(40)
    ]


def test_difference_cover_sorts_all_suffixes(spark, many_slices):
    rng = Random(1)
    symbols = {
        (sequence, pos): rng.choice([-5, *[7] * (1 + 4 * sequence)])
        for sequence in range(9)
        for pos in range(rng.randrange(1, 80))
        if rng.random() < 0.97
    }
    rows = [(*key, symbol) for key, symbol in symbols.items()]
    symbols_df = spark.createDataFrame(rows, "sequence long, at int, symbol long")
    with ScratchTables(spark) as scratch:
        ranked = rank_suffixes(symbols_df, 27, scratch).orderBy("rank").collect()
    suffixes = [
        list(
            takewhile(
                bool, (symbols.get((row.sequence, row.at + n)) for n in range(27))
            )
        )
        for row in ranked
    ]
    assert len(suffixes) == len(symbols) and suffixes == sorted(suffixes)


@pytest.mark.parametrize("window", [4, 5, 7, 12, 33, 64, 150, 400])
def test_phrase_parser_misses_no_duplicates_and_emits_candidates_for_undecided_windows(
    window,
):
    parser = PhraseParser(window)
    texts = [
        text.encode()
        for _, text in make_overlapping_docs(window)
        if len(text) >= window
    ]
    parses = list(map(parser.parse, texts))
    suffixes = sorted(
        (parse.symbols[pos : pos + length].tolist(), doc_index, pos)
        for doc_index, parse in enumerate(parses)
        for pos, length in enumerate(parse.reaches)
    )
    lcp = [0, *(len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)), 0]
    matches = np.array(
        [
            (*s[1:], max(lcp_pair), lcp_pair[0])
            for s, lcp_pair in zip(suffixes, pairwise(lcp))
        ]
    )
    window_counts = Counter(
        text[pos : pos + window] for text in texts for pos in range(len(text))
    )

    candidate_counts, undecided_windows = Counter(), []
    for doc_index, (text, parse) in enumerate(zip(texts, parses)):
        doc_matches = matches[(matches[:, 0] == doc_index) & (matches[:, 2] > 0)]
        bounds, segments = parser.judge(parse, *doc_matches.T[1:])
        duplicate_positions = {
            pos for start, stop in bounds.reshape(-1, 2) for pos in range(start, stop)
        }
        decided_positions = set(range(len(text) - window + 1))
        for kind, start, stop in zip(*segments[:3]):
            substrings = [text[pos : pos + window] for pos in range(start, stop)]
            candidate_counts.update(substrings if kind == UNDECIDED else substrings * 2)
            if kind == UNDECIDED:
                undecided_windows += substrings
                decided_positions -= set(range(start, stop))
        assert all(
            (window_counts[text[pos : pos + window]] > 1)
            == (pos in duplicate_positions)
            for pos in decided_positions
        )
    assert all(
        (candidate_counts[substring] > 1) == (window_counts[substring] > 1)
        for substring in undecided_windows
    )


@pytest.mark.parametrize("window", [9, 400])
def test_substring_dedup_matches_brute_force(spark, many_slices, window):
    rows = make_overlapping_docs(window) + make_edge_case_rows()
    actual = remove_duplicate_substrings(documents(spark, rows), window).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ) == Counter(reference_substring_dedup(rows, window))
    assert all(row.text == bytes(row.kept).decode(errors="replace") for row in actual)


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = reference_substring_dedup(
        stored_rows(sample_dir, "documents", "doc_id", "text"), 400
    )
    assert collect_row_counts(queries.substring_removal(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )


def test_substring_dedup_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()

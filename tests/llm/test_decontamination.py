import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tremorlake.llm.word_index import search, build_suffix_array


def tokenize(text) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_item_ids - {None}))
        )


def common_prefix_length(a, b) -> int:
    return next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y or not x),
        min(len(a), len(b)),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


RANDOM = Random(5)
BENCHMARK_ITEMS = [
    (2, generate_prose(2, 40)),
    (10, generate_prose(10, 12)),
    (10, "Écrit À la"),
    (11, generate_prose(2, 25) + " and another ending"),
    (12, "ha " * 30),
    (13, None),
    (14, " ... "),
    (None, generate_prose(911, 15)),
    *(
        (20 + n, " ".join(RANDOM.choices("pq", k=RANDOM.randint(7, 14))))
        for n in range(12)
    ),
]
ROWS = [
    (
        1,
        f"Before; {generate_prose(2, 40).replace(' ', ' -- ')}! After. {generate_prose(10, 12)}",
    ),
    (2, generate_prose(2, 9) + " only nine words"),
    (3, "HA, " * 2000),
    (4, " ".join(generate_prose(2, 40).split()[:5])),
    (5, " ".join(generate_prose(2, 40).split()[5:13])),
    *((30 + n, " ".join(RANDOM.choices("pPq", k=150))) for n in range(20)),
    *make_edge_case_rows(),
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, *[1] * 9, 2, 2**20]), max_size=90),
    st.lists(st.integers(0, 2)),
)
def test_binary_search_finds_all_match_lengths(shard, query_tokens):
    shard, query_tokens = np.array([*shard, 0]), np.array(
        [*query_tokens, 0, *shard[3:], 0]
    )
    suffix_array = build_suffix_array(shard)
    actual = [
        (query_pos, shard_pos, matches.words)
        for matches in search(shard, suffix_array, query_tokens)
        for query_pos, start, stop in zip(*matches[1:])
        for shard_pos in suffix_array[start:stop]
    ]
    assert sorted(actual) == [
        (query_pos, shard_pos, length)
        for query_pos in range(len(query_tokens))
        for shard_pos in range(len(shard))
        if (length := common_prefix_length(query_tokens[query_pos:], shard[shard_pos:]))
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_matches_ngram_reference_with_single_or_multiple_blocks(
    spark, block_bytes
):
    docs = documents(spark, ROWS)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    actual = find_contamination(docs, benchmark_df, block_bytes=block_bytes).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in actual
    ) == Counter(reference_contamination(ROWS, BENCHMARK_ITEMS))
    longest = max(
        next(r for r in actual if r.doc_id == 1).matches, key=lambda match: match.words
    )
    assert (longest.item_id, longest.item_word, longest.doc_word, longest.words) == (
        "2",
        0,
        1,
        40,
    )
    passage = ROWS[0][1].encode()[longest.start_byte : longest.stop_byte].decode()
    assert tokenize(passage) == tokenize(generate_prose(2, 40))


def test_query_matches_ngram_reference_on_sample_data(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_contamination(
        rows, stored_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert collect_row_counts(
        queries.benchmark_contamination(spark, sample_dir).drop("longest_match")
    ) == Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected
    )


def test_finds_longest_match_per_suffix_across_shards(spark):
    rows = ROWS[:2] + ROWS[3:12]
    items = [BENCHMARK_ITEMS[0], *BENCHMARK_ITEMS[-5:]]
    words_by_doc = {doc_id: tokenize(text) for doc_id, text in rows}
    matches = find_longest_matches(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert len(matches) == sum(len(tokenize(text)) for _, text in items)
    for match in matches:
        item_suffix = tokenize(dict(items)[int(match.item_id)])[match.item_word :]
        doc_suffixes = (
            words[start:]
            for words in words_by_doc.values()
            for start in range(len(words))
        )
        assert match.words == max(
            common_prefix_length(item_suffix, doc_suffix) for doc_suffix in doc_suffixes
        )
        assert match.words == common_prefix_length(
            item_suffix, words_by_doc[match.doc_id][match.doc_word :]
        )


def test_drops_contaminated_documents_and_leaves_others_unchanged(spark):
    clean_rows = [
        row
        for row, (_, _, n_hit, _) in zip(
            ROWS, reference_contamination(ROWS, BENCHMARK_ITEMS)
        )
        if not n_hit
    ]
    decontaminated_df = decontaminate(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert collect_row_counts(decontaminated_df) == collect_row_counts(
        documents(spark, clean_rows)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontaminate(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert decontaminate(documents(spark, ROWS), benchmark(spark, [])).count() == len(
        ROWS
    )

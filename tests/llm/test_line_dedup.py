from collections import defaultdict
from os.path import commonprefix
from random import Random

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.line_dedup import dedup_lines, delete_runs, find_duplicate_runs
from tremorlake.llm.prefix_doubling import (
    find_longest_previous_factors,
    build_suffix_array,
)
from tremorlake.workspace import ScratchTables


def reference_line_dedup(rows) -> list[tuple]:
    """Deduplicate by brute force, comparing each line's suffix with those at earlier occurrences."""
    seen_suffixes = defaultdict(list)
    deduped_texts = {}
    distinct_docs = dict.fromkeys(row[:2] for row in rows)
    for doc_id, text in sorted(
        distinct_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        stripped = [line.encode().strip().decode() for line in lines]
        line_indices, nonblank_lines = [n for n, line in enumerate(stripped) if line], [
            *filter(None, stripped)
        ]
        for pos, line in enumerate(nonblank_lines):
            common_prefixes = (
                commonprefix([nonblank_lines[pos:], suffix])
                for suffix in seen_suffixes[line]
            )
            longest_run = max(common_prefixes, key=len, default=[])
            if longest_run:
                removed_indices.update(
                    range(
                        line_indices[pos], line_indices[pos + len(longest_run) - 1] + 1
                    )
                )
            seen_suffixes[line].append(nonblank_lines[pos:])
        deduped_texts[doc_id, text] = text and "\n".join(
            x for n, x in enumerate(lines) if n not in removed_indices
        )
    return [
        (doc_id, deduped_texts[doc_id, text], *rest) for doc_id, text, *rest in rows
    ]


def test_suffix_array_lcp_and_longest_previous_factors_match_brute_force(
    spark, many_slices
):
    rng = Random(4)
    base = rng.choices(range(3), k=30)
    sequences = [
        base,
        base,
        base[5:25],
        [*base[:19], 7, *base[20:]],
        [1] * 20,
        [1] * 7,
        [2],
        base[::-1],
    ]
    sequences += [rng.choices([0, 0, 0, 1], k=rng.randint(1, 30)) for _ in range(8)]
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    rows = [(pos, pos + len(suffix), suffix[0]) for pos, suffix in enumerate(suffixes)]
    suffix_order = sorted(range(len(rows)), key=suffixes.__getitem__)

    def lcp(a, b):
        return len(commonprefix([suffixes[a], suffixes[b]]))

    with ScratchTables(spark) as scratch:
        symbols_df = spark.createDataFrame(rows, "at long, end long, symbol long")
        suffix_array_df = build_suffix_array(symbols_df, ["symbol"], scratch)
        expected = [
            (rank, pos, rank and lcp(suffix_order[rank - 1], pos))
            for rank, pos in enumerate(suffix_order)
        ]
        assert sorted(collect_row_counts(suffix_array_df)) == expected
        factors = find_longest_previous_factors(
            suffix_array_df, scratch, block=16
        ).collect()

    expected_lengths = {
        pos: max(lcp(pos, source) for source in range(pos))
        for pos in range(1, len(rows))
    }
    assert sorted(row[:2] for row in factors) == [
        pair for pair in expected_lengths.items() if pair[1]
    ]
    assert all(
        row.source < row.at and lcp(row.at, row.source) == row.length for row in factors
    )


def test_removes_later_duplicate_runs_of_any_length(spark):
    rng = Random(2)
    long_line = "This line is long enough to count all by itself, truly."
    line_pool = ["a", "b", " b\r", "c", "", long_line, "medium line of thirty chars ok"]
    rows = [
        (2, "Own start\nHome\n\n  About\nContact\nOwn end\nYes."),
        (1, "Yes.\nHome\nAbout\nContact"),
        (3, f"{generate_prose(3, 5)}\n" * 12),
        *(
            (10 + n, "\n".join(rng.choices(line_pool, k=rng.randrange(9))))
            for n in range(40)
        ),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    runs_df = find_duplicate_runs(docs)
    run_columns = (
        "start",
        "stop",
        "n_lines",
        "n_chars",
        "source_doc_id",
        "source_line",
    )
    assert collect_row_counts(
        runs_df.filter("doc_id <= 2"), "doc_id", *run_columns
    ) == {
        (2, 1, 5, 3, 16, 1, 1): 1,
        (2, 6, 7, 1, 4, 1, 0): 1,
    }
    assert collect_row_counts(delete_runs(docs, runs_df)) == collect_row_counts(
        documents(spark, reference_line_dedup(rows))
    )


def test_keeps_short_boilerplate_line_only_in_first_document(spark):
    rows = [(n, f"Start {n}\nShare this page.\nEnd {n}") for n in range(30)]
    expected = [rows[0], *((n, f"Start {n}\nEnd {n}") for n in range(1, 30))]
    assert collect_row_counts(
        dedup_lines(documents(spark, rows))
    ) == collect_row_counts(documents(spark, expected))


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    result_df = queries.line_removal(spark, sample_dir)
    assert set(collect_row_counts(result_df, "doc_id", "text", "n_removed_chars")) == {
        (doc_id, deduped_text, len(text) - len(deduped_text))
        for (_, text), (doc_id, deduped_text) in zip(rows, reference_line_dedup(rows))
    }


def test_handles_empty_corpus(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()

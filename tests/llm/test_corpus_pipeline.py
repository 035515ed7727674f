from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_table,
    make_edge_case_rows,
    generate_prose,
)
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_quality_classifier import generate_corrupted_text
from tremorlake.llm.documents import read_table
from tremorlake.workspace import materialize

PASSAGE = generate_prose(5000, 30).replace("\n", " ")
FOOTER = "All rights to this invented page are reserved by nobody at all."
BLANK_ROWS = Counter(row for row in make_edge_case_rows() if not (row[1] or "").strip())
LATER_DUPLICATES = Counter(
    [(908, generate_prose(907, 120), "books"), (None, generate_prose(909, 90), "web")]
)
DUPLICATED_ROW = (907, generate_prose(907, 120), "web")


def stored(data_dir, rows) -> str:
    docs = make_documents_table(rows)
    docs = docs.append_column("n_chars", pa.repeat(0, len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def kept_by(spark, tmp_path):
    """Return a function that runs one stage in isolation on the edge-case rows plus `extra_rows`.

    It asserts that the conflicting columns pass through unchanged, except `overwritten_columns`.
    """

    def run_stage(stage, extra_rows=(), overwritten_columns=()) -> Counter:
        data_dir = stored(tmp_path, [*make_edge_case_rows(), *extra_rows])
        rows = stage(
            spark, read_table(spark, data_dir, "documents"), data_dir
        ).collect()
        assert all(
            row[name] == name
            for row in rows
            for name in set(CONFLICTING_COLUMNS) - set(overwritten_columns)
        )
        return Counter((row.doc_id, row.text, row.source) for row in rows)

    return run_stage


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    single_line_text = generate_prose(6000, 3000).replace("\n", " ")
    rows = [
        *((n, f"{generate_prose(n, 70)}\n{FOOTER}", f"s{n % 2}") for n in range(1, 80)),
        *((n, generate_corrupted_text(n)) for n in range(100, 116)),
        (200, single_line_text),
        (201, single_line_text + " Postscript."),
        (300, f"{generate_prose(300, 40)} {PASSAGE}"),
        *make_edge_case_rows(),
    ]
    data_dir = stored(tmp_path, rows)
    docs = read_table(spark, data_dir, "documents")
    remaining_ids = {row[0] for row in rows}
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        docs, remaining_rows = result_df, result_df.collect()
        dropped_ids_by_stage[name] = remaining_ids - {
            row.doc_id for row in remaining_rows
        }
        remaining_ids -= dropped_ids_by_stage[name]

    assert dropped_ids_by_stage == {
        "quality_classifier": {*range(100, 116), 900, 901, 902},
        "line_dedup": {908},
        "simhash_near_dedup": {201},
        "benchmark_decontamination": {300},
    }
    assert [row.doc_id for row in remaining_rows if FOOTER in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in remaining_rows)

    mixed_rows = corpus_pipeline.source_mixing(spark, docs, data_dir).collect()
    positions = [row.position for row in mixed_rows]
    assert positions == sorted(set(positions)) and len(mixed_rows) > len(remaining_rows)
    assert {row.doc_id for row in mixed_rows} <= remaining_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(tmp_path, [])).isEmpty()


def test_classifier_stage_drops_blank_rows_and_keeps_duplicate_prose(kept_by):
    clean_rows = [(n, generate_prose(n, 70), None) for n in range(1, 80)]
    output_counts = kept_by(corpus_pipeline.quality_classifier, clean_rows)
    assert not output_counts & BLANK_ROWS
    assert (
        output_counts
        >= Counter([*clean_rows, DUPLICATED_ROW, DUPLICATED_ROW]) + LATER_DUPLICATES
    )


def test_line_dedup_stage_drops_only_blank_rows_and_later_duplicates(kept_by):
    remaining_counts = Counter(make_edge_case_rows()) - BLANK_ROWS - LATER_DUPLICATES
    assert kept_by(corpus_pipeline.line_dedup) == Counter(
        reference_line_dedup(list(remaining_counts.elements()))
    )


def test_simhash_stage_keeps_one_blank_row_and_one_row_per_duplicate_cluster(kept_by):
    expected = (
        Counter(set(make_edge_case_rows()))
        - BLANK_ROWS
        - LATER_DUPLICATES
        + Counter([(900, None, "web")])
    )
    assert kept_by(corpus_pipeline.simhash_near_dedup) == expected


def test_decontamination_stage_distinguishes_rows_with_same_id(kept_by):
    contaminated_rows = [
        (None, PASSAGE, None),
        (909, PASSAGE, "web"),
        (909, PASSAGE, "web"),
    ]
    assert kept_by(
        corpus_pipeline.benchmark_decontamination, contaminated_rows
    ) == Counter(make_edge_case_rows())


def test_mixing_stage_skips_blank_rows_and_samples_duplicates_together(kept_by):
    input_counts = Counter(make_edge_case_rows()) - BLANK_ROWS
    output_counts = kept_by(
        corpus_pipeline.source_mixing, overwritten_columns=["position"]
    )
    assert output_counts[DUPLICATED_ROW] and set(output_counts) <= set(input_counts)
    assert all(
        count / input_counts[row] in (1, 2, 3) for row, count in output_counts.items()
    )

"""Small test corpora. All text is synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "digest",
    "size",
    "spans",
    "score",
    "position",
    "lines",
    "a.b",
)

_SYLLABLES = ("ta", "re", "mo", "shi", "lun", "ké", "or", "ban", "ü", "de", "vik", "so")
_STOP_WORDS = ("the", "of", "and", "to", "a", "in", "is", "at", "it", "on")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences and paragraphs of synthetic words."""
    rng = Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [82, 7, 8, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Build (doc_id, text, source) rows with nulls, blanks, a very long text, ties and duplicates."""
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \n\t\r\n", "web"),
        (903, "one", "Web"),
        (904, generate_prose(904, 40_000), "books"),
        (905, "x" * 3000, "web"),
        (906, "Écrit À la main\u00a0ici\x0bet\x1clà 😀", "éd"),
        (907, generate_prose(907, 120), "web"),
        (907, generate_prose(907, 120), "web"),
        (908, generate_prose(907, 120), "books"),
        (909, generate_prose(909, 90), None),
        (909, generate_prose(910, 90), "web"),
        (None, generate_prose(911, 90), "web"),
        (None, generate_prose(909, 90), "web"),
        (None, None, None),
    ]


def make_documents_table(rows) -> pa.Table:
    """Build a table from (doc_id, text) or (doc_id, text, source) rows, plus `CONFLICTING_COLUMNS`."""
    rows = [(*row, "web")[:3] for row in rows]
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    return pa.table(
        columns | {name: pa.repeat(name, len(rows)) for name in CONFLICTING_COLUMNS}
    )


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).coalesce(3)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_row_counts(df, *columns) -> Counter:
    """Collect a DataFrame into a multiset of row tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))

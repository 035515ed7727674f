"""All addresses and numbers in this module are synthetic test data."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    stored_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact,
    find_pii_spans,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    if kind == "card":
        luhn_sum = sum(
            int("0246813579"[digit]) if i % 2 else digit
            for i, digit in enumerate(digits)
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


OBFUSCATIONS = [" one ", " [at] ", "７", "\u200b"]
TEXT_FRAGMENTS = [*"@@.. -+(aé", "b.c", "0", "1.", "256", "0000", "4242", *OBFUSCATIONS]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_unobfuscated_pii_spans_match_regex_reference(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.stop <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] mail (dot) example [DOT] org"),
        ("email", "jo dot doe at example dot org"),
        ("email", "j\u043e＠ex\u200bample。org"),
        ("email", "ﬁn{at}example.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four two four two 4242 ４２４２ ٤٢٤٢"),
        ("phone", "plus one 555 five-five-five 0100"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    text = f"😀 ﬂy\u200b on one (dot) x; {disguise}; done"
    actual = [
        (span.kind, text[span.start : span.stop], span.disguised)
        for span in find_pii_spans(text)
    ]
    assert actual == [(kind, disguise, True)]


def test_common_words_are_not_flagged_as_obfuscated_pii():
    assert (
        find_pii_spans(
            "Look at example.com at one. Two plus two is four, on the dot at nine."
        )
        == []
    )


def test_very_long_words_and_numbers_take_linear_time():
    assert find_pii_spans("a" * 10**6 + " " + "7" * 10**6 + ".1.2.3 @") == []


def test_redaction_replaces_only_pii_spans_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "é jo [at] example.org, +1 555 555 0100 or 192.0.2.1@example.org."),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    span_counts = [len(row.spans) for row in find_personal_data(docs_df).collect()]
    assert span_counts == [4] + [0] * len(make_edge_case_rows())
    expected = [(1, "é <email>, <phone> or <email>."), *make_edge_case_rows()]
    assert collect_row_counts(redact(docs_df)) == collect_row_counts(
        documents(spark, expected)
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_regex_reference_on_sample(spark, sample_dir):
    expected = Counter()
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        expected[
            doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0
        ] += 1
    assert (
        collect_row_counts(queries.personal_data_spans(spark, sample_dir)) == expected
    )

"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after transducers have normalized homoglyphs,
spelled-out digits and obfuscated forms of "@" and ".". Matches from the second pass are mapped back
to offsets in the source text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tremorlake.llm.texts import map_texts
from tremorlake.llm.transducers import DEOBFUSCATION, NormalizedText

PII_KINDS = ("email", "ip", "card", "phone")

_PREFILTER_PATTERN = re.compile("[0-9@]")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("stop", pa.int32()),
        ("disguised", pa.bool_()),
    ]
)


class Span(NamedTuple):
    """A PII match covering the code point offsets [start, stop)."""

    kind: str
    start: int
    stop: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `spans` detected by `find_pii_spans` for each row of `docs`.

    Rows are processed independently, in time linear in their length, so null ids and duplicate rows
    are preserved. A null or empty text has no spans.
    """
    spans = map_texts(
        "text", lambda text: find_pii_spans(_decode_utf8(text)), pa.list_(_SPAN_TYPE)
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `<email>`.

    Overlapping spans are merged, and null text stays null.
    """
    redacted = map_texts(
        "text", lambda text: _redact_text(_decode_utf8(text)), pa.string()
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans, sorted by start, then kind. Raw-text matches are always included."""
    spans = set(_find_identifiers(text))
    normalized = NormalizedText(text, DEOBFUSCATION)
    if normalized.text != text:
        for kind, start, stop, _ in _find_identifiers(normalized.text):
            span = Span(kind, *normalized.source_span(start, stop))
            if span not in spans:
                spans.add(span._replace(disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.stop)
    )


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that are invalid."""
    if not _PREFILTER_PATTERN.search(text):
        return
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain first to avoid rescanning very long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether `number` has 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.stop)
    return "".join([*parts, text[cursor:]])

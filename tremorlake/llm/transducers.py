"""Text deobfuscation with character offset mapping back to the source text."""

import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tremorlake.llm.glyphs import plain_form


class _Edit(NamedTuple):
    """A replacement of input span `[source_start, source_stop)` by output span `[start, stop)`."""

    start: int
    stop: int
    source_start: int
    source_stop: int


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule that replaces each `pattern` match with `output(match)` and tracks the edits."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def run(self, text: str) -> tuple[str, list[_Edit]]:
        edits = [_Edit(0, 0, 0, 0)]

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            if replacement != match[0]:
                start = edits[-1].stop + match.start() - edits[-1].source_stop
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


class NormalizedText:
    """The `text` produced by a chain of transducers, with an offset mapping to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text = source
        self._passes = []
        for transducer in transducers:
            self.text, edits = transducer.run(self.text)
            self._passes.append(edits)

    def source_span(self, start: int, stop: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text to its span in the source."""
        for edits in reversed(self._passes):
            start = _source_span(start, edits)[0]
            stop = _source_span(stop - 1, edits)[1]
        return start, stop


def _source_span(position: int, edits: list[_Edit]) -> tuple[int, int]:
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.stop:
        return edit.source_start, edit.source_stop
    source_position = edit.source_stop + position - edit.stop
    return source_position, source_position + 1


_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAME = f"(?:{'|'.join(_DIGIT_NAMES)})"
_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII


def _bracketed_pattern(inner_pattern: str) -> str:
    return rf" ?[\[({{<] ?(?:{inner_pattern}) ?[\])}}>] ?"


_OBFUSCATED_DOT_PATTERN = f"(?:{_bracketed_pattern(r'dot|[.]')}| dot )"

HOMOGLYPHS = Transducer(
    re.compile("[^\x00-\x7f\xc0-\xff]"), lambda match: plain_form(match[0])
)

# Consecutive spelled-out digits form one number, so also remove the space or hyphen between them.
SPELLED_DIGITS = Transducer(
    re.compile(rf"\b({_DIGIT_NAME})\b(?:[ -](?={_DIGIT_NAME}\b))?", _IGNORE_CASE_FLAGS),
    lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
)
SPELLED_PLUS = Transducer(
    re.compile(r"\bplus ?(?=[0-9])", _IGNORE_CASE_FLAGS), lambda match: "+"
)

# A bare "at" is a common word, so only match it before a domain whose dot is also obfuscated.
OBFUSCATED_AT = Transducer(
    re.compile(
        rf"{_bracketed_pattern('at|@')}| @ | at (?=[a-z0-9.-]+{_OBFUSCATED_DOT_PATTERN})",
        _IGNORE_CASE_FLAGS,
    ),
    lambda match: "@",
)
OBFUSCATED_DOT = Transducer(
    re.compile(_OBFUSCATED_DOT_PATTERN, _IGNORE_CASE_FLAGS), lambda match: "."
)

DEOBFUSCATION = (
    HOMOGLYPHS,
    SPELLED_DIGITS,
    SPELLED_PLUS,
    OBFUSCATED_AT,
    OBFUSCATED_DOT,
)

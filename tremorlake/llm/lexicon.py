"""Match a weighted lexicon using Aho-Corasick, after normalizing common obfuscations."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping

import ahocorasick

from tremorlake.llm.glyphs import plain_form

PREFIX_WILDCARD = "*"

# Leetspeak substitutions. "1" can mean either "i" or "l", so it is resolved during matching.
_LEET_TRANSLATION = str.maketrans("0345789@$!", "oeastbgasi")
_LEET_SYMBOLS = "@$!"
_PUNCTUATION_PATTERN = re.compile(r"[@$!]{3,}|!+$")


class _NormalizationTable(dict):
    """A lazily populated translation table for `str.translate`."""

    def __missing__(self, code: int) -> str:
        decomposed = "".join(
            map(plain_form, unicodedata.normalize("NFKD", chr(code)))
        ).lower()
        base_chars = (
            plain_form(char) for char in decomposed if not unicodedata.combining(char)
        )
        self[code] = "".join(
            char if _is_word_char(char) else " " for char in base_chars
        )
        return self[code]


def _is_word_char(char: str) -> bool:
    return char in _LEET_SYMBOLS or unicodedata.category(char)[0] in "LMN"


_NORMALIZATION_TABLE = _NormalizationTable()


def tokenize_and_normalize(text: str) -> list[str]:
    """Split `text` into lowercase words, normalizing homoglyphs, accents and leetspeak."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    return [word if word.isalpha() else _decode_leet(word) for word in words]


def _decode_leet(word: str) -> str:
    word = _PUNCTUATION_PATTERN.sub("", word) or word
    return word if word.isdigit() else word.translate(_LEET_TRANSLATION)


class Lexicon:
    """Weighted words and phrases, with an allowlist of phrases within which matches are ignored.

    A term that ends in `PREFIX_WILDCARD` matches any word with that prefix.
    """

    def __init__(
        self, weights: Mapping[str, float], allowlist: Iterable[str] = ()
    ) -> None:
        self.weights = dict(weights)
        self._entries = defaultdict(list)
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in allowlist),
        ]:
            if words := tokenize_and_normalize(term):
                pattern = (
                    f" {' '.join(words)}{'' if term.endswith(PREFIX_WILDCARD) else ' '}"
                )
                self._entries[_skeleton(pattern)].append((pattern, weight))
        self._automaton = None

    def weigh(self, text: str) -> tuple[float, int, list[str]]:
        """Return the total match weight, the word count and the matched terms for `text`.

        If several terms start at the same word, only the one with the highest weight counts.
        """
        words = tokenize_and_normalize(text)
        normalized = f" {' '.join(words)} "
        hits, allowlisted_offsets = {}, set()
        for end_idx, entries in self._scan(_skeleton(normalized)):
            for pattern, weight in entries:
                start = end_idx + 1 - len(pattern)
                if not _matches_spelling(normalized[start : end_idx + 1], pattern):
                    continue
                if weight is None:
                    allowlisted_offsets.update(range(start, end_idx))
                else:
                    hit = (weight, pattern.strip())
                    hits[start] = max(hit, hits.get(start, hit))
        scored_hits = [
            hit for start, hit in hits.items() if start not in allowlisted_offsets
        ]
        terms = sorted({term for _, term in scored_hits})
        return sum(weight for weight, _ in scored_hits), len(words), terms

    def _scan(self, skeleton: str) -> Iterable[tuple[int, list]]:
        """Find candidate matches. Tasks build the automaton lazily, so only terms are serialized."""
        if not self._entries:
            return ()
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for key, entries in self._entries.items():
                self._automaton.add_word(key, entries)
            self._automaton.make_automaton()
        return self._automaton.iter(skeleton)


def _skeleton(normalized: str) -> str:
    return normalized.replace("l", "1").replace("i", "1")


def _matches_spelling(candidate: str, pattern: str) -> bool:
    return candidate == pattern or all(
        a in (b, "1") for a, b in zip(candidate, pattern)
    )

"""Aho-Corasick matching of a weighted lexicon against text normalized for homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick

# Replaces the digit 1 inside a word, where it can stand for either "i" or "l".
I_OR_L_PLACEHOLDER = "\N{LATIN LETTER DENTAL CLICK}"
# Map Cyrillic and Greek homoglyphs, and leetspeak digits and symbols, to Latin letters.
HOMOGLYPHS = dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw")) | dict(
    zip("αβεζικμορτχ", "abezikmoptx")
)
LEETSPEAK_TABLE = str.maketrans("01345789@$", f"o{I_OR_L_PLACEHOLDER}eastbgas")
# Characters that resemble two Latin letters (for the Greek ones, depending on case). They match either letter.
AMBIGUOUS_CHARS = {I_OR_L_PLACEHOLDER: "il", "η": "hn", "ν": "nv", "υ": "uy"}

# Harmless phrases that contain a word often used as an insult.
ALLOWLISTED_PHRASES = (
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "moby dick",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)
# Smoothing term added to the word count so that a single word cannot dominate the score of a very short text.
LENGTH_PRIOR = 50

_LEETSPEAK_PATTERN = re.compile("[0-9@$]+")
_SYMBOLS_TO_SPACES = str.maketrans("@$", "  ")


class _CharFoldingTable(dict):
    """Translation table that computes and caches each character's replacement on first lookup."""

    def __missing__(self, code: int) -> str | None:
        character = chr(code)
        category = unicodedata.category(character)
        if category == "Cf" or "COMBINING" in unicodedata.name(character, ""):
            self[code] = None
        else:
            self[code] = (
                HOMOGLYPHS.get(character, character)
                if category[0] in "LMN" or character in "@$"
                else " "
            )
        return self[code]


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def fold(text: str) -> str:
    """Normalize text to lowercase words separated by single spaces.

    Styled letters, homoglyphs and digits adjacent to a letter are mapped to Latin letters, except for the cases in
    ``AMBIGUOUS_CHARS``. Invisible characters and combining marks that do not form an accented letter are removed.
    """

    def decode_leetspeak(match: re.Match) -> str:
        context = match.string[max(match.start() - 1, 0) : match.end() + 1]
        return match[0].translate(
            LEETSPEAK_TABLE
            if context[0].isalpha() or context[-1].isalpha()
            else _SYMBOLS_TO_SPACES
        )

    normalized = (
        unicodedata.normalize("NFKC", text).lower().translate(_CHAR_FOLDING_TABLE)
    )
    return " ".join(_LEETSPEAK_PATTERN.sub(decode_leetspeak, normalized).split())


class Lexicon:
    """Matcher for weighted terms. A term is a word or phrase, and a trailing ``*`` makes it a prefix match.

    Matches that start inside one of the ``exceptions`` are ignored.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = ALLOWLISTED_PHRASES,
    ):
        self.weights = dict(weights)
        patterns_by_skeleton = defaultdict(dict)
        for entry, term in [
            *zip(weights, weights),
            *((phrase, None) for phrase in exceptions),
        ]:
            pattern = f" {fold(entry)}" + ("" if entry.endswith("*") else " ")
            patterns_by_skeleton[_to_confusable_skeleton(pattern)][pattern] = term
        self._automaton = ahocorasick.Automaton()
        for skeleton, patterns in patterns_by_skeleton.items():
            self._automaton.add_word(skeleton, patterns)
        self._automaton.make_automaton()

    def hits(self, folded_text: str) -> list[str]:
        """Return the highest-weighted term at each word of the folded text where a match starts."""
        if not self.weights:
            return []
        best_term_by_start = {}
        allowlisted_positions = set()
        for start, end, term in self._matches(f" {folded_text} "):
            if term is None:
                allowlisted_positions.update(range(start, end))
            elif (
                start not in best_term_by_start
                or self.weights[term] >= self.weights[best_term_by_start[start]]
            ):
                best_term_by_start[start] = term
        return [
            term
            for start, term in best_term_by_start.items()
            if start not in allowlisted_positions
        ]

    def density(self, folded_text: str) -> float:
        """Return the total weight of the matched terms, normalized by word count."""
        return normalize_by_length(
            sum(map(self.weights.get, self.hits(folded_text))), folded_text
        )

    def _matches(self, text: str) -> Iterator[tuple[int, int, str | None]]:
        """Yield ``(start, end, term)`` per match. ``end`` is inclusive; ``term`` is None for an allowlisted phrase."""
        for end, patterns in self._automaton.iter(_to_confusable_skeleton(text)):
            for pattern, term in patterns.items():
                start = end - len(pattern) + 1
                if all(map(_char_matches, text[start : end + 1], pattern)):
                    yield start, end, term


def normalize_by_length(weight: float, folded_text: str) -> float:
    """Divide a weight by the smoothed word count of the folded text."""
    return weight / (folded_text.count(" ") + 1 + LENGTH_PRIOR)


def _to_confusable_skeleton(folded_text: str) -> str:
    """Map each group of confusable characters to one canonical letter so that a single search covers all variants."""
    for ambiguous_char, (alternate, canonical) in AMBIGUOUS_CHARS.items():
        folded_text = folded_text.replace(ambiguous_char, canonical).replace(
            alternate, canonical
        )
    return folded_text


def _char_matches(found: str, wanted: str) -> bool:
    return found == wanted or wanted in AMBIGUOUS_CHARS.get(found, "")

"""Detect license notices anywhere in a text using word-level template matching."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    flatten,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from itinera.llm.arrays import rebatch_by_bytes
from itinera.llm.documents import texts
from itinera.llm.license_templates import KEY_PHRASES, NOTICES, Template

_TAG_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_BYTE_FOLDING_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = KEY_PHRASES + NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and all template ``matches``, ordered by position.

    Each match has zero-based ``first_word`` and ``last_word`` positions, a ``template`` index and a ``label``. Matches
    may overlap. Words are runs of ASCII letters, digits and non-ASCII characters. No shuffle is needed, and duplicate
    rows and null ids are preserved. A null or empty text has no words and no matches.
    """
    automata = [TemplateAutomaton(template) for template in templates]
    return texts(docs).mapInArrow(
        partial(_scan_batches, automata), from_arrow_schema(_RESULT_SCHEMA)
    )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return array_join(array_sort(array_distinct(matches["label"])), ",")


def count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match."""
    positions = transform(
        matches, lambda match: sequence(match["first_word"], match["last_word"])
    )
    return size(array_distinct(flatten(positions)))


class TemplateAutomaton:
    """A template compiled to a nondeterministic finite automaton (NFA) over words.

    State ``n`` expects the template's ``n``-th word, or any word in a variable region. Optional and variable regions
    add epsilon transitions. The state after the last word is the accepting state.

    An unbounded variable region is a single state with a self-loop. It tracks only the partial match that entered it
    most recently, and only until that match is accepted, so two notices never merge with the text between them. At the
    start or end of a template, where no literal text terminates the region, it stops at the end of the line.
    """

    def __init__(self, template: Template):
        self.label = template.label
        self._expected, epsilon_transitions, self._loops, self.mandatory = (
            _compile_template(template.markup)
        )
        self._reachable = [{state} for state in range(len(self._expected) + 1)]
        for source, target in sorted(epsilon_transitions, reverse=True):
            self._reachable[source] |= self._reachable[target]
        # A match must start at a literal word, not inside a variable region.
        self._initial = [
            state for state in self._reachable[0] if self._expected[state] is not None
        ]

    def matches(
        self, words: Sequence[bytes], line_starts: Container[int] = ()
    ) -> list[tuple[int, int]]:
        """Return the first and last word position of each match, extended as far as possible in both directions."""
        start_words = {self._expected[state] for state in self._initial}
        accept_state = len(self._expected)
        enclosed_loops = {
            state for state in self._loops if accept_state not in self._reachable[state]
        }
        active_states: dict[int, int] = {}
        match_spans: dict[int, int] = {}
        for position, word in enumerate(words):
            if word in start_words:
                active_states = dict.fromkeys(self._initial, position) | active_states
            if active_states:
                active_states = self._read(active_states, word, position in line_starts)
                if accept_state in active_states:
                    match_start = active_states.pop(accept_state)
                    match_spans[match_start] = position
                    active_states = {
                        state: start
                        for state, start in active_states.items()
                        if start > match_start or state not in enclosed_loops
                    }
        return list(match_spans.items())

    def _read(
        self, active_states: dict[int, int], word: bytes, starts_line: bool
    ) -> dict[int, int]:
        """Consume one word and return the next states, each mapped to its earliest start position.

        A partial match that enters a loop state replaces the one already there.
        """
        next_states: dict[int, int] = {}
        for state, start in active_states.items():
            if self._expected[state] in (word, None) and state not in self._loops:
                for target in self._reachable[state + 1]:
                    next_states[target] = min(start, next_states.get(target, start))
        for state, crosses_lines in self._loops.items():
            if state in active_states and (crosses_lines or not starts_line):
                next_states = (
                    dict.fromkeys(self._reachable[state], active_states[state])
                    | next_states
                )
        return next_states


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing only ASCII letters."""
    return text.translate(_BYTE_FOLDING_TABLE).split()


def find_line_starts(text: bytes) -> set[int]:
    """Return the word positions at which a new line begins."""
    return set(accumulate(len(split_words(line)) for line in text.splitlines()))


def _compile_template(
    markup: str,
) -> tuple[list[bytes | None], list[tuple[int, int]], dict[int, bool], set[bytes]]:
    """Compile markup into the expected word per state, epsilon transitions, loop states and mandatory words."""
    expected = []
    epsilon_transitions = []
    loops = {}
    mandatory = set()
    open_regions = []
    parts = ["", "", *_TAG_PATTERN.split(markup)]
    tags = parts[::3]
    literals = [split_words(literal.encode()) for literal in parts[2::3]]
    depths = accumulate(
        (tag == "beginOptional") - (tag == "endOptional") for tag in tags
    )
    is_mandatory = [bool(words) and not depth for words, depth in zip(literals, depths)]
    for index, (tag, fields, words) in enumerate(zip(tags, parts[1::3], literals)):
        if tag == "beginOptional":
            open_regions.append(len(expected))
        elif tag == "endOptional":
            if not open_regions:
                raise ValueError(
                    f"An optional region ends that has not begun: {markup}"
                )
            epsilon_transitions.append((open_regions.pop(), len(expected)))
        elif tag == "var":
            limit = re.search(r";\s*words=(\d+)", fields)
            if not limit:
                between_mandatory_words = mandatory and any(is_mandatory[index:])
                loops[len(expected)] = bool(
                    between_mandatory_words or (literals[index - 1] and words)
                )
            region = range(
                len(expected), len(expected) + (int(limit[1]) if limit else 1)
            )
            epsilon_transitions += [(state, region.stop) for state in region]
            expected += [None] * len(region)
        expected += words
        if not open_regions:
            mandatory.update(words)
    if open_regions or not mandatory:
        raise ValueError(
            f"A template needs mandatory words and an end to each optional region: {markup}"
        )
    return expected, epsilon_transitions, loops, mandatory


def _scan_batches(
    automata: Sequence[TemplateAutomaton], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    mandatory_words = set().union(*(automaton.mandatory for automaton in automata))
    for batch in rebatch_by_bytes(batches, "text", 1 << 22):
        word_counts, matches_per_doc = [], []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            words = split_words(text)
            present_words = mandatory_words.intersection(words)
            matches = (
                (first_word, last_word, template_index, automaton.label)
                for template_index, automaton in enumerate(automata)
                if automaton.mandatory <= present_words
                for first_word, last_word in automaton.matches(
                    words, find_line_starts(text)
                )
            )
            word_counts.append(len(words))
            matches_per_doc.append(sorted(matches))
        yield pa.record_batch(
            [batch["doc_id"], word_counts, matches_per_doc], schema=_RESULT_SCHEMA
        )

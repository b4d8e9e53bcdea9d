"""Licence detection by template matching, modelled on the SPDX matching guidelines.

Texts and templates are tokenised into words: runs of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased. Punctuation, comment markers and line breaks are therefore ignored.
All template text is required, except for these regions:

- ``<<beginOptional>> ... <<endOptional>>`` may be omitted. Optional regions can be nested.
- ``<<var;name=holder;words=1-12>>`` matches any one to twelve words.
- ``<<var;name=verb;match=licensed|made available>>`` matches one of the listed alternatives.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barmart.llm.arrays import WORD_TRANSLATION_TABLE
from barmart.llm.frames import to_utf8_bytes, with_struct_fields
from barmart.llm.license_templates import TEMPLATES

_FINDINGS_SCHEMA = """n_words long, licensed_words long,
    licenses array<struct<label: string, template: int, start_word: long, end_word: long>>"""
_ANY_WORD = None


def tokenise_words(text: bytes) -> list[bytes]:
    """Split a text or template into the normalised words used for matching."""
    return text.translate(WORD_TRANSLATION_TABLE).split()


class TokenAutomaton:
    """A template compiled to an NFA with one state per word and no epsilon transitions.

    The text is scanned backwards, so every accepting position is the start of a match and a single
    pass finds all matches, including overlapping ones.
    """

    def __init__(self, template: str):
        # State 0 precedes the first word. Every other state consumes one word.
        self._reads: list[bytes | None] = [b""]
        self._before: list[set[int]] = [set()]
        self.mandatory: set[bytes] = set()
        frontier, optional_stack = {0}, []
        for index, part in enumerate(re.split(r"<<(.*?)>>", template, flags=re.DOTALL)):
            if index % 2 == 0:
                words = tokenise_words(part.encode())
                frontier = self._append(frontier, words)
                self.mandatory.update(() if optional_stack else words)
            elif part == "beginOptional":
                optional_stack.append(frontier)
            elif part == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            else:
                frontier = self._append_variable(frontier, part)
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"A template needs closed regions and a mandatory word: {template!r}"
            )
        self._last = frontier

    def _append(self, frontier: set[int], words: Sequence[bytes | None]) -> set[int]:
        for word in words:
            self._reads.append(word)
            self._before.append(frontier)
            frontier = {len(self._reads) - 1}
        return frontier

    def _append_variable(self, frontier: set[int], tag: str) -> set[int]:
        if choices_match := re.fullmatch(r"var;name=\w+;match=(.+)", tag, re.DOTALL):
            choices = [
                tokenise_words(choice.encode())
                for choice in choices_match[1].split("|")
            ]
            return set().union(*(self._append(frontier, words) for words in choices))
        if range_match := re.fullmatch(r"var;name=\w+;words=(\d+)-(\d+)", tag):
            min_words = int(range_match[1])
            max_words = int(range_match[2])
            end_states = frontier = self._append(frontier, [_ANY_WORD] * min_words)
            for _ in range(max_words - min_words):
                frontier = self._append(frontier, [_ANY_WORD])
                end_states = end_states | frontier
            return end_states
        raise ValueError(f"Unknown or misplaced markup: <<{tag}>>")

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) word indices of the longest match at each start position."""
        state_words = self._reads
        predecessors = self._before
        final_words = {state_words[state] for state in self._last}
        ends_with_wildcard = _ANY_WORD in final_words
        end_by_state: dict[int, int] = {}
        for position in reversed(range(len(words))):
            word = words[position]
            if not (end_by_state or ends_with_wildcard or word in final_words):
                continue
            active_states = dict.fromkeys(self._last, position + 1) | end_by_state
            end_by_state = {}
            for state, end in active_states.items():
                if state_words[state] in (word, _ANY_WORD):
                    for predecessor in predecessors[state]:
                        end_by_state[predecessor] = max(
                            end, end_by_state.get(predecessor, 0)
                        )
            if 0 in end_by_state:
                yield position, end_by_state.pop(0)


class LicenseScanner:
    """Scans texts for licences, running only the automata whose mandatory words are all present."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._automata = [
            (label, TokenAutomaton(template)) for label, template in templates
        ]
        self._vocabulary = set().union(
            *(automaton.mandatory for _, automaton in self._automata)
        )

    def scan(self, text: bytes) -> dict:
        """Scan one text and return the values of the columns that `scan_licenses` adds."""
        words = tokenise_words(text)
        present_words = self._vocabulary.intersection(words)
        spans = sorted(
            (start, template_index, end, label)
            for template_index, (label, automaton) in enumerate(self._automata)
            if automaton.mandatory <= present_words
            for start, end in automaton.matches(words)
        )
        num_covered = max_end = 0
        for start, _, end, _ in spans:
            num_covered += max(end - max(start, max_end), 0)
            max_end = max(max_end, end)
        matches = [
            (label, template_index, start, end)
            for start, template_index, end, label in spans
        ]
        return {
            "n_words": len(words),
            "licensed_words": num_covered,
            "licenses": matches,
        }


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Match (label, template) pairs against each document's full ``text``, without a shuffle.

    Adds ``n_words``, ``licensed_words`` (words covered by any match) and ``licenses``. Each match
    has a ``label``, a ``template`` index, a ``start_word`` and an exclusive ``end_word``. Indices
    are zero-based, and matches are sorted by start, then template. Null or empty text has no words.
    """
    scanner = LicenseScanner(templates)
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.scan, texts.to_pylist()), arrow_type)

    return with_struct_fields(docs, scan_batch(to_utf8_bytes()))

"""Detect license text using finite automata compiled from template markup.

Texts and templates are both tokenized into words: runs of ASCII letters, digits and any non-ASCII
characters, with A-Z lowercased. Matching therefore ignores punctuation, layout and comment markers,
but requires every mandatory word to appear in order.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gaugeworks.llm.batches import map_texts, with_struct_fields
from gaugeworks.llm.license_templates import TEMPLATES, Template

MAX_REPLACEABLE_WORDS = 30

_ANY_WORD = b""
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_TAG = re.compile(r'<<(\w+)((?:"[^"]*"|[^">])*)>>')
_RESULT_SCHEMA = (
    "n_words bigint, licenses array<struct<"
    "label: string, confidence: double, start_word: bigint, end_word: bigint>>"
)


def scan_licenses(
    docs: DataFrame, text: str = "text", templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the full text.

    Each match has the template's ``label`` and ``confidence``, a zero-based ``start_word``, and the
    exclusive ``end_word`` of the longest match from that start. Matches may overlap and are sorted
    by start position, then by template order. A null or empty text has no words and no matches.
    """
    automata = [Automaton.compile(template.markup) for template in templates]
    keywords = {max(automaton.mandatory, key=len) for automaton in automata}

    def scan_text(content: str) -> tuple[int, list]:
        words = split_words(content)
        vocabulary = set() if keywords.isdisjoint(words) else set(words)
        matches = [
            (template.label, template.confidence, *span)
            for template, automaton in zip(templates, automata if vocabulary else ())
            if vocabulary.issuperset(automaton.mandatory)
            for span in automaton.find(words)
        ]
        return len(words), sorted(matches, key=lambda match: match[2])

    return with_struct_fields(
        docs,
        map_texts(
            text, _RESULT_SCHEMA, lambda: lambda texts: list(map(scan_text, texts))
        ),
    )


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


@dataclass
class Automaton:
    """A position automaton with one state per template word and no epsilon transitions.

    Attributes:
        moves: the transition table, mapping words to next states for each state. State 0 is initial.
        accepting: the states in which a match may end.
        mandatory: the words that every match must contain.
    """

    moves: list[dict[bytes, list[int]]] = field(default_factory=lambda: [{}])
    accepting: set[int] = field(default_factory=set)
    mandatory: list[bytes] = field(default_factory=list)

    @classmethod
    def compile(cls, markup: str) -> "Automaton":
        """Compile the markup from left to right, tracking the current set of end states."""
        automaton, states, optional_stack = cls(), {0}, []
        parts = [*_TAG.split(markup), None, None]
        for literal, tag, attributes in zip(parts[::3], parts[1::3], parts[2::3]):
            states = automaton._append(states, split_words(literal))
            automaton.mandatory += [] if optional_stack else split_words(literal)
            if tag == "beginOptional":
                optional_stack.append(states)
            elif tag == "endOptional" and optional_stack:
                states = states | optional_stack.pop()
            elif tag == "var":
                states = automaton._region(
                    states, dict(re.findall(r'(\w+)="([^"]*)"', attributes))
                )
            elif tag:
                raise ValueError(f"Unexpected <<{tag}>> in a template")
        if optional_stack or not automaton.mandatory:
            raise ValueError(
                "A template must close its optional regions and have a mandatory word"
            )
        automaton.accepting = states
        return automaton

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` span of the longest match at each matching start position."""
        initial_transitions = self.moves[0]
        for start in [
            i
            for i, word in enumerate(words)
            if word in initial_transitions or _ANY_WORD in initial_transitions
        ]:
            states, position, end = {0}, start, None
            while states and position < len(words):
                states = {
                    target
                    for state in states
                    for word in (words[position], _ANY_WORD)
                    for target in self.moves[state].get(word, ())
                }
                position += 1
                end = position if states & self.accepting else end
            if end:
                yield start, end

    def _append(self, states: set[int], words: list[bytes]) -> set[int]:
        for word in words:
            for state in states:
                self.moves[state].setdefault(word, []).append(len(self.moves))
            states = {len(self.moves)}
            self.moves.append({})
        return states

    def _region(self, states: set[int], attributes: dict[str, str]) -> set[int]:
        if re.fullmatch(r"[\w ,/|-]+", alternatives := attributes.get("match", "")):
            return set().union(
                *(
                    self._append(states, split_words(alt))
                    for alt in alternatives.split("|")
                )
            )
        end_states = set(states)
        for _ in range(int(attributes.get("words", MAX_REPLACEABLE_WORDS))):
            states = self._append(states, [_ANY_WORD])
            end_states |= states
        return end_states

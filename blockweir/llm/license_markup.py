"""Compile license templates in SPDX matching markup to word-level automata.

    <<beginOptional>> optional text <<endOptional>>
    <<var;name="holder";words="1-12">>          any words, with a count in the given range
    <<var;name="noun";match="software|work">>   one of the listed alternatives
    <<var;name="year";match=".{0,40}">>         as many words as could fit in that many characters; also .+ and .*

All other text is required. Case, whitespace and ASCII punctuation are ignored, so comment markers and line breaks do
not affect a match. Any other regular expression in `match` is rejected, since it would be parsed as literal text.
"""

import re
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blockweir.llm.words import NOT_ALPHANUMERIC, Words

_DEFAULT_WORD_RANGE = "1-20"

# The length limit that SPDX's own templates use for open-ended replaceable text.
_OPEN_ENDED_CHAR_LIMIT = 5000
_WILDCARD_PATTERN = re.compile(
    r"\.(?:(?P<sign>[*+])|\{(?P<least>\d+),(?P<most>\d*)\})\??"
)
_ALTERNATIVES_PATTERN = re.compile(
    r"(\((?:\?:)?)?(?P<choice>(?:[^\\()\[\]{}*+?^$]|\\[^\w|])*)(?(1)\)(?P<optional>\?)?)"
)


class Transition(NamedTuple):
    """A transition to a later state that consumes a specific word, any word, or nothing (epsilon)."""

    target: int
    takes_word: bool
    word: int | None = None


def tokenize_license_texts(texts: pa.Array) -> Words:
    """Split texts into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


@dataclass
class Automaton:
    """An acyclic NFA that starts in state 0 and accepts in its last state."""

    steps: list[list[Transition]] = field(default_factory=lambda: [[]])

    @classmethod
    def compile(cls, markup: str) -> "Automaton":
        """Compile a template. Raises ValueError if the markup is invalid or a match could start with a wildcard."""
        automaton, optional_starts = cls(), []
        for index, segment in enumerate(
            re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)
        ):
            tag = segment.partition(";")[0].strip()
            attributes = dict(re.findall(r'(\w+)="([^"]*)"', segment))
            if index % 2 == 0:
                automaton._add_choice([segment])
            elif tag == "beginOptional":
                optional_starts.append(automaton.last)
            elif tag == "endOptional" and optional_starts:
                automaton._join([optional_starts.pop(), automaton.last])
            elif tag == "var" and "match" in attributes:
                automaton._add_pattern(attributes["match"])
            elif tag == "var":
                automaton._add_gap(
                    *map(
                        int, attributes.get("words", _DEFAULT_WORD_RANGE).split("-", 1)
                    )
                )
            else:
                raise ValueError(f"unexpected markup <<{segment}>>")
        if optional_starts:
            raise ValueError("an optional region is not closed")
        automaton.first_words()
        return automaton

    @property
    def last(self) -> int:
        return len(self.steps) - 1

    def first_words(self) -> set[int]:
        """Return the fingerprints of the words that can start a match."""
        reachable, words = {0}, set()
        for state, transitions in enumerate(self.steps):
            if state in reachable:
                reachable.update(
                    transition.target
                    for transition in transitions
                    if not transition.takes_word
                )
                words.update(
                    transition.word
                    for transition in transitions
                    if transition.takes_word
                )
        if None in words or self.last in reachable:
            raise ValueError(
                "a template must begin with wording, and some of it must be mandatory"
            )
        return words

    def run(
        self, fingerprints: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        """Return the (start, end) spans of matches in the word fingerprints, vectorized over all `starts`.

        States are processed in order, each with the runs that reach it. Runs at the same position are deduplicated,
        keeping the earliest start, so a state never has more runs than there are words. `text_ends` holds the end
        offset of the text containing each start.
        """
        pending = {0: [np.column_stack([starts, starts, text_ends])]}
        while pending:
            state = min(pending)
            runs = _earliest_per_position(pending.pop(state))
            if state == self.last:
                return runs[:, :2]
            for transition in self.steps[state]:
                next_runs = runs
                if transition.takes_word:
                    next_runs = runs[runs[:, 1] < runs[:, 2]]
                    if transition.word is not None:
                        next_runs = next_runs[
                            fingerprints[next_runs[:, 1]] == np.uint64(transition.word)
                        ]
                    next_runs = next_runs + (0, 1, 0)
                if len(next_runs):
                    pending.setdefault(transition.target, []).append(next_runs)
        return np.empty((0, 2), np.int64)

    def _add_state(self, source: int, word: int | None) -> int:
        self.steps.append([])
        self.steps[source].append(Transition(self.last, True, word))
        return self.last

    def _join(self, sources: list[int]) -> None:
        self.steps.append([])
        for source in set(sources):
            self.steps[source].append(Transition(self.last, False))

    def _add_pattern(self, pattern: str) -> None:
        if wildcard := _WILDCARD_PATTERN.fullmatch(pattern):
            requires_word = wildcard["sign"] == "+" or int(wildcard["least"] or 0) > 0
            self._add_gap(
                int(requires_word),
                (int(wildcard["most"] or _OPEN_ENDED_CHAR_LIMIT) + 1) // 2,
            )
        elif alternation := _ALTERNATIVES_PATTERN.fullmatch(pattern):
            self._add_choice(
                alternation["choice"].split("|") + [""] * bool(alternation["optional"])
            )
        else:
            raise ValueError(
                f"the pattern {pattern!r} is neither a choice of wordings nor a run of any characters"
            )

    def _add_choice(self, alternatives: list[str]) -> None:
        start_state, end_states = self.last, []
        for alternative in alternatives:
            state = start_state
            for word in (
                tokenize_license_texts(pa.array([alternative])).fingerprints().tolist()
            ):
                state = self._add_state(state, word)
            end_states.append(state)
        self._join(end_states)

    def _add_gap(self, min_words: int, max_words: int) -> None:
        if not 0 <= min_words <= max_words:
            raise ValueError(
                "a replaceable region needs a range of words, such as 1-12"
            )
        states = [
            self.last,
            *(self._add_state(self.last, None) for _ in range(max_words)),
        ]
        self._join(states[min_words:])


def _earliest_per_position(incoming_runs: list[np.ndarray]) -> np.ndarray:
    if len(incoming_runs) == 1:
        return incoming_runs[0]
    runs = np.concatenate(incoming_runs)
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2], runs[:, 1]))]
    return runs[np.append(True, (runs[1:, 1:] != runs[:-1, 1:]).any(axis=1))]

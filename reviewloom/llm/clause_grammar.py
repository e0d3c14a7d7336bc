"""A finite-state grammar for detecting abusive clauses.

Five small transducers read a clause's word classes and tag each word with flags. They compose into one deterministic
transducer that emits a pattern at the end of each insult or threat. The pattern records the type of abuse and whether
it is targeted, negated or reported speech. The weight of a path is the sum of the weights of its patterns.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import Flag, IntEnum, auto
from functools import cache, reduce
from itertools import product
from typing import NamedTuple

NEGATION_WINDOW = 4
THREAT_WINDOW = 3


class WordClass(IntEnum):
    """The input alphabet of the transducers."""

    OTHER = 0
    INSULT = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    CONTRAST = auto()
    REPORT = auto()
    SPEAKER = auto()
    QUOTE = auto()
    PAUSE = auto()


class WordFlag(Flag):
    """Flags that the transducers set on a word."""

    NONE = 0
    INSULT = auto()
    THREAT = auto()
    AIMED = auto()
    NEGATED = auto()
    REPORTED = auto()


PATTERNS = [
    kind | negated | reported
    for kind, negated, reported in product(
        (
            WordFlag.INSULT,
            WordFlag.INSULT | WordFlag.AIMED,
            WordFlag.THREAT | WordFlag.AIMED,
        ),
        (WordFlag.NONE, WordFlag.NEGATED),
        (WordFlag.NONE, WordFlag.REPORTED),
    )
]

# English words by class. Words are split on apostrophes, so "isn't", "I'll" and "I've" yield "t", "ll" and "ve".
ENGLISH_LEXICON = {
    WordClass.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scumbag",
    WordClass.VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture",
    WordClass.INTENT: "going gonna ll must shall should wanna want will",
    WordClass.TARGET: "her him them ya you your yours yourself yourselves",
    WordClass.NEGATION: "cannot hardly neither never no nobody nor not t",
    WordClass.CONTRAST: "although because but however though yet",
    WordClass.REPORT: "alleged called claimed quoted reported said says shouted told wrote yelled",
    WordClass.SPEAKER: "i ve we",
}


class Transducer(NamedTuple):
    """A deterministic transducer: `step` maps a state, a word and its flags to the next state and the updated flags."""

    start: Hashable
    step: Callable[[Hashable, WordClass, WordFlag], tuple[Hashable, WordFlag]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` to `second`."""

    def step(states: tuple, word: WordClass, marks: WordFlag) -> tuple[tuple, WordFlag]:
        first_state, marks = first.step(states[0], word, marks)
        second_state, marks = second.step(states[1], word, marks)
        return (first_state, second_state), marks

    return Transducer((first.start, second.start), step)


def _tag_target(seen: bool, word: WordClass, marks: WordFlag) -> tuple[bool, WordFlag]:
    """Set `AIMED` on the first target word and every word after it."""
    seen = seen or word == WordClass.TARGET
    return seen, marks | WordFlag.AIMED if seen else marks


def _tag_negation(reach: int, word: WordClass, marks: WordFlag) -> tuple[int, WordFlag]:
    """Set `NEGATED` on up to `NEGATION_WINDOW` words after a negation, stopping at a conjunction or a pause."""
    if word in (WordClass.NEGATION, WordClass.CONTRAST, WordClass.PAUSE):
        return NEGATION_WINDOW if word == WordClass.NEGATION else 0, marks
    return max(reach - 1, 0), marks | WordFlag.NEGATED if reach else marks


class _SpeechState(NamedTuple):
    introduced: bool = False
    quoted: bool = False
    after_speaker: bool = False


def _tag_reported_speech(
    state: _SpeechState, word: WordClass, marks: WordFlag
) -> tuple[_SpeechState, WordFlag]:
    """Set `REPORTED` on quoted words, and from a reporting verb not in the first person up to the next conjunction."""
    introduced = (word == WordClass.REPORT and not state.after_speaker) or (
        state.introduced and word != WordClass.CONTRAST
    )
    quoted = state.quoted != (word == WordClass.QUOTE)
    return _SpeechState(introduced, quoted, word == WordClass.SPEAKER), (
        marks | WordFlag.REPORTED if introduced or quoted else marks
    )


def _tag_insult(state: None, word: WordClass, marks: WordFlag) -> tuple[None, WordFlag]:
    """Set `INSULT` on each insulting word."""
    return state, marks | WordFlag.INSULT if word == WordClass.INSULT else marks


_NO_THREAT_STATE = (WordClass.INTENT, 0, WordFlag.NONE)


def _tag_threat(
    state: tuple[WordClass, int, WordFlag], word: WordClass, marks: WordFlag
) -> tuple[tuple[WordClass, int, WordFlag], WordFlag]:
    """Set `THREAT` when an intent, a violent verb and a target occur in close succession. It is negated if the verb is."""
    expected_class, remaining_window, negated = state
    if word == WordClass.INTENT:
        return (WordClass.VIOLENCE, THREAT_WINDOW, WordFlag.NONE), marks
    if word == expected_class == WordClass.VIOLENCE:
        return (WordClass.TARGET, THREAT_WINDOW, marks & WordFlag.NEGATED), marks
    if word == expected_class == WordClass.TARGET:
        return _NO_THREAT_STATE, marks | negated | WordFlag.THREAT
    return (
        (expected_class, remaining_window - 1, negated)
        if remaining_window
        else _NO_THREAT_STATE
    ), marks


GRAMMAR = reduce(
    compose,
    [
        Transducer(False, _tag_target),
        Transducer(0, _tag_negation),
        Transducer(_SpeechState(), _tag_reported_speech),
        Transducer(None, _tag_insult),
        Transducer(_NO_THREAT_STATE, _tag_threat),
    ],
)


@cache
def _build_transition_table() -> list[list[tuple[int, int | None]]]:
    """Map each reachable state and word class to the next state and the index of the emitted pattern, if any."""
    states = [GRAMMAR.start]
    state_ids = {GRAMMAR.start: 0}
    transitions = []
    for state in states:
        transitions.append([])
        for word in WordClass:
            next_state, marks = GRAMMAR.step(state, word, WordFlag.NONE)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions[-1].append(
                (
                    state_ids[next_state],
                    PATTERNS.index(marks) if marks in PATTERNS else None,
                )
            )
    return transitions


def match_clause(words: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Yield (word position, pattern index) for each word in a clause that completes one of `PATTERNS`."""
    transitions, state = _build_transition_table(), 0
    for position, word in enumerate(words):
        state, pattern = transitions[state][word]
        if pattern is not None:
            yield position, pattern

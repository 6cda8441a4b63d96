"""A weighted finite-state grammar for detecting abusive clauses.

Each transducer reads the word classes of a clause from left to right, optionally rewrites them,
and assigns each word a weight factor. The composed transducer outputs ``ABUSE`` for the words that
contribute to the clause's weight.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

CLASSES = range(10)
(
    WORD,
    INSULT,
    INTENSIFIER,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORTING,
    QUOTE,
    ABUSE,
) = CLASSES

# (next state, output class, weight factor)
Arc = tuple[Hashable, int, float]

# Number of words for which a cue stays in effect.
_NEGATION_WINDOW = 3
_TARGET_WINDOW = 5
_THREAT_WINDOW = 3


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with initial state 0 and one arc per state and word class."""

    arcs: list[list[Arc]]

    @classmethod
    def from_rule(
        cls, initial_state: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``initial_state`` via ``transition``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            state_arcs = [transition(state, symbol) for symbol in CLASSES]
            for next_state, _, _ in state_arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output, factor)
                    for next_state, output, factor in state_arcs
                ]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, multiplying the factors."""

        def composed_transition(states: tuple[int, int], symbol: int) -> Arc:
            left_state, intermediate, left_factor = self.arcs[states[0]][symbol]
            right_state, output, right_factor = other.arcs[states[1]][intermediate]
            return (left_state, right_state), output, left_factor * right_factor

        return self.from_rule((0, 0), composed_transition)

    def weigh(self, words: Iterable[tuple[int, float]]) -> float:
        """Return the total ``ABUSE`` weight of a clause, given each word's class and weight."""
        state, total = 0, 0.0
        for symbol, weight in words:
            state, output, factor = self.arcs[state][symbol]
            if output == ABUSE:
                total += weight * factor
        return total


def _reported_speech_transition(state: str, symbol: int) -> Arc:
    """Weight abuse in quotes or after a reporting verb by 0.25, since it is not the author's own."""
    if symbol == QUOTE:
        return ("own" if state == "quoted" else "quoted"), WORD, 1.0
    if symbol == REPORTING and state == "own":
        return "reported", WORD, 1.0
    return state, symbol, 1.0 if state == "own" else 0.25


def _negation_transition(words_left: int, symbol: int) -> Arc:
    """Rewrite an insult or violent verb to ``WORD`` if it closely follows a negation."""
    if symbol == NEGATION:
        return _NEGATION_WINDOW, WORD, 1.0
    if words_left and symbol in (INSULT, VIOLENCE):
        return words_left, WORD, 1.0
    return max(words_left - 1, 0), symbol, 1.0


def _target_transition(words_left: int, symbol: int) -> Arc:
    """Double the weight of an insult that closely follows the person it targets."""
    if symbol == TARGET:
        return _TARGET_WINDOW, TARGET, 1.0
    return (
        max(words_left - 1, 0),
        symbol,
        2.0 if words_left and symbol == INSULT else 1.0,
    )


def _threat_transition(state: tuple[str, int], symbol: int) -> Arc:
    """Output ``ABUSE`` when a target follows a violent verb, weighted by 4 after an intent cue."""
    stage, words_left = state
    if symbol == INTENT:
        return ("announced", _THREAT_WINDOW), WORD, 1.0
    if symbol == VIOLENCE:
        return (
            ("intended" if stage == "announced" else "violent", _THREAT_WINDOW),
            WORD,
            1.0,
        )
    if symbol == TARGET and stage in ("violent", "intended"):
        return ("calm", 0), ABUSE, 4.0 if stage == "intended" else 1.0
    return (stage, words_left - 1) if words_left > 1 else ("calm", 0), symbol, 1.0


def _insult_transition(is_intensified: bool, symbol: int) -> Arc:
    """Rewrite an insult to ``ABUSE``, weighted by 1.5 directly after an intensifier or insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if is_intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def abuse_grammar() -> Transducer:
    """Compose the reported-speech, negation, target, threat and insult transducers."""
    transducers = (
        Transducer.from_rule("own", _reported_speech_transition),
        Transducer.from_rule(0, _negation_transition),
        Transducer.from_rule(0, _target_transition),
        Transducer.from_rule(("calm", 0), _threat_transition),
        Transducer.from_rule(False, _insult_transition),
    )
    return reduce(Transducer.compose, transducers)

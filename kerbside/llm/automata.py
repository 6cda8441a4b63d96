"""Probabilistic automata inferred from example strings by merging states.

The method is ALERGIA: Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a
State Merging Method" (1994).
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""
# Approximate alphabet size. Each state spreads one pseudocount over it to smooth unseen symbols.
_ALPHABET_SIZE = 128


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with transition costs in bits.

    For each state, ``arcs`` maps a symbol to its next state and cost, and ``unseen`` holds the
    cost of any other symbol.
    """

    arcs: list[dict[str, tuple[int, float]]]
    unseen: list[float]

    def bits(self, string: str) -> float:
        """Return the string's negative log2-likelihood. Unseen symbols do not change the state."""
        state, total = 0, 0.0
        for symbol in (*string, _END_SYMBOL):
            state, cost = self.arcs[state].get(symbol) or (state, self.unseen[state])
            total += cost
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    onward: dict = field(default_factory=dict)

    def cost(self, symbol: str | None) -> float:
        return -math.log2(
            (self.counts[symbol] + 1 / _ALPHABET_SIZE) / (self.counts.total() + 1)
        )


def infer_automaton(strings: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build the prefix tree of ``strings`` and merge statistically compatible states.

    Uses red-blue merging from the root, most frequent transition first. A state compatible with
    several red (retained) states is merged into the one that gives its symbols the highest
    likelihood.
    """
    red_states = {_build_prefix_tree(sorted(strings)): 0}
    while frontier := [
        (state, symbol)
        for state in red_states
        for symbol, target in state.onward.items()
        if target not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda arc: arc[0].counts[arc[1]])
        child = parent.onward[symbol]
        merge_costs = {
            state: sum(count * state.cost(sym) for sym, count in child.counts.items())
            for state in red_states
            if _are_compatible(state, child, significance)
        }
        if merge_costs:
            parent.onward[symbol] = min(merge_costs, key=merge_costs.get)
            _fold_subtree(parent.onward[symbol], child)
        else:
            red_states[child] = len(red_states)
    arcs = [
        {
            sym: (red_states[state.onward.get(sym, state)], state.cost(sym))
            for sym in state.counts
        }
        for state in red_states
    ]
    return Automaton(arcs, [state.cost(None) for state in red_states])


def _build_prefix_tree(strings: Iterable[str]) -> _State:
    root = _State()
    for string in strings:
        state = root
        for symbol in string:
            state.counts[symbol] += 1
            state = state.onward.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Check that symbol probabilities agree within the Hoeffding bound along all shared paths."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        symbols = left.counts.keys() | right.counts.keys()
        max_diff = max(
            abs(left.counts[symbol] / n - right.counts[symbol] / m)
            for symbol in symbols
        )
        if max_diff > scale * (n**-0.5 + m**-0.5):
            return False
        shared_symbols = left.onward.keys() & right.onward.keys()
        stack += [
            (left.onward[symbol], right.onward[symbol]) for symbol in shared_symbols
        ]
    return True


def _fold_subtree(state: _State, subtree: _State) -> None:
    """Merge ``subtree`` into ``state``, summing counts on shared paths and attaching new ones."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.onward.items():
            if symbol in target.onward:
                stack.append((target.onward[symbol], child))
            else:
                target.onward[symbol] = child

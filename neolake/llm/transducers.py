"""Deterministic weighted finite-state transducers with one output symbol per input symbol and additive weights."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function: ``arc(state, symbol)`` returns (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers into one, feeding the output of each to the next."""

    def arc(states: tuple, symbol: Hashable) -> tuple[tuple, Hashable, float]:
        next_states, total_weight = [], 0.0
        for transducer, state in zip(transducers, states):
            state, symbol, weight = transducer.arc(state, symbol)
            next_states.append(state)
            total_weight += weight
        return tuple(next_states), symbol, total_weight

    return Transducer(tuple(transducer.start for transducer in transducers), arc)


class ArcTable:
    """Transition and weight tables for a transducer's reachable states. Symbols are encoded as alphabet indices."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[Hashable]):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._targets, weights = [], []
        for state in states:
            arcs = [transducer.arc(state, symbol) for symbol in alphabet]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            self._targets.append([state_ids[target] for target, _, _ in arcs])
            weights.append([weight for _, _, weight in arcs])
        self._weights = np.array(weights)

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Run the transducer over ``symbols`` from its start state and return the weight of each arc taken."""
        targets = self._targets
        path = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        return self._weights[np.fromiter(path, np.int64, len(symbols)), symbols]

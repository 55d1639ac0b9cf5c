"""Probabilistic automata inferred from example strings by merging prefix-tree states.

Examples form a tree of prefixes with counts. Going from the root, each state is merged with an
earlier one when their futures are statistically alike (Hoeffding's bound on every symbol's and
the end's share, at every depth); otherwise it stays as a state of its own.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""


@dataclass
class State:
    ends: int = 0
    passes: int = 0  # strings that reach the state
    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)


class Automaton:
    """States reached symbol by symbol from state 0, with the share of strings on each way."""

    def __init__(self, strings: Iterable[str], alpha: float = 0.05):
        self.states = [State()]
        for string in strings:
            self._add(string)
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _add(self, string: str) -> None:
        at = self.states[0]
        at.passes += 1
        for symbol in string:
            at.counts[symbol] = at.counts.get(symbol, 0) + 1
            if symbol not in at.next:
                at.next[symbol] = len(self.states)
                self.states.append(State())
            at = self.states[at.next[symbol]]
            at.passes += 1
        at.ends += 1

    def _alike(self, a: int, b: int) -> bool:
        pairs, seen = [(a, b)], set()
        while pairs:
            pair = pairs.pop()
            if pair in seen:
                continue
            seen.add(pair)
            x, y = self.states[pair[0]], self.states[pair[1]]
            limit = self.bound * (x.passes ** -0.5 + y.passes ** -0.5)
            if limit >= 1:
                continue  # too few strings to tell apart, here and further on
            if abs(x.ends / x.passes - y.ends / y.passes) > limit:
                return False
            for symbol in x.counts.keys() | y.counts.keys():
                if abs(x.counts.get(symbol, 0) / x.passes - y.counts.get(symbol, 0) / y.passes) > limit:
                    return False
                if symbol in x.next and symbol in y.next:
                    pairs.append((x.next[symbol], y.next[symbol]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.states[a], self.states[b]
            x.ends += y.ends
            x.passes += y.passes
            for symbol, count in y.counts.items():
                x.counts[symbol] = x.counts.get(symbol, 0) + count
                if symbol in x.next:
                    pairs.append((x.next[symbol], y.next[symbol]))
                else:
                    x.next[symbol] = y.next[symbol]

    def _merge_states(self) -> None:
        settled = [0]
        waiting = deque((0, symbol) for symbol in sorted(self.states[0].next))
        while waiting:
            source, symbol = waiting.popleft()
            target = self.states[source].next[symbol]
            if target in settled:
                continue
            match = next((s for s in settled if self._alike(s, target)), None)
            if match is None:
                settled.append(target)
                waiting.extend((target, s) for s in sorted(self.states[target].next))
            else:
                self.states[source].next[symbol] = match
                self._fold(match, target)
                waiting.extend((match, s) for s in sorted(self.states[match].next)
                               if self.states[match].next[s] not in settled)
        number = {state: i for i, state in enumerate(settled)}
        self.states = [self.states[s] for s in settled]
        for state in self.states:
            state.next = {symbol: number[target] for symbol, target in state.next.items()}

    def log_likelihood(self, string: str, symbols: int) -> float:
        """Mean log-probability per step, the end included; ``symbols`` is the alphabet's size.

        A step never seen has half a string's share and leads back to the start.
        """
        at, total = 0, 0.0
        for symbol in [*string, END]:
            state = self.states[at]
            count = state.counts.get(symbol, 0) if symbol else state.ends
            total += math.log((count + 0.5) / (state.passes + 0.5 * (symbols + 1)))
            at = state.next.get(symbol, 0)
        return total / (len(string) + 1)

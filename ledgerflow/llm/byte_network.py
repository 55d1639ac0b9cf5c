"""A small bidirectional gated recurrent network over bytes, in numpy.

Windows of bytes are read forwards and backwards by one recurrent layer each; both states at a
byte give the probabilities of its label. Training is backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64  # bytes read as one sequence
PAD = 256  # input symbol behind the end of a text


@dataclass
class Layer:
    """Gated recurrent units: per symbol and from the last state, the inputs of the update gate,
    the reset gate and the new state. Arrays are (units, sequences), which numpy reads fastest."""

    symbols: np.ndarray  # (3 units, 257)
    state: np.ndarray  # (3 units, units)

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step of ``codes`` (steps, sequences); ``keep`` collects the gates."""
        units = self.state.shape[1]
        last = np.zeros((units, codes.shape[1]), dtype=np.float32)
        states = np.empty((len(codes), *last.shape), dtype=np.float32)
        for step, symbols in enumerate(codes):
            given = np.take(self.symbols, symbols.astype(np.intp), axis=1, mode="clip")
            carried = self.state @ last
            gates = given[:2 * units] + carried[:2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:units], gates[units:]
            new = reset * carried[2 * units:]
            new += given[2 * units:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((last, update, reset, new, carried[2 * units:]))
            last = np.subtract(last, new, out=states[step])
            last *= update
            last += new
        return states

    def backward(self, codes: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of both tables, from the loss's slopes at every state."""
        by_symbol, by_state = np.zeros_like(self.symbols.T), np.zeros_like(self.state)
        carry = np.zeros_like(slopes[0])
        for step in range(len(codes) - 1, -1, -1):
            last, update, reset, new, pulled = kept[step]
            slope = slopes[step] + carry
            d_new = slope * (1 - update) * (1 - new * new)
            d_update = slope * (last - new) * update * (1 - update)
            d_reset = d_new * pulled * reset * (1 - reset)
            np.add.at(by_symbol, codes[step], np.concatenate([d_update, d_reset, d_new]).T)
            from_state = np.concatenate([d_update, d_reset, d_new * reset])
            by_state += from_state @ last.T
            carry = slope * update + self.state.T @ from_state
        return [by_symbol.T, by_state]


@dataclass
class ByteNetwork:
    forwards: Layer
    backwards: Layer
    output: np.ndarray  # (labels, 2 units + 1)

    @classmethod
    def random(cls, labels: int, units: int, seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal

        def table(*shape: int, scale: float) -> np.ndarray:
            return draw(0, scale, shape).astype(np.float32)

        layers = [Layer(table(3 * units, PAD + 1, scale=0.5), table(3 * units, units, scale=units ** -0.5))
                  for _ in range(2)]
        return cls(*layers, table(labels, 2 * units + 1, scale=0.1))

    @property
    def tables(self) -> list[np.ndarray]:
        return [self.forwards.symbols, self.forwards.state,
                self.backwards.symbols, self.backwards.state, self.output]

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        units = ahead.shape[1]
        scores = self.output[:, :units] @ ahead
        scores += self.output[:, units:-1] @ back
        scores += self.output[:, -1:]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label(self, codes: np.ndarray) -> np.ndarray:
        """(steps, labels, sequences): label probabilities at each position of ``codes``."""
        return self._probabilities(self.forwards.run(codes), self.backwards.run(codes[::-1])[::-1])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over positions, each sequence having one label."""
        kept_ahead, kept_back = [], []
        ahead = self.forwards.run(codes, kept_ahead)
        back = self.backwards.run(codes[::-1], kept_back)[::-1]
        slope = self._probabilities(ahead, back)
        slope[:, labels, np.arange(codes.shape[1])] -= 1
        slope *= (codes != PAD)[:, None] / np.float32(max(1, (codes != PAD).sum()))
        units = ahead.shape[1]
        states = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)
        output = np.tensordot(slope, states, axes=([0, 2], [0, 2]))
        pulled = self.output[:, :-1].T @ slope
        return [*self.forwards.backward(codes, kept_ahead, pulled[:, :units]),
                *self.backwards.backward(codes[::-1], kept_back, pulled[::-1, units:]), output]

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256,
              rate: float = 0.02, seed: int = 0) -> None:
        """Adam steps on random batches of sequences; ``codes`` is (steps, sequences)."""
        rng = np.random.default_rng(seed)
        means = [(np.zeros_like(t), np.zeros_like(t)) for t in self.tables]
        for step in range(1, steps + 1):
            rows = rng.integers(codes.shape[1], size=batch)
            slowed = rate * min(1.0, 2 * (1 - (step - 1) / steps))
            for table, slope, (first, second) in zip(
                    self.tables, self.gradients(codes[:, rows], labels[rows]), means, strict=True):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                table -= (slowed * first / (1 - 0.9 ** step)
                          / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows (steps, sequences), and the text each window belongs to."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    joined = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True)),
                           dtype=np.uint8).reshape(-1, WINDOW).astype(np.int16)
    owner = np.repeat(np.arange(len(texts)), counts)
    if len(owner):
        ends = np.cumsum(counts)[counts > 0] - 1
        lengths = np.array([len(t) for t in texts])[counts > 0] - (counts[counts > 0] - 1) * WINDOW
        joined[ends] = np.where(np.arange(WINDOW) < lengths[:, None], joined[ends], PAD)
    return np.ascontiguousarray(joined.T), owner

"""A log-bilinear language model over word classes, trained with noise-contrastive estimation.

The two symbols before a word each bring a vector; their sum, multiplied with the vector of the word's
own symbol, gives its score. A symbol stands for a class of words, which may hold a single one; ``EDGE``
stands for the end of a text and for what comes before its start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EDGE = 0


def contexts(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each; ``starts`` marks the first symbol of each text."""
    one = np.concatenate([[EDGE], symbols[:-1]])
    one[starts] = EDGE
    two = np.concatenate([[EDGE], one[:-1]])
    two[starts] = EDGE
    return one, two


def _gather(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` by row."""
    order = np.argsort(rows, kind="stable")
    sorted_rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1]]))
    out = np.zeros((size, values.shape[1]), np.float32)
    out[sorted_rows[first]] = np.add.reduceat(values[order], first, axis=0)
    return out


@dataclass
class Bilinear:
    """Parameters: context vectors for either place, word vectors, and word biases as a last column."""

    one: np.ndarray
    two: np.ndarray
    word: np.ndarray

    @classmethod
    def start(cls, frequency: np.ndarray, width: int = 24, seed: int = 3) -> Bilinear:
        """Before training the model gives each symbol its ``frequency``, whatever comes before."""
        rng, size = np.random.default_rng(seed), len(frequency)
        one, two, word = (rng.normal(0, 0.05, (size, width + 1)).astype(np.float32) for _ in range(3))
        one[:, -1], two[:, -1] = 1, 0
        word[:, -1] = np.log(frequency)
        return cls(one, two, word)

    def train(self, symbols: np.ndarray, starts: np.ndarray, frequency: np.ndarray, state: Training) -> None:
        """One pass over the symbols; each batch is told apart from the same drawn noise symbols."""
        before = contexts(symbols, starts)
        log_noise = np.log(frequency * state.noise).astype(np.float32)
        for at in range(0, len(symbols), state.batch):
            target, i, j = (x[at : at + state.batch] for x in (symbols, *before))
            drawn = np.searchsorted(state.cumulated, state.rng.random(state.noise)).clip(max=len(frequency) - 1)
            context = self.one[i] + self.two[j]
            own, other = self.word[target], self.word[drawn]
            right = 1 / (1 + np.exp(np.einsum("nd,nd->n", context, own) - log_noise[target]))
            wrong = -1 / (1 + np.exp(-(context @ other.T - log_noise[drawn])))
            to_context = right[:, None] * own + wrong @ other
            to_word = _gather(target, right[:, None] * context, len(self.word)) + _gather(drawn, wrong.T @ context, len(self.word))
            to_context[:, -1] = 0  # the last column only carries the bias
            for name, step in (("word", to_word), ("one", _gather(i, to_context, len(self.one))), ("two", _gather(j, to_context, len(self.two)))):
                state.squares[name] += step * step
                getattr(self, name)[:] += state.rate * step / np.sqrt(state.squares[name] + 1)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``a, b, z`` with log p(w | i, j) = a[i, w] + b[j, w] - z[i, j], exactly normalised.

        The sum over all words is one matrix product, because each term splits into a factor of
        either context symbol.
        """
        a, b = self.one @ self.word.T, self.two @ self.word.T
        high_a, high_b = a.max(1, keepdims=True), b.max(1, keepdims=True)
        total = np.exp(a - high_a) @ np.exp(b - high_b).T
        return a, b, np.log(np.maximum(total, 1e-37)) + high_a + high_b.T


class Training:
    """Step sizes and the noise source of one training pass."""

    def __init__(self, model: Bilinear, frequency: np.ndarray, seed: int, batch: int = 4096, noise: int = 32, rate: float = 0.05):
        self.batch, self.noise, self.rate = batch, noise, rate
        self.rng = np.random.default_rng(seed)
        self.cumulated = np.cumsum(frequency)
        self.squares = {n: np.zeros_like(getattr(model, n)) for n in ("one", "two", "word")}

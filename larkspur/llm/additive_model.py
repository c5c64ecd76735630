"""An additive model with pairwise interactions, for yes or no labels.

Every feature is cut into bins and has a table with one number for each bin;
a few pairs of features have tables over both.  Boosting visits the tables in
turns, and each visit adds a small step function, a shallow tree over the bins,
that follows the errors left.  A score is the sum of what the tables say.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

_COARSE_BINS = 8


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> float:
    return -gradient.sum() / (weight.sum() + 1.0)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> int:
    """Where to cut a row of bins so that the two sides explain most; 0 for nowhere."""
    left, left_weight = np.cumsum(gradient), np.cumsum(weight)
    gain = left**2 / (left_weight + 1) + (left[-1] - left) ** 2 / (left_weight[-1] - left_weight + 1)
    return int(np.argmax(gain)) + 1 if gain.max() > gain[-1] + 1e-12 else 0


def _steps(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over the bins of one feature: the value of each bin's leaf."""
    cut = _best_cut(gradient, weight) if depth else 0
    if not cut or cut == len(gradient):
        return np.full(len(gradient), _leaf(gradient, weight))
    return np.concatenate([_steps(gradient[:cut], weight[:cut], depth - 1), _steps(gradient[cut:], weight[cut:], depth - 1)])


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over the bins of two features: one cut of the first, then one of the second on each side."""
    cut = _best_cut(gradient.sum(axis=1), weight.sum(axis=1))
    sides = [slice(0, cut), slice(cut, None)] if 0 < cut < len(gradient) else [slice(None)]
    out = np.zeros_like(gradient)
    for side in sides:
        out[side] = _steps(gradient[side].sum(axis=0), weight[side].sum(axis=0), depth=1)
    return out


class AdditiveModel:
    """The learned tables; ``score`` gives the chance of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, bins: int = 32, pairs: int = 8, rounds: int = 150, rate: float = 0.2):
        """Learn from (rows, features) and the label 0 or 1 of each row.

        Without rows of both labels, every score is about the share of label 1.
        """
        self.bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        quantiles = np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) if len(column) else np.zeros(0) for column in features.T]
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        if 0 < labels.sum() < len(labels):
            placed = self._bins(features)
            total = np.full(len(labels), self.bias)
            for _ in range(rounds):
                for k, table in enumerate(self.tables):
                    change = rate * _steps(*self._errors(total, labels, placed[k], len(table)))
                    table += change
                    total += change[placed[k]]
            self._add_pairs(total, labels, placed, pairs, rounds, rate)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, features.T)]

    def _cells(self, placed: list[np.ndarray], pair: tuple[int, int]) -> np.ndarray:
        """The cell of each row in the coarse grid over two features."""
        first, second = (placed[k] * _COARSE_BINS // len(self.tables[k]) for k in pair)
        return first * _COARSE_BINS + second

    @staticmethod
    def _errors(total: np.ndarray, labels: np.ndarray, bins: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(bins, chance - labels, count), np.bincount(bins, chance * (1 - chance), count)

    def _add_pairs(self, total, labels, placed, pairs, rounds, rate) -> None:
        """Tables for the pairs whose cells explain most of the errors that single features leave."""
        size = _COARSE_BINS * _COARSE_BINS
        gains = {}
        for pair in combinations(range(len(self.tables)), 2):
            gradient, weight = self._errors(total, labels, self._cells(placed, pair), size)
            gains[pair] = (gradient**2 / (weight + 1)).sum()
        self.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
        self.pair_tables = [np.zeros(size) for _ in self.pairs]
        cells = [self._cells(placed, pair) for pair in self.pairs]
        for _ in range(rounds // 2):
            for table, cell in zip(self.pair_tables, cells):
                errors = (part.reshape(_COARSE_BINS, _COARSE_BINS) for part in self._errors(total, labels, cell, size))
                change = rate * _quarters(*errors).ravel()
                table += change
                total += change[cell]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        placed = self._bins(features)
        total = np.full(len(features), self.bias)
        for table, bins in zip(self.tables, placed):
            total += table[bins]
        for pair, table in zip(self.pairs, self.pair_tables):
            total += table[self._cells(placed, pair)]
        return 1 / (1 + np.exp(-total))

"""Gradient-boosted trees for small tables of numbers, with a calibrated threshold."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of trees that ask the same question on each level."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.rounds, self.depth, self.rate, self.cuts = rounds, depth, rate, cuts
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base, self.threshold = 0.0, 0.5

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        columns, limits = [], []
        for column in range(rows.shape[1]):
            for limit in np.unique(np.quantile(rows[:, column], np.linspace(0, 1, self.cuts, endpoint=False))):
                columns.append(column)
                limits.append(limit)
        columns, limits = np.array(columns), np.array(limits)
        above = (rows[:, columns] > limits).astype(float)
        share = labels.mean().clip(0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(rows), self.base)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            leaf, asked = np.zeros(len(rows), dtype=int), []
            for level in range(self.depth):
                gain = np.zeros(len(columns))
                for part in range(1 << level):
                    here = leaf == part
                    up, up_bend = slope[here] @ above[here], bend[here] @ above[here]
                    down, down_bend = slope[here].sum() - up, bend[here].sum() - up_bend
                    gain += up ** 2 / (up_bend + 1) + down ** 2 / (down_bend + 1)
                asked.append(int(gain.argmax()))
                leaf = 2 * leaf + above[:, asked[-1]].astype(int)
            leaves = 1 << self.depth
            values = self.rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + 1)
            self.trees.append((columns[asked], limits[asked], values))
            score += values[leaf]
        return self

    def chance(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.base)
        for columns, limits, values in self.trees:
            leaf = np.zeros(len(rows), dtype=int)
            for answer in (rows[:, columns] > limits).T:
                leaf = 2 * leaf + answer
            score += values[leaf]
        return 1 / (1 + np.exp(-score))

    def calibrate(self, rows: np.ndarray, labels: np.ndarray, precision: float) -> BoostedTrees:
        """Set the lowest threshold above which the share of true rows reaches ``precision``."""
        chance = self.chance(rows)
        order = np.argsort(-chance)
        right = np.cumsum(labels[order]) / np.arange(1, len(rows) + 1)
        enough = np.flatnonzero(right >= precision)
        self.threshold = float(max(0.5, chance[order][enough[-1]])) if len(enough) else 1.0
        return self

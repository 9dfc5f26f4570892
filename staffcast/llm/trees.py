"""A small decision tree for tables of a few dozen labelled rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """``value`` is the leaf's share of positives; inner nodes send ``x[feature] <= limit`` left."""

    value: float
    feature: int = -1
    limit: float = 0.0
    left: Node | None = None
    right: Node | None = None


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int) -> Node:
    """Split where the Gini impurity falls most, midway between neighbouring values."""
    leaf = Node(float(y.mean()))
    if depth == 0 or leaf.value in (0.0, 1.0):
        return leaf
    best, split = leaf.value * (1 - leaf.value) * len(y) - 1e-9, None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            left = x[:, feature] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[left], y[~left]))
            if impurity < best:
                best, split = impurity, (feature, float(limit), left)
    if split is None:
        return leaf
    feature, limit, left = split
    return Node(leaf.value, feature, limit, fit_tree(x[left], y[left], depth - 1), fit_tree(x[~left], y[~left], depth - 1))


def predict(tree: Node, x: np.ndarray) -> np.ndarray:
    if tree.left is None or tree.right is None:
        return np.full(len(x), tree.value)
    left = x[:, tree.feature] <= tree.limit
    out = np.empty(len(x))
    out[left], out[~left] = predict(tree.left, x[left]), predict(tree.right, x[~left])
    return out

"""Reference implementation of boosted tree prediction, traversing each tree one row at a time."""

import numpy as np


def predict_leaves(tree, rows: np.ndarray) -> np.ndarray:
    def find_leaf(row: np.ndarray, node: int = 0) -> int:
        if tree.left[node] < 0:
            return node
        return find_leaf(
            row, tree.left[node] + (row[tree.feature[node]] > tree.threshold[node])
        )

    return np.array([find_leaf(row) for row in rows])


def staged_predictions(booster, rows: np.ndarray) -> np.ndarray:
    """Return the base predictions, followed by the cumulative predictions after each tree."""
    tree_outputs = (tree.value[predict_leaves(tree, rows)] for tree in booster.trees)
    return np.cumsum([np.full(len(rows), booster.mean), *tree_outputs], axis=0)

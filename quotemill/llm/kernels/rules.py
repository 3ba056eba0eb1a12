"""Fit a rule ensemble (RuleFit; Friedman and Popescu, 2008) to a size-bounded sample."""

from collections.abc import Iterator

import numpy as np

# A condition is (feature, threshold, whether the value must exceed it). A decision path is a conjunction of conditions.
Condition = tuple[int, float, bool]
Path = tuple[Condition, ...]

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def evaluate_path(path: Path, features: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that satisfy every condition in ``path``."""
    return np.all(
        [
            (features[:, feature] > threshold) == above
            for feature, threshold, above in path
        ],
        axis=0,
    )


def extract_tree_paths(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int, seed: int
) -> list[Path]:
    """Fit gradient-boosted trees and return the decision paths to their nodes.

    Paths that select the same rows are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    margins = np.zeros(len(labels))
    paths = []
    for _ in range(num_trees):
        residuals = labels - _sigmoid(margins)
        feature_subset = rng.permutation(features.shape[1])[
            : (features.shape[1] + 1) // 2
        ]
        for path, rows, is_leaf in _grow_tree(
            features, residuals, feature_subset, np.arange(len(labels)), (), max_depth
        ):
            paths.append(path)
            if is_leaf:
                margins[rows] += 4 * _LEARNING_RATE * residuals[rows].mean()
    paths_by_mask: dict[bytes, Path] = {}
    for path in sorted(filter(None, paths), key=len):
        paths_by_mask.setdefault(
            np.packbits(evaluate_path(path, features)).tobytes(), path
        )
    return list(paths_by_mask.values())


def _grow_tree(
    features, residuals, feature_subset, rows, path: Path, depth: int
) -> Iterator[tuple[Path, np.ndarray, bool]]:
    """Grow a least-squares regression tree, yielding ``(path, rows, is_leaf)`` for each node."""
    splits = [
        (*_find_best_split(features[rows, feature], residuals[rows]), int(feature))
        for feature in feature_subset
        if depth
    ]
    gain, threshold, feature = max(splits, default=(0.0, 0.0, 0))
    is_leaf = gain < 1e-9
    yield path, rows, is_leaf
    if not is_leaf:
        for above in (False, True):
            child_rows = rows[(features[rows, feature] > threshold) == above]
            yield from _grow_tree(
                features,
                residuals,
                feature_subset,
                child_rows,
                (*path, (feature, threshold, above)),
                depth - 1,
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values, size = values[order], len(values)
    left_sizes = np.arange(1, size)
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(left_sizes, size - left_sizes) >= _MIN_LEAF_ROWS
    )
    if not is_valid.any():
        return 0.0, 0.0
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * size
        / (left_sizes * (size - left_sizes))
        * is_valid
    )
    best = int(gains.argmax())
    return float(gains[best]), float((values[best] + values[best + 1]) / 2)


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the weights' L1 norm.

    Runs accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) on the distinct rows.
    Features must be binary (0/1).
    """
    unique_rows, counts = np.unique(
        np.packbits(np.column_stack((labels > 0, features)), 1),
        axis=0,
        return_counts=True,
    )
    design = np.unpackbits(unique_rows, axis=1, count=features.shape[1] + 1).astype(
        np.float64
    )
    targets = design[:, 0].copy()
    sample_weights = counts / counts.sum()
    means = sample_weights @ design
    design -= means
    design[:, 0] = 1
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    soft_thresholds = np.append(0.0, np.full(features.shape[1], step_size * penalty))
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(5000):
        new_weights = lookahead - step_size * (
            design.T @ (sample_weights * (_sigmoid(design @ lookahead) - targets))
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - soft_thresholds, 0
        )
        converged = np.abs(new_weights - lookahead).max() < 1e-5 * step_size
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
        if converged:
            break
    return float(weights[0] - means[1:] @ weights[1:]), weights[1:]

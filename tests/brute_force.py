"""In-memory reference implementations of the models, following their textbook definitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from tripmill.models.recipes import BASE_INPUTS, InputColumns
from tripmill.schema import LABEL

Predictor = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def build_design_matrix(
    train: pd.DataFrame,
    rows: pd.DataFrame,
    recipe: str = "option1",
    inputs: InputColumns = BASE_INPUTS,
) -> pd.DataFrame:
    """Build the design matrix for ``rows`` using a preprocessing recipe fitted on ``train``."""
    columns = {}
    for name in inputs.numeric:
        values = train[name].astype(float)
        fill_value, center, scale = {
            "option1": (values.median(), values.mean(), values.std(ddof=0)),
            "option2": (
                values.mean(),
                values.median(),
                values.quantile(0.75) - values.quantile(0.25),
            ),
            "option3": (0, values.min(), values.max() - values.min()),
        }[recipe]
        columns[name] = (rows[name].fillna(fill_value) - center) / (
            scale if scale > 1e-12 else 1
        )
    for name in inputs.categorical:
        for category in sorted(set(train[name].astype(int)))[recipe == "option2" :]:
            columns[f"{name}={category}"] = (
                rows[name].astype(float) == category
            ).astype(float)
    return pd.DataFrame(columns)


def ridge_fit(
    x: np.ndarray, y: np.ndarray, alpha: float = 0.0
) -> tuple[np.ndarray, float]:
    """Fit ridge weights and intercept by SVD, taking the minimum-norm solution if not unique."""
    u, singular_values, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    nonzero = singular_values > 1e-8 * max(singular_values.max(), 1)
    regularized_inverse = singular_values[nonzero] / (
        singular_values[nonzero] ** 2 + alpha
    )
    weights = vt[nonzero].T @ (regularized_inverse * (u[:, nonzero].T @ (y - y.mean())))
    return weights, y.mean() - x.mean(axis=0) @ weights


def lasso_fit(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Fit lasso weights and intercept by coordinate descent."""
    centered = x - x.mean(axis=0)
    gram = centered.T @ centered / len(y)
    xty = centered.T @ (y - y.mean()) / len(y)
    weights = np.zeros(x.shape[1])
    prev_weights = np.inf
    while np.abs(weights - prev_weights).max() > 1e-11:
        prev_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal()):
            residual_cov = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - alpha, 0) / gram[j, j]
            )
    return weights, y.mean() - x.mean(axis=0) @ weights


def make_linear_predictor(fit: Callable = ridge_fit, **params: float) -> Predictor:
    def predict(x: np.ndarray, y: np.ndarray, queries: np.ndarray) -> np.ndarray:
        weights, intercept = fit(x, y, **params)
        return queries @ weights + intercept

    return predict


def nearest(
    x: np.ndarray, queries: np.ndarray, k: int, p: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of the k nearest rows of ``x``, breaking ties by lowest index."""
    distances = np.array(
        [(np.abs(x - query) ** p).sum(axis=1) ** (1 / p) for query in queries]
    )
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def average_neighbour_labels(
    labels: np.ndarray, distances: np.ndarray, weighting: str
) -> np.ndarray:
    if weighting == "uniform":
        return labels.mean(axis=1)
    weights = np.where(
        distances[:, :1] == 0, distances == 0, 1 / np.maximum(distances, 1e-300)
    )
    return np.average(labels, axis=1, weights=weights)


def neighbours(k: int, weighting: str, p: int) -> Predictor:
    def predict(x: np.ndarray, y: np.ndarray, queries: np.ndarray) -> np.ndarray:
        indices, distances = nearest(x, queries, k, p)
        return average_neighbour_labels(y[indices], distances, weighting)

    return predict


def tree(max_depth: int, min_split: int = 2, min_leaf: int = 1) -> Predictor:
    """Return a regression tree predictor grown recursively with exact greedy splits."""

    def predict(
        x: np.ndarray, y: np.ndarray, queries: np.ndarray, depth: int = 0
    ) -> np.ndarray:
        predictions = np.full(len(queries), y.mean())
        best_split = (1e-12, None, None)
        if depth == max_depth or len(y) < min_split or not len(queries):
            return predictions
        left_sizes = np.arange(1, len(y))
        for feature, column in enumerate(x.T):
            order = column.argsort()
            values = column[order]
            left_sums = (y - y.mean())[order].cumsum()[:-1]
            is_valid = (values[:-1] < values[1:]) & (
                np.minimum(left_sizes, left_sizes[::-1]) >= min_leaf
            )
            gains = is_valid * left_sums**2 * (1 / left_sizes + 1 / left_sizes[::-1])
            if gains.max() > best_split[0]:
                best_split = (
                    gains.max(),
                    feature,
                    values[gains.argmax() : gains.argmax() + 2].mean(),
                )
        _, feature, threshold = best_split
        for compare in (np.less_equal, np.greater) if feature is not None else ():
            train_mask = compare(x[:, feature], threshold)
            query_mask = compare(queries[:, feature], threshold)
            predictions[query_mask] = predict(
                x[train_mask], y[train_mask], queries[query_mask], depth + 1
            )
        return predictions

    return predict


def on_bins(predictor: Predictor, n_numeric: int = 4, bins: int = 256) -> Predictor:
    """Wrap ``predictor`` so that numeric features are replaced by their quantile bin index."""

    def predict(x: np.ndarray, y: np.ndarray, queries: np.ndarray) -> np.ndarray:
        x, queries = x.copy(), queries.copy()
        for j in range(n_numeric):
            edges = np.unique(np.sort(x[:, j])[len(x) * np.arange(1, bins) // bins])
            x[:, j], queries[:, j] = edges.searchsorted(x[:, j]), edges.searchsorted(
                queries[:, j]
            )
        return predictor(x, y, queries)

    return predict


def make_forest_predictor(n_trees: int, max_depth: int) -> Predictor:
    """Return a predictor averaging exact trees on bootstrap samples. ``max_depth=0`` is unlimited."""

    def predict(x: np.ndarray, y: np.ndarray, queries: np.ndarray) -> np.ndarray:
        samples = np.random.default_rng(0).integers(len(y), size=(n_trees, len(y)))
        return np.mean(
            [tree(max_depth or -1)(x[rows], y[rows], queries) for rows in samples], 0
        )

    return predict


def fit_predict(
    predictor: Predictor,
    train: pd.DataFrame,
    rows: pd.DataFrame,
    recipe: str = "option1",
    inputs: InputColumns = BASE_INPUTS,
) -> np.ndarray:
    x, queries = (
        build_design_matrix(train, df, recipe, inputs).to_numpy()
        for df in (train, rows)
    )
    return predictor(x, train[LABEL].to_numpy(), queries)


def compute_errors(predicted: np.ndarray, rows: pd.DataFrame) -> tuple[float, float]:
    """Return the RMSE and MAE of the predictions."""
    errors = predicted - rows[LABEL].to_numpy()
    return np.sqrt((errors**2).mean()), np.abs(errors).mean()


def folds(
    features: pd.DataFrame, n_folds: int = 5
) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Yield the training and held-out rows for each contiguous cross-validation fold."""
    for held_out in np.array_split(features.index, n_folds):
        yield features.drop(held_out), features.loc[held_out]


def fold_mae(predictor: Predictor, features: pd.DataFrame, recipe: str) -> list[float]:
    return [
        compute_errors(fit_predict(predictor, *fold, recipe), fold[1])[1]
        for fold in folds(features)
    ]

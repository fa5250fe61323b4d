"""Least-squares, ridge and lasso regression.

Models are fitted from ``Moments``, so a search over hundreds of models scans the data only twice:
once to compute the moments, and once to evaluate all the models together.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import array_literal_sql, number, numbers, quoted
from tripmill.functions.values import prevent_inlining
from tripmill.models.base import ErrorMetrics, FoldErrors, Params, error_metrics
from tripmill.models.moments import Basis, Factor, Moments
from tripmill.models.recipes import (
    BASE_INPUTS,
    RECIPES,
    Encoding,
    InputColumns,
    Recipe,
    Scaling,
    feature_name,
)
from tripmill.models.solvers import lasso_weights, ridge_weights
from tripmill.models.training_set import TrainingSet
from tripmill.operators.subsets import ALL_ROWS, Subsets
from tripmill.schema import LABEL
from tripmill.sources.files import Folder


@dataclass(frozen=True)
class Term:
    """A weight on a scaled numeric column or, if ``category`` is set, on its one-hot indicator."""

    feature: str
    category: int | None
    fill_value: float | None
    center: float | None
    spread: float | None
    weight: float

    def numeric_sql(self) -> str:
        """Build the SQL for a numeric term's contribution, replacing null and NaN with 0."""
        scaled_sql = Scaling(
            self.feature, self.fill_value, self.center, self.spread
        ).sql()
        return f"coalesce(nanvl({number(self.weight)} * {scaled_sql}, 0D), 0D)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose terms include their preprocessing. Can score streaming DataFrames."""

    kind: ClassVar[str] = "linear"
    intercept: float
    terms: Sequence[Term]

    @classmethod
    def from_record(
        cls, intercept: float, terms: Sequence[Mapping], inputs: InputColumns
    ) -> "LinearModel":
        """Build a model from a registry record, dropping terms that can never be evaluated."""
        valid_terms = []
        for term in filter(None, terms):
            feature, weight = term["feature"], term["weight"]
            if feature in inputs.categorical and _all_defined(term["category"], weight):
                valid_terms.append(
                    Term(feature, term["category"], None, None, None, weight)
                )
            elif feature in inputs.numeric and term["spread"]:
                scaling_params = (term["center"], term["spread"])
                if _all_defined(*scaling_params, weight):
                    valid_terms.append(
                        Term(feature, None, term["fill_value"], *scaling_params, weight)
                    )
        return cls(intercept, valid_terms)

    @classmethod
    def load(cls, folder: Folder) -> "LinearModel":
        model_data = folder.read_json("model")
        return cls(
            model_data["intercept"], [Term(**term) for term in model_data["terms"]]
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("model", {"kind": self.kind, **asdict(self)})

    @property
    def feature_names(self) -> list[str]:
        return [feature_name(term.feature, term.category) for term in self.terms]

    def coefficients(self) -> list[tuple[str, float]]:
        """Return a (name, weight) pair for each feature, followed by the intercept."""
        weights = zip(
            self.feature_names, (term.weight for term in self.terms), strict=True
        )
        return [*weights, ("intercept", self.intercept)]

    def unscaled_weights(self, factors: Sequence[Factor]) -> list[float]:
        """Return the equivalent weights on the unscaled ``factors``, followed by the intercept."""
        weights = dict.fromkeys(factors, 0.0)
        intercept = self.intercept
        for term in self.terms:
            slope = term.weight / (term.spread or 1.0)
            weights[term.feature, term.category] += slope
            intercept -= slope * (term.center or 0.0)
        return [*weights.values(), intercept]

    def predict(self, df: DataFrame) -> DataFrame:
        term_exprs = [number(self.intercept)]
        category_weights = defaultdict(Counter)
        for term in self.terms:
            if term.category is None:
                term_exprs.append(term.numeric_sql())
            else:
                category_weights[term.feature][term.category] += term.weight
        # One lookup per column keeps the expression small regardless of cardinality.
        for column, weights in category_weights.items():
            index_sql = Encoding(column, list(weights)).position_sql()
            term_exprs.append(f"{numbers([0.0, *weights.values()])}[{index_sql}]")
        return df.withColumn(
            "prediction", prevent_inlining(F.expr(" + ".join(term_exprs)))
        )


def weighted_sum(factors: Sequence[Factor]) -> Column:
    """Build the prediction expression for rows with ``unscaled_weights`` in column ``weights``."""
    indices_by_column = defaultdict(dict)
    for i, (column, category) in enumerate(factors):
        indices_by_column[column][category] = i
    term_exprs = []
    for column, indices in indices_by_column.items():
        if None in indices:
            term_exprs.append(f"weights[{indices.pop(None)}] * {quoted(column)}")
        if indices:
            # One product per category would make the generated code too large for the JVM to compile.
            index_sql = f"{numbers([-1, *indices.values()])}[{Encoding(column, list(indices)).position_sql()}]"
            term_exprs.append(f"coalesce(get(weights, int({index_sql})), 0D)")
    return F.expr(" + ".join([*term_exprs, f"weights[{len(factors)}]"]))


def _all_defined(*values: float | None) -> bool:
    return all(value is not None and not math.isnan(value) for value in values)


Solver = Callable[..., LinearModel]


def _solve_linear_model(
    moments: Moments, recipe: Recipe, solve_weights: Callable, penalty: float
) -> LinearModel:
    label = moments.inputs.label
    scaling_by_column = {scaling.column: scaling for scaling in recipe.scalings}
    scalings = [
        scaling_by_column.get(column, Scaling(column)) for column, _ in recipe.features
    ]
    scales = np.array([scaling.spread for scaling in scalings] + [1.0])
    covariance = moments.covariance([*recipe.features, (label, None)]) / np.outer(
        scales, scales
    )
    weights = solve_weights(covariance[:-1, :-1], covariance[:-1, -1], penalty).tolist()
    intercept, terms = moments.mean(label), []
    for (column, category), scaling, weight in zip(
        recipe.features, scalings, weights, strict=True
    ):
        intercept -= (
            weight * (moments.mean(column, category) - scaling.center) / scaling.spread
        )
        scaling_params = (
            (scaling.fill_value, scaling.center, scaling.spread)
            if category is None
            else (None,) * 3
        )
        terms.append(Term(column, category, *scaling_params, weight))
    return LinearModel(intercept, terms)


def least_squares(moments: Moments, recipe: Recipe | None = None) -> LinearModel:
    """Fit the minimum-norm least-squares solution. Without a recipe, inputs are standardised."""
    return _solve_linear_model(
        moments, recipe or moments.standard_recipe(), ridge_weights, 0.0
    )


def ridge(moments: Moments, recipe: Recipe, alpha: float) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights."""
    return _solve_linear_model(moments, recipe, ridge_weights, alpha / moments.size)


def lasso(moments: Moments, recipe: Recipe, alpha: float) -> LinearModel:
    """Minimise half the mean squared error plus ``alpha`` times the sum of absolute weights."""
    return _solve_linear_model(moments, recipe, lasso_weights, alpha)


def fit_linear(
    solver: Solver, training: TrainingSet, recipe: str, **params: float
) -> LinearModel:
    """Fit on the full training set. Later fits on the same set do not rescan the data."""
    return solver(training.whole.moments, training.whole.recipe(recipe), **params)


def evaluate_linear_models(
    df: DataFrame,
    models: Sequence[Sequence[LinearModel]],
    part_sql: str = "0",
    label: str = LABEL,
) -> list[list[ErrorMetrics]]:
    """Evaluate many models in one scan, scoring ``models[i]`` on the rows where ``part_sql`` is i.

    The rows must have no missing values. Errors are partially aggregated map-side, so only a
    few values per model are shuffled.
    """
    metrics = [[ErrorMetrics()] * len(group) for group in models]
    if not any(models):
        return metrics
    terms = (term for group in models for model in group for term in model.terms)
    factors = list(dict.fromkeys((term.feature, term.category) for term in terms))
    weights = [[model.unscaled_weights(factors) for model in group] for group in models]
    part_weights_sql = (
        f"{array_literal_sql(weights, 'array<array<array<double>>>')}[part]"
    )
    metrics_df = (
        df.withColumn("part", F.expr(part_sql))
        .selectExpr("*", f"posexplode({part_weights_sql}) AS (model_no, weights)")
        .select(
            "part",
            "model_no",
            label,
            prevent_inlining(weighted_sum(factors)).alias("prediction"),
        )
        .groupBy("part", "model_no")
        .agg(*error_metrics(label=label))
    )
    for part_index, model_index, *metric_values in metrics_df.collect():
        metrics[part_index][model_index] = ErrorMetrics(*metric_values)
    return metrics


def linear_fold_errors(
    solver: Solver, training: TrainingSet, grid: Sequence[Params]
) -> FoldErrors:
    """Cross-validate every recipe and grid point."""
    models = [
        [
            solver(train_split.moments, recipe, **params)
            for recipe in map(train_split.recipe, RECIPES)
            for params in grid
        ]
        for train_split in training.without_fold
    ]
    metrics = evaluate_linear_models(
        training.rows, models, training.fold, training.inputs.label
    )
    candidates = [
        (recipe, grid_index) for recipe in RECIPES for grid_index in range(len(grid))
    ]
    return {key: [fold[i].mae for fold in metrics] for i, key in enumerate(candidates)}


def cross_validate_linear(training: TrainingSet) -> list[ErrorMetrics]:
    """Cross-validate a least-squares model and return the metrics for each held-out fold."""
    models = [
        [least_squares(moments)] for moments in training.moments(training.folds)[:-1]
    ]
    metrics = evaluate_linear_models(
        training.rows, models, training.fold, training.inputs.label
    )
    return [fold_metrics for [fold_metrics] in metrics]


def compute_subset_moments(
    features_df: DataFrame,
    subsets: Subsets = ALL_ROWS,
    inputs: InputColumns = BASE_INPUTS,
) -> list[Moments]:
    """Compute the moments of each subset in two scans, without caching.

    Intended for least-squares models that only score rows with no missing values.
    """
    input_df = inputs.cast(features_df)
    return Basis.centered(inputs, input_df).moments(input_df, subsets)

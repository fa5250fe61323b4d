"""Nearest-neighbour regression: predict trip duration from the most similar training trips."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.models.base import FoldErrors, Params
from tripmill.models.neighbours.join import (
    ResultTransform,
    NeighbourResults,
    SearchConfig,
    find_nearest_neighbours,
)
from tripmill.models.neighbours.kdtree import Metric
from tripmill.models.recipes import DEFAULT_RECIPE, RECIPES, Recipe, point_sql
from tripmill.models.training_set import TrainingSet
from tripmill.sources.files import Folder

WEIGHTINGS = ("uniform", "distance")

_REFERENCE_SCHEMA = "row_id bigint, fold int, label double, point array<double>"
_ERRORS_SCHEMA = "fold bigint, metric_no bigint, n_rows bigint, misses array<double>"


def _points(df: DataFrame, layout: Recipe, fold: str, label: str) -> DataFrame:
    """Assemble the imputed, unscaled features into a ``point``. The metric applies the scaling."""
    point = point_sql(layout.scalings, layout.encodings)
    return df.selectExpr(
        "row_id", f"{fold} AS fold", f"{label} AS label", f"{point} AS point"
    )


def _build_metric(layout: Recipe, recipe: Recipe, p: int) -> Metric:
    """Build the distance metric over ``recipe``'s features for points assembled with ``layout``."""
    weights = dict.fromkeys(recipe.features, 1.0)
    weights |= {
        (scaling.column, None): 1 / scaling.spread for scaling in recipe.scalings
    }
    return Metric(
        np.array([weights.get(feature, 0.0) for feature in layout.features]), p
    )


def _search(
    layout: Recipe, k: int, metrics: list[list[Metric]], recall: float = 1.0
) -> SearchConfig:
    scale = _build_metric(layout, layout, 1).weights
    # Partition by category first: neighbours rarely cross these boundaries, so they are cheap.
    scale[len(layout.scalings) :] = 1e12
    n_categories = [len(encoding.categories) for encoding in layout.encodings]
    return SearchConfig(k, metrics, scale, recall, n_categories=n_categories)


def _validate_weighting(weighting: str) -> None:
    if weighting not in WEIGHTINGS:
        raise ValueError(
            f"the weighting must be one of {WEIGHTINGS}, not {weighting!r}"
        )


def prediction_sql(k: int, weighting: str) -> str:
    """Return SQL for the mean label of the first ``k`` entries of ``neighbours``.

    Weights are uniform or 1 / distance. With the latter, neighbours at distance 0 share all weight.
    """
    _validate_weighting(weighting)
    weights, weighted_labels = [], []
    for neighbour in (f"get(neighbours, {i})" for i in range(k)):
        distance = f"{neighbour}.distance"
        if weighting == "uniform":
            weights.append(f"int({neighbour} IS NOT NULL)")
        else:
            distance_weight = (
                f"coalesce(try_divide(get(neighbours, 0).distance, {distance}), 0)"
            )
            weights.append(f"if({distance} = 0, 1, {distance_weight})")
        weighted_labels.append(f"{weights[-1]} * coalesce({neighbour}.label, 0)")
    return f"try_divide({' + '.join(weighted_labels)}, {' + '.join(weights)})"


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN regressor: a fitted recipe and a distributed table of training points (``known``)."""

    kind: ClassVar[str] = "neighbours"
    recipe: Recipe
    known: DataFrame
    n_known: int
    k: int = 5
    weighting: str = "uniform"
    p: int = 2

    @classmethod
    def load(cls, folder: Folder) -> "NeighbourModel":
        metadata = folder.read_json("model")
        reference_df = folder.spark.read.schema(_REFERENCE_SCHEMA).parquet(
            (folder / "known").path
        )
        return cls(
            Recipe.from_dict(metadata["recipe"]), reference_df, **metadata["settings"]
        )

    def save(self, folder: Folder) -> None:
        self.known.write.parquet((folder / "known").path)
        settings = {
            name: getattr(self, name) for name in ("n_known", "k", "weighting", "p")
        }
        folder.write_json(
            "model",
            {"kind": self.kind, "recipe": asdict(self.recipe), "settings": settings},
        )

    @property
    def feature_names(self) -> list[str]:
        return self.recipe.feature_names

    def neighbours(
        self, df: DataFrame, orders: Sequence[int] | None = None, recall: float = 1.0
    ) -> DataFrame:
        """Return ``row_id``, ``p`` and ``neighbours`` per row and Minkowski order in ``orders``.

        A ``recall`` below 1 trades accuracy for speed; see ``SearchConfig``.
        """
        orders = list(orders or [self.p])
        metrics = [[_build_metric(self.recipe, self.recipe, p) for p in orders]]
        search_config = _search(self.recipe, self.k, metrics, recall)
        query_df = _points(df, self.recipe, fold="0", label="0D")
        return find_nearest_neighbours(
            self.known, self.n_known, query_df, search_config
        ).select("row_id", F.lit(orders)[F.col("metric_no")].alias("p"), "neighbours")

    def predict(self, df: DataFrame) -> DataFrame:
        prediction = f"{prediction_sql(self.k, self.weighting)} AS prediction"
        return df.join(self.neighbours(df).selectExpr("row_id", prediction), "row_id")


def fit_neighbours(training: TrainingSet, recipe: str, **params) -> NeighbourModel:
    """Fit the recipe and return a k-NN model backed by the training points."""
    fitted_recipe = training.whole.recipe(recipe)
    reference_df = _points(
        training.rows, fitted_recipe, fold="-1", label=training.inputs.label
    )
    return NeighbourModel(fitted_recipe, reference_df, training.size, **params)


def _sum_absolute_errors(
    found: NeighbourResults, means: Sequence[tuple[int, str]]
) -> pa.Table:
    """Sum the absolute errors of each ``prediction_sql(k, weighting)`` by fold and metric."""
    uniform_weights = found.present.astype(np.float64)
    distances = found.distances
    is_nonzero = found.present & (distances > 0)
    distance_weights = np.divide(
        distances[:, :1], distances, out=uniform_weights.copy(), where=is_nonzero
    )
    predictions = {
        weighting: (weights * found.labels).cumsum(axis=1) / weights.cumsum(axis=1)
        for weighting, weights in zip(
            WEIGHTINGS, (uniform_weights, distance_weights), strict=True
        )
    }
    n_metrics = np.int64(found.metric_nos.max()) + 1
    group_keys = found.queries["fold"] * n_metrics + found.metric_nos
    error_sums = [
        np.bincount(
            group_keys,
            np.abs(predictions[weighting][:, k - 1] - found.queries["label"]),
        )
        for k, weighting in means
    ]
    group_keys, n_rows = np.unique(group_keys, return_counts=True)
    group_sums = list(np.transpose(error_sums)[group_keys])
    return pa.table(
        [*np.divmod(group_keys, n_metrics), n_rows, group_sums],
        ["fold", "metric_no", "n_rows", "misses"],
    )


def neighbour_fold_errors(training: TrainingSet, grid: Sequence[Params]) -> FoldErrors:
    """Cross-validate every recipe and grid point with a single neighbour join.

    The recipes of all folds differ only in their feature weights, so they share one partitioning.
    The neighbours for any smaller k are a prefix of those for the largest k.
    """
    for params in grid:
        _validate_weighting(params["weighting"])
    variants = [
        (recipe, p)
        for recipe in RECIPES
        for p in sorted({params["p"] for params in grid})
    ]
    fold_stats = training.without_fold
    layout = training.whole.recipe(DEFAULT_RECIPE)
    metrics = [
        [_build_metric(layout, stats.recipe(name), p) for name, p in variants]
        for stats in fold_stats
    ]
    search_config = _search(layout, max(params["k"] for params in grid), metrics)
    points_df = _points(training.rows, layout, training.fold, training.inputs.label)
    k_weighting_pairs = list(
        dict.fromkeys((params["k"], params["weighting"]) for params in grid)
    )
    error_transform = ResultTransform(
        partial(_sum_absolute_errors, means=k_weighting_pairs), _ERRORS_SCHEMA
    )
    mae_rows = (
        find_nearest_neighbours(
            points_df, training.size, points_df, search_config, error_transform
        )
        .groupBy("fold", "metric_no")
        .agg(
            *(
                F.expr(f"sum(misses[{i}]) / sum(n_rows)")
                for i in range(len(k_weighting_pairs))
            )
        )
        .collect()
    )
    errors = {
        (fold, *variants[metric_idx]): dict(zip(k_weighting_pairs, maes, strict=True))
        for fold, metric_idx, *maes in mae_rows
    }
    return {
        (recipe, grid_idx): [
            errors[fold, recipe, params["p"]][params["k"], params["weighting"]]
            for fold in range(training.n_folds)
        ]
        for recipe in RECIPES
        for grid_idx, params in enumerate(grid)
    }

"""The six model families and their hyperparameter grids."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from tripmill.errors import RequestRejectedError
from tripmill.models.base import FoldErrors, Model, Params
from tripmill.models.folds import FOLDS
from tripmill.models.linear import (
    LinearModel,
    Solver,
    fit_linear,
    lasso,
    least_squares,
    linear_fold_errors,
    ridge,
)
from tripmill.models.neighbours.model import (
    WEIGHTINGS,
    NeighbourModel,
    fit_neighbours,
    neighbour_fold_errors,
)
from tripmill.models.recipes import DEFAULT_RECIPE
from tripmill.models.training_set import TrainingSet
from tripmill.models.trees.forest import ForestModel, fit_forest
from tripmill.models.trees.validation import forest_fold_errors
from tripmill.sources.files import Folder


def build_param_grid(**param_values: Sequence) -> list[Params]:
    """Return the Cartesian product of the given values; the last parameter varies fastest."""
    return [
        dict(zip(param_values, values, strict=True))
        for values in product(*param_values.values())
    ]


# Hyperparameter search grids. A forest depth of 0 means no limit.
RIDGE_GRID = build_param_grid(alpha=(0.0001, 0.01, 1.0, 100.0, 10000.0))
LASSO_GRID = build_param_grid(alpha=[10 ** (step / 3 - 4) for step in range(25)])
NEIGHBOUR_GRID = build_param_grid(k=(3, 5, 7, 9), weighting=WEIGHTINGS, p=(1, 2))
TREE_GRID = build_param_grid(
    max_depth=(5, 7, 10), min_split=(2, 5, 10), min_leaf=(1, 2, 4)
)
FOREST_DEPTHS = (0, 2, 4)
FOREST_GRID = build_param_grid(n_trees=(10, 20, 40), max_depth=FOREST_DEPTHS)
WARM_START_STEPS = (0, 10, 20)

# Hyperparameters used for each family when no search is run.
FIXED_PARAMS = {
    "LR": {},
    "Ridge": {"alpha": 1.0},
    "Lasso": {"alpha": 0.001},
    "KNN": {"k": 5, "weighting": "uniform", "p": 2},
    "DT": {"max_depth": 10, "min_leaf": 4},
    "RF": {"n_trees": 40, "max_depth": 10},
}


def warm_start_grid(n_trees: int) -> list[Params]:
    """Build a grid over a previous forest's size and two larger sizes. All trees are retrained."""
    return build_param_grid(
        n_trees=[n_trees + step for step in WARM_START_STEPS], max_depth=FOREST_DEPTHS
    )


@dataclass(frozen=True)
class ModelFamily:
    """A model family's fit function, cross-validation function and hyperparameter grid.

    ``fit`` takes a training set and a recipe name, plus one grid point as keyword arguments.
    """

    fit: Callable[..., Model]
    fold_errors: Callable[[TrainingSet, Sequence[Params]], FoldErrors]
    grid: Sequence[Params]
    on_bins: bool = False

    def min_rows(self, n_folds: int = FOLDS) -> int:
        """Return the minimum number of training rows. A grid search needs one per fold."""
        return n_folds if self.grid else 1


def _make_linear_family(solver: Solver, grid: Sequence[Params]) -> ModelFamily:
    return ModelFamily(
        partial(fit_linear, solver), partial(linear_fold_errors, solver), grid
    )


def _make_tree_family(bootstrap: bool, grid: Sequence[Params]) -> ModelFamily:
    return ModelFamily(
        partial(fit_forest, bootstrap=bootstrap),
        partial(forest_fold_errors, bootstrap=bootstrap),
        grid,
        on_bins=True,
    )


FAMILIES = {
    "LR": _make_linear_family(least_squares, grid=[]),
    "Ridge": _make_linear_family(ridge, RIDGE_GRID),
    "Lasso": _make_linear_family(lasso, LASSO_GRID),
    "KNN": ModelFamily(fit_neighbours, neighbour_fold_errors, NEIGHBOUR_GRID),
    "DT": _make_tree_family(False, TREE_GRID),
    "RF": _make_tree_family(True, FOREST_GRID),
}


def get_model_family(name: str) -> ModelFamily:
    """Look up a model family by exact name, raising ``RequestRejectedError`` if it is unknown."""
    if name not in FAMILIES:
        raise RequestRejectedError(
            "unknown_model", f"{name!r} is not one of {', '.join(FAMILIES)}"
        )
    return FAMILIES[name]


def fit_as_usual(training: TrainingSet, name: str) -> Model:
    """Fit a model family with the default recipe and its ``FIXED_PARAMS``."""
    training.require_rows()
    return FAMILIES[name].fit(training, DEFAULT_RECIPE, **FIXED_PARAMS[name])


def load_model(folder: Folder) -> Model:
    """Load the model that ``Model.save`` wrote to ``folder``."""
    model_classes = {
        cls.kind: cls for cls in (LinearModel, NeighbourModel, ForestModel)
    }
    return model_classes[folder.read_json("model")["kind"]].load(folder)

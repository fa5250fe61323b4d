"""Training runs: select a family, run a grid search, and refit the best candidate on all rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from statistics import fmean

from pyspark.sql import Row

from tripmill.config import DEFAULT_SEED
from tripmill.models.base import ErrorMetrics, Model, Params
from tripmill.models.families import (
    FAMILIES,
    FIXED_PARAMS,
    get_model_family,
    fit_as_usual,
    warm_start_grid,
)
from tripmill.models.folds import FOLDS
from tripmill.models.recipes import BASE_INPUTS, DEFAULT_RECIPE, InputColumns
from tripmill.models.search import (
    Candidate,
    select_best_candidate,
    cross_validate_families,
    choose_random_family,
    search_grid,
    get_suitable_families,
)
from tripmill.models.training_set import TrainingSet
from tripmill.operators.cleaning import TrimBounds
from tripmill.operators.inspection import InspectionResult
from tripmill.operators.quality import profile_dataset
from tripmill.schema import TRIP_COLUMNS


@dataclass(frozen=True)
class TrainingRun:
    """Metadata and results of a training run.

    ``candidates`` is empty for a family without a grid. ``drawn_from`` is empty unless the family
    was chosen at random. ``compared`` holds every family's per-fold errors if the family was
    selected by cross-validation. ``base_version_id`` identifies the forest used for a warm start.
    ``version_id`` is set on publishing.
    """

    run_id: str
    family: str
    n_rows: int
    n_clean: int
    n_train: int
    bounds: TrimBounds
    candidates: Sequence[Candidate] = ()
    drawn_from: Sequence[str] = ()
    base_version_id: int | None = None
    version_id: int | None = None
    compared: Mapping[str, Sequence[ErrorMetrics]] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, data: Mapping) -> "TrainingRun":
        """Deserialize a run from the output of ``dataclasses.asdict``."""
        nested = {
            "bounds": TrimBounds(**data["bounds"]),
            "candidates": [Candidate(**fields) for fields in data["candidates"]],
            "compared": {
                name: [ErrorMetrics(*values) for values in fold_metrics]
                for name, fold_metrics in data.get("compared", {}).items()
            },
        }
        return cls(**{**data, **nested})

    @property
    def choice(self) -> tuple[str, Params]:
        """The recipe and hyperparameters of the fitted model."""
        if not self.candidates:
            return DEFAULT_RECIPE, {}
        best = select_best_candidate(self.candidates)
        return best.recipe, best.params


def fit_best_model(
    run_id: str,
    inspection: InspectionResult,
    family_name: str | None = None,
    base_forest: Row | None = None,
    inputs: InputColumns = BASE_INPUTS,
    seed: int = DEFAULT_SEED,
    n_folds: int = FOLDS,
) -> tuple[TrainingRun, Model]:
    """Tune and fit a model on the inspected trips without publishing it.

    If ``family_name`` is omitted, a family suited to the raw data is chosen at random. If a
    ``base_forest`` version record is given, the grid starts at that forest's tree count.
    """
    suitable_families = []
    if family_name is None:
        suitable_families = get_suitable_families(
            profile_dataset(inspection.trips, TRIP_COLUMNS, inspection.quality)
        )
        family_name = choose_random_family(suitable_families, seed)
    family = get_model_family(family_name)
    grid = warm_start_grid(base_forest.n_trees) if base_forest else family.grid
    with TrainingSet(inspection.features, inputs, seed, n_folds) as training:
        training.require_rows(family.min_rows(n_folds))
        run = TrainingRun(
            run_id,
            family_name,
            inspection.n_rows,
            inspection.n_clean,
            training.size,
            inspection.bounds,
            candidates=search_grid(family, training, grid) if grid else [],
            drawn_from=suitable_families,
            base_version_id=base_forest.version_id if base_forest else None,
        )
        recipe, params = run.choice
        return run, family.fit(training, recipe, **params)


def fit_best_family(
    run_id: str,
    inspection: InspectionResult,
    inputs: InputColumns = BASE_INPUTS,
    seed: int = DEFAULT_SEED,
    n_folds: int = FOLDS,
) -> tuple[TrainingRun, Model]:
    """Refit the family with the lowest mean MAE on the same folds, breaking ties by name."""
    with TrainingSet(inspection.features, inputs, seed, n_folds) as training:
        training.require_rows(n_folds)
        cv_results = cross_validate_families(training, sorted(FAMILIES))
        fold_mae = {
            name: [metrics.mae for metrics in folds]
            for name, folds in cv_results.items()
        }
        name = min(fold_mae, key=lambda family: fmean(fold_mae[family]))
        best = Candidate(DEFAULT_RECIPE, 0, FIXED_PARAMS[name], fold_mae[name], rank=1)
        row_counts = (inspection.n_rows, inspection.n_clean, training.size)
        run = TrainingRun(
            run_id,
            name,
            *row_counts,
            inspection.bounds,
            [best],
            [],
            compared=cv_results
        )
        return run, fit_as_usual(training, name)

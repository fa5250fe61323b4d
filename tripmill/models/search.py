"""Select a family from the data profile, and its recipe and hyperparameters by cross-validation."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import functions as F

from tripmill.config import DEFAULT_SEED
from tripmill.models.base import ErrorMetrics, Params, error_metrics
from tripmill.models.families import FAMILIES, ModelFamily, fit_as_usual
from tripmill.models.training_set import TrainingSet
from tripmill.models.trees.blocks import learn_edges
from tripmill.operators.quality import DatasetProfile
from tripmill.runtime import run_in_parallel, prefetch_results

# Distributed sums differ by floating-point error. Round so that equivalent models tie.
ERROR_DECIMALS = 12
MAX_CONCURRENT_FOLDS = 5

# Thresholds for automatic family selection.
SMALL_DATASET_ROWS = 1000
HIGH_DUPLICATE_RATE = 0.30
KEY_LIKE_UNIQUENESS = 0.95
CODE_LIKE_UNIQUENESS = 0.05
COLUMN_COUNT_THRESHOLD = 3
KNOWN_CODE_COLUMNS = {"vendor_id", "store_and_fwd_flag"}


def get_suitable_families(profile: DatasetProfile) -> list[str]:
    """Return the model families suited to a dataset profile, in sorted order.

    Trees need many varied rows, and few key-like columns to overfit on. Ridge is always included.
    """
    is_small = profile.n_samples < SMALL_DATASET_ROWS
    is_repetitive = not is_small and (
        profile.duplicate_rate > HIGH_DUPLICATE_RATE
        or profile.low_unique_cols >= COLUMN_COUNT_THRESHOLD
    )
    high_cardinality_cols = [
        name
        for name, ratio in profile.uniqueness.items()
        if ratio > KEY_LIKE_UNIQUENESS
    ]
    low_cardinality_cols = {
        name
        for name, ratio in profile.uniqueness.items()
        if ratio < CODE_LIKE_UNIQUENESS
    }
    needs_sparsity = (
        is_repetitive or len(high_cardinality_cols) >= COLUMN_COUNT_THRESHOLD
    )
    suitability = {
        "DT": not is_small and not needs_sparsity,
        "LR": is_small
        or (
            len(low_cardinality_cols) >= COLUMN_COUNT_THRESHOLD
            and bool(low_cardinality_cols & KNOWN_CODE_COLUMNS)
        ),
        "Lasso": needs_sparsity,
        "RF": not is_small and not needs_sparsity,
        "Ridge": True,
    }
    return [family for family, is_suitable in suitability.items() if is_suitable]


def choose_random_family(families: Sequence[str], seed: int = DEFAULT_SEED) -> str:
    """Choose a family at random. The result is deterministic for a given seed."""
    return random.Random(seed).choice(families)


@dataclass(frozen=True)
class Candidate:
    """A recipe and the hyperparameters at grid index ``place``, with their MAE on every fold.

    ``rank`` is 1-based within the recipe, and ties share a rank.
    """

    recipe: str
    place: int
    params: Params
    fold_mae: Sequence[float]
    rank: int

    @property
    def score(self) -> float:
        """The negated mean MAE across folds, so that higher is better."""
        return -fmean(self.fold_mae)

    @property
    def score_std(self) -> float:
        return pstdev(self.fold_mae)


def search_grid(
    family: ModelFamily, training: TrainingSet, grid: Sequence[Params]
) -> list[Candidate]:
    """Cross-validate all recipes and grid points, refitting the recipe and model for each fold."""
    errors = {
        key: [round(error, ERROR_DECIMALS) for error in fold_errors]
        for key, fold_errors in family.fold_errors(training, grid).items()
    }
    mean_errors = {key: fmean(fold_errors) for key, fold_errors in errors.items()}
    candidates = []
    for recipe, grid_idx in sorted(errors):
        n_better = sum(
            mean_errors[recipe, i] < mean_errors[recipe, grid_idx]
            for i in range(len(grid))
        )
        candidates.append(
            Candidate(
                recipe, grid_idx, grid[grid_idx], errors[recipe, grid_idx], n_better + 1
            )
        )
    return candidates


def cross_validate_families(
    training: TrainingSet, names: Sequence[str]
) -> dict[str, list[ErrorMetrics]]:
    """Cross-validate each family with its default settings and return its per-fold errors."""
    fold = F.expr(training.fold)
    has_trees = any(FAMILIES[name].on_bins for name in names)
    # Compute the statistics and bin edges for all folds in a few shared scans.
    _, edges = run_in_parallel(
        training.spark,
        lambda: training.without_fold,
        lambda: learn_edges(training, training.folds) if has_trees else None,
    )
    if edges:
        training.bin_edges = edges[-1]

    def evaluate_fold(fold_idx: int) -> list[ErrorMetrics]:
        def evaluate_family(name: str) -> ErrorMetrics:
            scored_df = fit_as_usual(train_split, name).predict(
                training.rows.filter(fold == fold_idx)
            )
            return ErrorMetrics(
                *scored_df.agg(*error_metrics(label=training.inputs.label)).first()
            )

        train_split = training.leaving_out(fold_idx)
        train_split.bin_edges = edges and edges[fold_idx]
        return list(map(evaluate_family, names))

    fold_tasks = (partial(evaluate_fold, i) for i in range(training.n_folds))
    metrics_by_fold = prefetch_results(
        training.spark, fold_tasks, MAX_CONCURRENT_FOLDS - 1
    )
    return dict(zip(names, map(list, zip(*metrics_by_fold)), strict=True))


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the highest-scoring candidate, breaking ties by recipe order, then grid order."""
    return max(candidates, key=lambda candidate: candidate.score)

"""Training data and the statistics shared across model fits."""

import math
from collections.abc import Callable, Hashable, Mapping
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_SEED
from tripmill.errors import RequestRejectedError
from tripmill.functions.sql_text import quoted
from tripmill.models.folds import FOLDS, fold_index_sql
from tripmill.models.moments import Basis, Moments
from tripmill.models.recipes import (
    BASE_INPUTS,
    QUARTILES,
    ColumnStats,
    InputColumns,
    Recipe,
)
from tripmill.operators.quantiles import compute_quantiles
from tripmill.operators.subsets import ALL_ROWS, Subsets
from tripmill.runtime import run_in_parallel

# Quantile searches start within this many standard deviations of the mean.
BRACKET_STD_DEVS = 4


@dataclass(frozen=True)
class TrainingStatistics:
    """The statistics needed to fit recipes and linear models on one set of rows."""

    moments: Moments
    columns: Mapping[str, ColumnStats]

    def recipe(self, name: str) -> Recipe:
        return Recipe.learn(name, self.columns, self.moments.encodings())


class TrainingSet:
    """Model inputs from feature rows without missing values, cached within a ``with`` block."""

    def __init__(
        self,
        features: DataFrame,
        inputs: InputColumns = BASE_INPUTS,
        seed: int = DEFAULT_SEED,
        n_folds: int = FOLDS,
    ):
        self.spark = features.sparkSession
        self.inputs = inputs
        self.seed = seed
        self.n_folds = n_folds
        self.rows = inputs.cast(features).select("row_id", *inputs.columns)
        self._whole: TrainingStatistics | None = None
        # Bin edges for all rows, set during tree cross-validation and reused by the final fit.
        self.bin_edges: list | None = None
        self._shared, self._sharing = {}, Lock()

    def __enter__(self) -> "TrainingSet":
        numeric_cols = self.inputs.measured
        stat_exprs = (
            F.array(*(agg_fn(quoted(name)) for name in numeric_cols))
            for agg_fn in (F.avg, F.std)
        )
        summary_df = self.rows.persist().agg(
            F.count("*"), F.min("row_id"), F.max("row_id"), *stat_exprs
        )
        [(self.size, *id_range, means, stds)] = summary_df.collect()
        self._id_range = tuple(id_range) if self.size else None
        self._basis = Basis.around(self.inputs, means)
        self.likely_brackets = {
            name: [(mean - BRACKET_STD_DEVS * std, mean + BRACKET_STD_DEVS * std)]
            for name, mean, std in zip(numeric_cols, means, stds, strict=True)
            if std is not None and math.isfinite(std)
        }
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()
        self._shared.clear()

    def shared[T](self, key: Hashable, factory: Callable[[], T]) -> T:
        """Return the value cached under ``key`` for all fits, calling ``factory`` on first use."""
        with self._sharing:
            if key not in self._shared:
                self._shared[key] = factory()
            return self._shared[key]

    def require_rows(self, min_rows: int = 1) -> None:
        if self.size < min_rows:
            raise RequestRejectedError(
                "empty_range", f"{self.size} usable rows are too few to train on"
            )

    @cached_property
    def fold(self) -> str:
        """An SQL expression for a row's 0-based fold index."""
        return fold_index_sql(self.rows, self._id_range, self.n_folds)

    @property
    def folds(self) -> Subsets:
        """The training split for each held-out fold, followed by a subset of all rows."""
        return Subsets.leaving_one_out(self.fold, self.n_folds)

    @property
    def whole(self) -> TrainingStatistics:
        """The statistics of all rows."""
        if self._whole is None:
            [self._whole] = self._statistics(ALL_ROWS)
        return self._whole

    @cached_property
    def without_fold(self) -> list[TrainingStatistics]:
        """The statistics of each fold's training split. The same scans also compute ``whole``."""
        *fold_stats, self._whole = self._statistics(self.folds)
        return fold_stats

    def leaving_out(self, fold_idx: int) -> "TrainingSet":
        """Return the training split that holds out ``fold_idx``.

        It shares this set's cached rows, so use it within this set's ``with`` block.
        """
        stats = self.without_fold[fold_idx]
        train_split = copy(self)
        del train_split.fold, train_split.without_fold
        train_split.rows = self.rows.filter(f"{self.fold} != {fold_idx}")
        train_split.size, train_split._whole, train_split.bin_edges = (
            stats.moments.size,
            stats,
            None,
        )
        train_split._shared, train_split._sharing = {}, Lock()
        return train_split

    def moments(self, subsets: Subsets = ALL_ROWS) -> list[Moments]:
        """Compute only the moments, avoiding the quantile scans."""
        return self._basis.moments(self.rows, subsets)

    def _statistics(self, subsets: Subsets) -> list[TrainingStatistics]:
        numeric_cols = self.inputs.numeric
        brackets = self.likely_brackets
        all_moments, all_order_stats = run_in_parallel(
            self.spark,
            lambda: self.moments(subsets),
            lambda: compute_quantiles(
                self.rows, numeric_cols, QUARTILES, subsets, brackets
            ),
        )
        return [
            TrainingStatistics(
                moments,
                {
                    name: ColumnStats.of(
                        moments.mean(name), moments.std(name), order_stats[name]
                    )
                    for name in numeric_cols
                },
            )
            for moments, order_stats in zip(all_moments, all_order_stats, strict=True)
        ]

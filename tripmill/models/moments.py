"""Sufficient statistics for linear models: sums of pairwise products of the model inputs.

The sums are additive over disjoint subsets, and scaling is only a change of units. One aggregation
therefore serves every fold, recipe and penalty of a search, and every window of a backtest.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import number, numbers, quoted
from tripmill.models.recipes import (
    DEFAULT_RECIPE,
    Encoding,
    InputColumns,
    Recipe,
    Scaling,
)
from tripmill.operators.subsets import ALL_ROWS, Subsets

# A variance this small relative to the mean square is rounding error in a constant column.
ZERO_VARIANCE_TOLERANCE = 1e-13

# A factor is a numeric column, a category's one-hot indicator, or the constant 1.
Factor = tuple[str, int | None]
CONSTANT_FACTOR: Factor = ("", None)


@dataclass(frozen=True)
class Basis:
    """The factors whose pairwise products are summed.

    Numeric columns and the label are centered on an ``origin`` near their values. Coordinates
    vary by hundredths around -74, so their raw squares would cause catastrophic cancellation.
    """

    inputs: InputColumns
    origin: Mapping[str, float]

    @classmethod
    def around(cls, inputs: InputColumns, means: Sequence[float | None]) -> "Basis":
        """Center each column on its mean, rounded so that it does not depend on row order."""
        origins = (float(f"{mean or 0:.9g}") for mean in means)
        return cls(inputs, dict(zip(inputs.measured, origins, strict=True)))

    @classmethod
    def centered(cls, inputs: InputColumns, df: DataFrame) -> "Basis":
        return cls.around(
            inputs, df.agg(*(F.avg(quoted(name)) for name in inputs.measured)).first()
        )

    def factors_of(self, pair: str) -> tuple[Factor, Factor]:
        """Parse a ``pair`` key from ``product_sums``: two column indices, with categories after '='."""
        columns = (CONSTANT_FACTOR[0], *self.inputs.columns)
        left, right = (
            (columns[int(column_index)], int(category) if category else None)
            for column_index, _, category in (
                code.partition("=") for code in pair.split("*")
            )
        )
        return left, right

    def product_sums(self, df: DataFrame, part_sql: str) -> DataFrame:
        """Sum the products of co-occurring factors into rows of ``part``, ``pair`` and ``total``.

        One-hot indicators are never materialized per row. Rows are grouped by their categories
        with a fixed number of aggregates, and only those few groups are exploded into pairs.
        """
        values = [
            "1D",
            *(
                f"({quoted(name)} - {number(center)})"
                for name, center in self.origin.items()
            ),
        ]
        value_pairs = list(combinations_with_replacement(range(len(values)), 2))
        sums_sql = ", ".join(f"sum({values[i]} * {values[j]})" for i, j in value_pairs)
        categorical_cols = [quoted(name) for name in self.inputs.categorical]
        codes = [f"'{i}'" for i in range(len(values))]
        codes += [
            f"concat('{i}=', {name})"
            for i, name in enumerate(categorical_cols, len(values))
        ]
        grouped_df = df.groupBy(F.expr(f"{part_sql} AS part"), *categorical_cols).agg(
            F.expr(f"array({sums_sql}) AS sums"),
            F.expr(f"array({', '.join(codes)}) AS codes"),
        )
        pairs = list(combinations_with_replacement(range(len(codes)), 2))
        # Within a group, its own indicators equal the constant 1, which is values[0].
        sum_indices = (
            value_pairs.index(tuple(sorted(i if i < len(values) else 0 for i in pair)))
            for pair in pairs
        )
        left, right = (
            f"codes[{numbers(side)}[pair_no]]" for side in zip(*pairs, strict=True)
        )
        return (
            grouped_df.selectExpr(
                "*", f"posexplode({numbers(sum_indices)}) AS (pair_no, sum_no)"
            )
            .groupBy("part", F.expr(f"concat({left}, '*', {right}) AS pair"))
            .agg(F.expr("sum(sums[sum_no]) AS total"))
        )

    def moments(self, df: DataFrame, subsets: Subsets = ALL_ROWS) -> list["Moments"]:
        """Compute the moments of each subset of ``df``, an output of ``InputColumns.cast``."""
        sums = self.product_sums(df, subsets.part).collect()
        return [
            Moments(
                self, ((pair, total) for part, pair, total in sums if part in parts)
            )
            for parts in subsets.members
        ]


class Moments:
    """The count, means and covariances of the factors over one set of rows."""

    def __init__(self, basis: Basis, sums: Iterable[tuple[str, float]]):
        """Build from the (pair, total) rows of ``Basis.product_sums``, summing duplicate pairs."""
        self.inputs = basis.inputs
        entries = [(*basis.factors_of(pair), total) for pair, total in sums if total]
        base_factors = [CONSTANT_FACTOR, *((name, None) for name in basis.origin)]
        factors = dict.fromkeys(base_factors + [right for _, right, _ in entries])
        self._place = {factor: i for i, factor in enumerate(factors)}
        gram = np.zeros((len(factors), len(factors)))
        for left, right, total in entries:
            gram[self._place[left], self._place[right]] += total
        gram = gram + gram.T - np.diag(gram.diagonal())
        self.size = round(gram[0, 0])
        mean_products = gram / max(self.size, 1)
        self._covariance = mean_products - np.outer(mean_products[0], mean_products[0])
        has_variance = (
            self._covariance.diagonal()
            > ZERO_VARIANCE_TOLERANCE * mean_products.diagonal()
        )
        self._covariance *= np.outer(has_variance, has_variance)
        self._means = mean_products[0] + [
            basis.origin.get(name, 0.0) for name, _ in factors
        ]

    def mean(self, column: str, category: int | None = None) -> float:
        return float(self._means[self._place[column, category]])

    def std(self, column: str) -> float:
        """Return the population standard deviation of a numeric column or the label."""
        return float(np.sqrt(self.covariance([(column, None)]).item()))

    def covariance(self, factors: Sequence[Factor]) -> np.ndarray:
        indices = [self._place[factor] for factor in factors]
        return self._covariance[np.ix_(indices, indices)]

    def encodings(self) -> list[Encoding]:
        """Return an encoding of the observed categories for each categorical column."""
        return [
            Encoding(
                name,
                sorted(category for column, category in self._place if column == name),
            )
            for name in self.inputs.categorical
        ]

    def standard_recipe(self) -> Recipe:
        """Build the default recipe without imputation, for rows with no missing values."""
        scalings = [
            Scaling(name, None, self.mean(name), self.std(name) or 1.0)
            for name in self.inputs.numeric
        ]
        return Recipe(DEFAULT_RECIPE, scalings, self.encodings())

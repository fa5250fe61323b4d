"""Preprocessing that is fitted on training data and then applied to any DataFrame.

A fitted recipe holds only a few parameters, so applying it is a plain projection. MLlib's imputer
and scalers are not used because they rely on approximate quantiles and sample standard deviation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import number, numbers, quoted
from tripmill.operators.quantiles import OrderStatistics, compute_quantiles
from tripmill.operators.summary import compute_numeric_stats
from tripmill.runtime import run_in_parallel
from tripmill.schema import COORDINATES, LABEL

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


@dataclass(frozen=True)
class InputColumns:
    """A model's feature and label columns. Categorical columns are integers or booleans."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str = LABEL

    @property
    def measured(self) -> tuple[str, ...]:
        """The numeric feature columns and the label."""
        return (*self.numeric, self.label)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.measured, *self.categorical)

    def cast(self, df: DataFrame) -> DataFrame:
        """Cast numeric features and the label to double, and categorical features to bigint."""
        dtypes = dict.fromkeys(self.columns, "double") | dict.fromkeys(
            self.categorical, "bigint"
        )
        return df.withColumns(
            {name: F.expr(f"{dtype}({quoted(name)})") for name, dtype in dtypes.items()}
        )


BASE_INPUTS = InputColumns(COORDINATES, ("passenger_count", "vendor_id"))
ENGINEERED_INPUTS = InputColumns(
    ("log_haversine", "pickup_cell", "dropoff_cell"),
    (
        "day_of_week",
        "month",
        "hour",
        "is_jamm",
        "is_airport",
        "vendor_id",
        "store_and_fwd_flag",
        "passenger_count",
    ),
)
ALL_INPUTS = InputColumns(
    (*COORDINATES, *ENGINEERED_INPUTS.numeric), ENGINEERED_INPUTS.categorical
)


@dataclass(frozen=True)
class ColumnStats:
    """Statistics of a numeric column for imputers and scalers; all ``None`` if it has no values."""

    mean: float | None
    std: float | None
    low: float | None
    q25: float | None
    median: float | None
    q75: float | None
    high: float | None

    @classmethod
    def of(
        cls, mean: float | None, std: float | None, order_stats: OrderStatistics
    ) -> "ColumnStats":
        return cls(mean, std, *map(order_stats.quantile, QUARTILES))


IMPUTERS: dict[str, Callable[[ColumnStats], float | None]] = {
    "median": lambda stats: stats.median,
    "mean": lambda stats: stats.mean,
    "zero": lambda stats: 0.0,
}
# Each scaler returns the center to subtract and the spread to divide by.
SCALERS: dict[str, Callable[[ColumnStats], tuple[float, float]]] = {
    "standard": lambda stats: (stats.mean, stats.std),
    "robust": lambda stats: (stats.median, stats.q75 - stats.q25),
    "minmax": lambda stats: (stats.low, stats.high - stats.low),
}


@dataclass(frozen=True)
class RecipeConfig:
    """An unfitted recipe: keys of ``IMPUTERS`` and ``SCALERS``, and a one-hot encoding option."""

    fill: str
    scaler: str
    drop_first: bool


RECIPES = {
    "option1": RecipeConfig("median", "standard", drop_first=False),
    "option2": RecipeConfig("mean", "robust", drop_first=True),
    "option3": RecipeConfig("zero", "minmax", drop_first=False),
}
DEFAULT_RECIPE = "option1"


@dataclass(frozen=True)
class Scaling:
    """Impute missing values in a numeric column, then center and scale it."""

    column: str
    fill_value: float | None = None
    center: float | None = 0.0
    spread: float | None = 1.0

    @classmethod
    def learn(
        cls,
        column: str,
        stats: ColumnStats,
        fill: str | None = None,
        scaler: str | None = None,
    ) -> "Scaling":
        """Fit the imputer and scaler, both optional. A spread of zero is treated as 1."""
        fill_value = IMPUTERS[fill](stats) if fill else None
        if scaler is None:
            return cls(column, fill_value)
        if stats.low is None:
            return cls(column, fill_value, None, None)
        center, spread = SCALERS[scaler](stats)
        return cls(column, fill_value, center, spread or 1.0)

    def sql(self) -> str:
        imputed = f"coalesce(nanvl(double({quoted(self.column)}), NULL), {number(self.fill_value)})"
        return f"try_divide({imputed} - {number(self.center)}, {number(self.spread)})"


@dataclass(frozen=True)
class Encoding:
    """One-hot encoding of a column. Unknown categories and nulls encode as all zeros."""

    column: str
    categories: Sequence[int]

    def without_first(self) -> "Encoding":
        return Encoding(self.column, self.categories[1:])

    def indicators_sql(self) -> list[str]:
        return [
            f"int(bigint({quoted(self.column)}) <=> {number(category)})"
            for category in self.categories
        ]

    def position_sql(self) -> str:
        """Return SQL for the 1-based category index, or 0 if no category matches."""
        value = f"bigint({quoted(self.column)})"
        return f"coalesce(array_position({numbers(self.categories)}, {value}), 0)"

    def digits(self) -> Column:
        """Return the one-hot vector as a string, such as '010'."""
        position = self.position_sql()
        zeros = f"repeat('0', {len(self.categories)})"
        return F.expr(
            f"if({position} = 0, {zeros}, overlay({zeros}, '1', int({position})))"
        )


def point_sql(scalings: Sequence[Scaling], encodings: Sequence[Encoding]) -> str:
    """Return SQL for an array of imputed, unscaled numeric values followed by category indices."""
    values = [Scaling(scaling.column, scaling.fill_value).sql() for scaling in scalings]
    values += [f"double({encoding.position_sql()})" for encoding in encodings]
    return f"array({', '.join(values)})"


def feature_name(column: str, category: int | None) -> str:
    """Return a feature name, such as 'pickup_latitude' or 'passenger_count=2'."""
    return column if category is None else f"{column}={category}"


@dataclass(frozen=True)
class Recipe:
    """The fitted preprocessing steps for all of a model's features."""

    name: str
    scalings: Sequence[Scaling]
    encodings: Sequence[Encoding]

    @classmethod
    def learn(
        cls, name: str, stats: Mapping[str, ColumnStats], encodings: Sequence[Encoding]
    ) -> "Recipe":
        """Fit ``RECIPES[name]`` from the statistics of rows without missing values."""
        config = RECIPES[name]
        return cls(
            name,
            [
                Scaling.learn(column, stats[column], config.fill, config.scaler)
                for column in stats
            ],
            [
                encoding.without_first() if config.drop_first else encoding
                for encoding in encodings
            ],
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> "Recipe":
        """Deserialize a recipe from the output of ``dataclasses.asdict``."""
        return cls(
            data["name"],
            [Scaling(**fields) for fields in data["scalings"]],
            [Encoding(**fields) for fields in data["encodings"]],
        )

    def without(self, column: str) -> "Recipe":
        """Return a copy of the recipe that excludes ``column``."""
        step_groups = (self.scalings, self.encodings)
        return Recipe(
            self.name,
            *(
                [step for step in steps if step.column != column]
                for steps in step_groups
            ),
        )

    @property
    def features(self) -> list[tuple[str, int | None]]:
        """The (column, category) pair of each feature. Numeric features have category ``None``."""
        return [(scaling.column, None) for scaling in self.scalings] + [
            (encoding.column, category)
            for encoding in self.encodings
            for category in encoding.categories
        ]

    @property
    def feature_names(self) -> list[str]:
        return [feature_name(*feature) for feature in self.features]


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute exact statistics for each column, ignoring missing values."""
    [numeric_stats], [order_stats] = run_in_parallel(
        df.sparkSession,
        lambda: compute_numeric_stats(df, columns),
        lambda: compute_quantiles(df, columns, QUARTILES),
    )
    return {
        name: ColumnStats.of(
            numeric_stats[name].mean,
            numeric_stats[name].population_std,
            order_stats[name],
        )
        for name in columns
    }


def fit_encodings(df: DataFrame, columns: Sequence[str]) -> list[Encoding]:
    """Fit a one-hot encoding for each column from its distinct values, in ascending order.

    The values are collected to the driver, which takes no more memory than a few encoded rows.
    """
    values = ", ".join(f"bigint({quoted(name)})" for name in columns)
    distinct_df = df.selectExpr(f"posexplode(array({values}))").dropna().distinct()
    category_rows = sorted(distinct_df.collect())
    return [
        Encoding(
            name, [category for pos, category in category_rows if pos == column_idx]
        )
        for column_idx, name in enumerate(columns)
    ]

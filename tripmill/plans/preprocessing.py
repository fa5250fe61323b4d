"""Jobs that fit preprocessing steps on the stored trips and apply them to the raw holdout set."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.models.recipes import (
    BASE_INPUTS,
    IMPUTERS,
    RECIPES,
    SCALERS,
    Recipe,
    Scaling,
    compute_column_stats,
    fit_encodings,
)
from tripmill.models.training_set import TrainingSet
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.features import recode
from tripmill.plans.common import holdout_trips, stored_features, read_stored_trips
from tripmill.schema import COORDINATES
from tripmill.workspace import Workspace

CODE_COLUMNS = {"passenger_count": "passenger_code", "vendor_id": "vendor_code"}


def _build_scaled_columns(scalings: Iterable[Scaling]) -> list[Column]:
    return [F.expr(scaling.sql()).alias(scaling.column) for scaling in scalings]


def _explode_variants(
    df: DataFrame, label: str, variants: Mapping[str, list[Column]]
) -> DataFrame:
    """Explode each input row into one row per variant in a single scan."""
    structs = (
        F.struct(F.lit(name).alias(label), *columns)
        for name, columns in variants.items()
    )
    return df.select("row_id", F.inline(F.array(*structs)))


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six default model input columns and the label for every valid trip."""
    input_columns = (*BASE_INPUTS.numeric, *BASE_INPUTS.categorical)
    return stored_features(spark, data_dir).select(
        "row_id", *input_columns, BASE_INPUTS.label
    )


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply median, mean and zero imputers, fitted on stored trips, to holdout coordinates."""
    stats = compute_column_stats(read_stored_trips(spark, data_dir), COORDINATES)
    variants = {
        strategy: _build_scaled_columns(
            Scaling.learn(name, stats[name], fill=strategy) for name in COORDINATES
        )
        for strategy in IMPUTERS
    }
    return _explode_variants(holdout_trips(spark, data_dir), "strategy", variants)


def scale_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, robust and min-max scalers fitted on stored trips to holdout coordinates."""
    stats = compute_column_stats(read_stored_trips(spark, data_dir), COORDINATES)
    variants = {
        scaler: _build_scaled_columns(
            Scaling.learn(name, stats[name], scaler=scaler) for name in COORDINATES
        )
        for scaler in SCALERS
    }
    return _explode_variants(holdout_trips(spark, data_dir), "scaler", variants)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode holdout passenger counts and vendors, with and without the first category."""
    encodings = fit_encodings(
        clean_trips(read_stored_trips(spark, data_dir)), list(CODE_COLUMNS)
    )
    return holdout_trips(spark, data_dir).select(
        "row_id",
        *(
            encoding.digits().alias(CODE_COLUMNS[encoding.column])
            for encoding in encodings
        ),
        *(
            encoding.without_first()
            .digits()
            .alias(f"{CODE_COLUMNS[encoding.column]}_dropped")
            for encoding in encodings
        ),
    )


def saved_recipes(workspace: Workspace) -> list[Recipe]:
    """Load the recipes most recently fitted by ``preprocess_recipes`` in this workspace."""
    recipe_dicts = workspace.ledger("recipes").newest().read_json("recipes")
    return [Recipe.from_dict(recipe) for recipe in recipe_dicts]


def apply_recipes(trips: DataFrame, recipes: Iterable[Recipe]) -> DataFrame:
    """Transform raw trips into model inputs with each recipe. One-hot vectors are digit strings."""
    variants = {
        recipe.name: _build_scaled_columns(recipe.scalings)
        + [
            encoding.digits().alias(CODE_COLUMNS[encoding.column])
            for encoding in recipe.encodings
        ]
        for recipe in recipes
    }
    return _explode_variants(recode(trips), "recipe", variants)


def preprocess_recipes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the three recipes on the training features, then save and apply them to the holdout."""
    workspace = Workspace(spark, work_dir)
    with TrainingSet(stored_features(spark, data_dir)) as training_set:
        recipes = [training_set.whole.recipe(name) for name in RECIPES]
    with workspace.ledger("recipes").append_next() as entry:
        entry.write_json("recipes", [asdict(recipe) for recipe in recipes])
    return apply_recipes(holdout_trips(spark, data_dir), saved_recipes(workspace))

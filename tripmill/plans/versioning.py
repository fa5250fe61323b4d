"""Jobs for saved model metadata and hyperparameter search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.models.versions import (
    resolve_model_names,
    get_top_results,
    version_history,
    get_version_by_name,
)
from tripmill.runtime import run_in_parallel
from tripmill.sources.tables import read_table
from tripmill.workspace import Workspace


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five parameter sets per recipe for each recorded search."""
    return get_top_results(read_table(spark, data_dir, "search_scores"))


def resolve_model(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    """Resolve ``latest`` and each family name to a model version.

    If ``model_name`` is given, resolve only that name, and reject it if no saved model matches.
    """
    saved_models = read_table(spark, data_dir, "saved_models")
    resolved_df = resolve_model_names(saved_models)
    if model_name is not None:
        get_version_by_name(saved_models, model_name)
        resolved_df = resolved_df.filter(F.col("model_name") == model_name)
    return resolved_df.select(
        "model_name", "version_id", "family", "saved_at", "model_file"
    )


def register_model_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append unregistered models and their top results to the version history, and return it."""
    ledger = Workspace(spark, work_dir).ledger("version_history")
    scores = read_table(spark, data_dir, "search_scores")
    saved_models = read_table(spark, data_dir, "saved_models")
    history = version_history(saved_models, scores)
    results = get_top_results(scores)
    new_models = saved_models.join(
        ledger.read("versions", history.schema), "version_id", "left_anti"
    )
    with ledger.append_next() as entry:
        run_in_parallel(
            spark,
            lambda: entry.write(
                "versions", history.join(new_models, "version_id", "left_semi")
            ),
            lambda: entry.write(
                "results", results.join(new_models, "version_id", "left_semi")
            ),
        )
    return ledger.read("versions", history.schema)

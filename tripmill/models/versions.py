"""Queries on the model version and cross-validation score tables.

These tables grow by a few rows per training run, regardless of the number of trips.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tripmill.errors import RequestRejectedError

LATEST = "latest"
TOP_RESULTS = 5
# Mean errors that are equal when rounded to this many decimals are treated as ties.
TIE_DECIMALS = 9


def filter_scorable_versions(versions: DataFrame) -> DataFrame:
    """Return the versions whose record contains a complete linear model."""
    return versions.filter("intercept IS NOT NULL AND terms IS NOT NULL")


def sort_newest_first(versions: DataFrame) -> DataFrame:
    """Sort by ``saved_at`` descending, breaking ties by the highest ``version_id``."""
    return versions.orderBy(F.desc("saved_at"), F.desc("version_id"))


def get_version_by_name(versions: DataFrame, name: str) -> Row:
    """Return the latest version of the named model family, or of any family for ``LATEST``.

    Raises ``RequestRejectedError`` if no version matches.
    """
    matching = versions if name == LATEST else versions.filter(F.col("family") == name)
    version = sort_newest_first(matching).first()
    if version is None:
        raise RequestRejectedError("no_model", f"no saved model is called {name!r}")
    return version


def resolve_model_names(versions: DataFrame) -> DataFrame:
    """Return the latest version for each ``model_name``, which is a family name or ``LATEST``."""
    sort_key = F.struct("saved_at", "version_id")
    return (
        versions.withColumn("model_name", F.explode(F.array("family", F.lit(LATEST))))
        .groupBy("model_name")
        .agg(F.max_by(F.struct(*versions.columns), sort_key).alias("newest"))
        .select("model_name", "newest.*")
    )


def _with_mean_error(scores: DataFrame) -> DataFrame:
    """Add ``mae`` and ``rounded_mae``, which are null if any fold's MAE is missing."""
    mean_sql = "try_divide(aggregate(fold_mae, 0D, (total, error) -> total + error), size(fold_mae))"
    return scores.withColumn("mae", F.expr(f"nanvl({mean_sql}, NULL)")).withColumn(
        "rounded_mae", F.round("mae", TIE_DECIMALS)
    )


def get_top_results(scores: DataFrame, top_n: int = TOP_RESULTS) -> DataFrame:
    """Return the ``top_n`` candidates per version and recipe, with score mean, stddev and rank."""
    search_window = Window.partitionBy("version_id", "recipe")
    sum_squares_sql = (
        "aggregate(fold_mae, 0D, (total, error) -> total + pow(error - mae, 2))"
    )
    return (
        _with_mean_error(scores)
        .filter("mae IS NOT NULL")
        .withColumn(
            "place",
            F.row_number().over(search_window.orderBy("rounded_mae", "candidate_id")),
        )
        .filter(F.col("place") <= top_n)
        .select(
            "candidate_id",
            "version_id",
            "recipe",
            "params",
            F.expr("-mae AS mean_test_score"),
            F.expr(f"sqrt({sum_squares_sql} / size(fold_mae)) AS std_test_score"),
            F.rank()
            .over(search_window.orderBy("rounded_mae"))
            .alias("rank_test_score"),
        )
    )


def version_history(versions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per version, with its number within its family and its best search result."""
    candidate_sql = "struct(rounded_mae, candidate_id, recipe, params, mae)"
    search_summaries = (
        _with_mean_error(scores)
        .groupBy("version_id")
        .agg(
            F.expr("count(*) AS tried"),
            F.expr(f"min(if(mae IS NULL, NULL, {candidate_sql})) AS best"),
        )
    )
    family_window = Window.partitionBy("family").orderBy("saved_at", "version_id")
    # Build the label from the timestamp's string form so the session time zone cannot shift it.
    label_sql = "translate(left(string(saved_at), 19), ' -:', '_')"
    return versions.join(search_summaries, "version_id", "left").select(
        "version_id",
        "family",
        "model_file",
        F.expr(f"{label_sql} AS version_label"),
        F.row_number().over(family_window).alias("version_no"),
        F.expr("coalesce(tried, 0) AS n_candidates"),
        *(
            F.col(f"best.{name}").alias(f"best_{name}")
            for name in ("recipe", "params", "mae")
        ),
    )

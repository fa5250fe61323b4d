"""Registry of published models, with their version records and top grid search results."""

import json
import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmill.errors import RequestRejectedError
from tripmill.models.base import Model
from tripmill.models.families import load_model
from tripmill.models.linear import LinearModel
from tripmill.models.recipes import BASE_INPUTS, RECIPES
from tripmill.models.runs import TrainingRun
from tripmill.models.search import select_best_candidate
from tripmill.models.versions import (
    LATEST,
    TOP_RESULTS,
    sort_newest_first,
    get_version_by_name,
)
from tripmill.operators.cleaning import TrimBounds
from tripmill.runtime import run_in_parallel, utc_now
from tripmill.sources.files import Folder
from tripmill.sources.ledger import Ledger
from tripmill.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

VERSION_SCHEMA = (
    f"{SCHEMAS['saved_models']}, version_label string, run_id string, params string,"
    " feature_names array<string>, n_train bigint, fold_mae array<double>, base_version_id bigint"
)
RESULT_SCHEMA = (
    "version_id bigint, recipe string, params string, fold_mae array<double>,"
    " mean_test_score double, std_test_score double, rank_test_score int"
)


def model_from_record(version: Row) -> LinearModel:
    """Build a linear model from the intercept and terms stored in a version record."""
    return LinearModel.from_record(version.intercept, version.terms, BASE_INPUTS)


def predict_with_record(df: DataFrame, version: Row | None) -> DataFrame:
    """Add ``version_id`` and ``prediction`` from a version record. Return no rows if it is None."""
    if version is None:
        return df.filter("false").selectExpr(
            "*", "0L AS version_id", "0D AS prediction"
        )
    versioned_df = df.withColumn("version_id", F.lit(version.version_id).cast("bigint"))
    return model_from_record(version).predict(versioned_df)


class ModelRegistry:
    """Versioned model store. A family name resolves to that family's newest version, and ``latest``
    to the newest overall. The registry can extend an existing table of ``earlier`` versions.
    """

    def __init__(self, folder: Folder, earlier: DataFrame | None = None):
        self.spark = folder.spark
        self._ledger = Ledger(folder)
        self._earlier = earlier

    def versions(self) -> DataFrame:
        """Return one record per version, including those from the ``earlier`` table."""
        published_df = self._ledger.read("versions", VERSION_SCHEMA)
        if self._earlier is None:
            return published_df
        return published_df.unionByName(self._earlier, allowMissingColumns=True)

    def results(self) -> DataFrame:
        """Return the top candidates per recipe for every published grid search."""
        return self._ledger.read("results", RESULT_SCHEMA)

    def run(self, run_id: str) -> TrainingRun | None:
        """Return the training run published under ``run_id``, or ``None`` if there is none."""
        if run_id not in self._ledger:
            return None
        return TrainingRun.from_dict(self._ledger[run_id].read_json("run"))

    def resolve(self, name: str = LATEST) -> Row:
        """Resolve ``name`` to its version record."""
        return get_version_by_name(self.versions(), name)

    def newest_forest(self) -> Row | None:
        """Return the latest random forest record to warm-start from, if there is one."""
        return sort_newest_first(
            self.versions().filter("family = 'RF' AND n_trees > 0")
        ).first()

    def bounds(self, version: Row) -> TrimBounds:
        """Return the bounds used to trim a version's training data."""
        if version.run_id is None:
            raise RequestRejectedError(
                "no_bounds", f"version {version.version_id} was trained elsewhere"
            )
        return self.run(version.run_id).bounds

    def load(self, version: Row | TrainingRun) -> Model:
        """Load a version's model from its files, or from the terms in an ``earlier`` record."""
        if version.run_id is not None:
            return load_model(self._ledger[version.run_id] / "model")
        if version.intercept is None or version.terms is None:
            raise RequestRejectedError(
                "no_model",
                f"version {version.version_id} holds neither files nor terms",
            )
        return model_from_record(version)

    def publish(self, run: TrainingRun, model: Model) -> TrainingRun:
        """Atomically publish the model, its version record and its search results."""
        last_id, last_saved_at = (
            self.versions().agg(F.max("version_id"), F.max("saved_at")).first()
        )
        run = replace(run, version_id=(last_id or 0) + 1)
        # Guard against clock skew so that the new version always sorts as the newest.
        saved_at = max(filter(None, (utc_now(), last_saved_at)))
        recipe, params = run.choice
        record = {
            "version_id": run.version_id,
            "family": run.family,
            "saved_at": saved_at,
            "model_file": (self._ledger[run.run_id] / "model").path,
            "recipe": recipe,
            "n_trees": params.get("n_trees"),
            **(asdict(model) if isinstance(model, LinearModel) else {}),
            "version_label": f"{saved_at:%Y%m%d_%H%M%S}",
            "run_id": run.run_id,
            "params": json.dumps(params),
            "feature_names": model.feature_names,
            "n_train": run.n_train,
            "fold_mae": (
                select_best_candidate(run.candidates).fold_mae
                if run.candidates
                else None
            ),
            "base_version_id": run.base_version_id,
        }
        with self._ledger.append(run.run_id) as entry:
            entry.write_json("run", asdict(run))
            run_in_parallel(
                self.spark,
                lambda: model.save(entry / "model"),
                lambda: entry.write_records("versions", [record], VERSION_SCHEMA),
                lambda: entry.write_records(
                    "results", _build_top_result_rows(run), RESULT_SCHEMA
                ),
            )
        logger.info(
            "published version %d: %s, %s %s",
            run.version_id,
            run.family,
            recipe,
            params,
        )
        return run


def _build_top_result_rows(run: TrainingRun) -> list[dict]:
    ranked = sorted(run.candidates, key=lambda candidate: candidate.rank)
    return [
        {
            "version_id": run.version_id,
            "recipe": recipe,
            "params": json.dumps(candidate.params),
            "fold_mae": candidate.fold_mae,
            "mean_test_score": candidate.score,
            "std_test_score": candidate.score_std,
            "rank_test_score": candidate.rank,
        }
        for recipe in RECIPES
        for candidate in [c for c in ranked if c.recipe == recipe][:TOP_RESULTS]
    ]

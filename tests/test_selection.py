"""Test model family and feature selection against in-memory fits on the full tables."""

import numpy as np
from pytest import approx

from tests import brute_force as brute
from tests.support import expected_features, to_sorted_pandas
from tripmill.models.linear import weighted_sum
from tripmill.models.search import cross_validate_families
from tripmill.models.training_set import TrainingSet
from tripmill.operators import quantiles
from tripmill.plans.common import stored_features
from tripmill.plans.training import select_model_family
from tripmill.workspace import Workspace


def test_publishes_model_family_with_lowest_mae(spark, small_data, tmp_path):
    results = to_sorted_pandas(
        select_model_family(spark, small_data, tmp_path), "family", "fold"
    )
    folds = list(brute.folds(expected_features(small_data), 3))
    reference_models = {
        "LR": (brute.make_linear_predictor(), 1e-6),
        "Ridge": (brute.make_linear_predictor(alpha=1), 1e-6),
        "Lasso": (brute.make_linear_predictor(brute.lasso_fit, alpha=0.001), 1e-6),
        "KNN": (brute.neighbours(5, "uniform", 2), 1e-6),
        "DT": (brute.tree(max_depth=10, min_leaf=4), 0.15),
        "RF": (brute.make_forest_predictor(10, 10), 0.15),
    }
    for family, (predictor, tolerance) in reference_models.items():
        family_results = results[results.family == family]
        expected = [
            brute.compute_errors(brute.fit_predict(predictor, *fold), fold[1])
            for fold in folds
        ]
        assert family_results[["rmse", "mae"]].to_numpy() == approx(
            np.array(expected), rel=tolerance
        )
        assert list(zip(family_results.n_train, family_results.n_scored)) == [
            tuple(map(len, fold)) for fold in folds
        ]
    selected = results[results.chosen]
    model_record = Workspace(spark, tmp_path).registry.resolve()
    assert set(selected.mean_mae) == {results.mean_mae.min()}
    assert ([model_record.family] * 3, model_record.fold_mae) == (
        list(selected.family),
        list(selected.mae),
    )


def test_quantile_scans_are_shared_across_folds(spark, small_data, monkeypatch):
    original_histograms = quantiles._histograms
    parts_per_scan = []

    def spy_histograms(df, brackets, subsets):
        if "row_id" not in brackets:
            parts_per_scan.append(subsets.n_parts)
        return original_histograms(df, brackets, subsets)

    with TrainingSet(stored_features(spark, small_data), n_folds=2) as training_set:
        monkeypatch.setattr(quantiles, "_histograms", spy_histograms)
        errors = cross_validate_families(training_set, ["DT"])["DT"]
    assert sum(fold.n_scored for fold in errors) == training_set.size
    assert set(parts_per_scan) == {2}


def test_scoring_looks_up_one_weight_per_input(spark):
    prediction = weighted_sum([("x", None), *(("hour", hour) for hour in range(24))])
    df = spark.sql(
        "SELECT 2D AS x, hour, cast(sequence(1, 26) AS array<double>) AS weights"
        " FROM VALUES (0), (23), (99), (NULL) AS hours(hour)"
    )
    assert [value for [value] in df.select(prediction).collect()] == [30, 53, 28, 28]
    assert str(prediction).count("weights") == 3

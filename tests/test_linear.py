"""Test that linear models fitted from moments match fits on the full design matrix."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests import brute_force as brute
from tests.support import (
    connect_duckdb,
    expected_features,
    to_sorted_pandas,
    make_trip,
    create_trips_df,
)
from tripmill.definitions import load_sql_definition
from tripmill.models.linear import least_squares, compute_subset_moments
from tripmill.models.recipes import ENGINEERED_INPUTS
from tripmill.models.solvers import lasso_weights, ridge_weights
from tripmill.operators.features import feature_rows
from tripmill.plans import loading, prediction, training
from tripmill.schema import LABEL
from tripmill.streaming.scoring import stream_predict


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def features(data):
    return expected_features(data)


@pytest.fixture(scope="module")
def holdout(data):
    return expected_features(data, "holdout_trips")


def _reference_coefficients(fit, features, recipe, **params) -> dict[str, float]:
    x = brute.build_design_matrix(features, features, recipe)
    weights, intercept = fit(x.to_numpy(), features[LABEL].to_numpy(), **params)
    return dict(zip(x.columns, weights)) | {"intercept": intercept}


def _reference_errors(train, test) -> tuple[float, float]:
    return brute.compute_errors(
        brute.fit_predict(brute.make_linear_predictor(), train, test), test
    )


def test_least_squares_returns_minimum_norm_solution(spark, data, features):
    rows = training.train_linear(spark, data).collect()
    expected = _reference_coefficients(brute.ridge_fit, features, "option1")
    assert {row.feature: row.coefficient for row in rows} == approx(expected, abs=1e-9)
    assert {row.n_train for row in rows} == {len(features)}


@pytest.mark.parametrize(
    ("job", "fit", "penalties"),
    [
        (training.ridge_path, brute.ridge_fit, 5),
        (training.lasso_path, brute.lasso_fit, 25),
    ],
)
def test_regularization_paths_match_reference(
    spark, data, features, job, fit, penalties
):
    by_alpha = to_sorted_pandas(job(spark, data), "alpha_no").groupby("alpha")
    assert len(by_alpha) == penalties
    for alpha, group in by_alpha:
        expected = _reference_coefficients(fit, features, "option2", alpha=alpha)
        assert dict(zip(group.feature, group.coefficient)) == approx(expected, abs=1e-7)


def test_ridge_grid_search_matches_reference(spark, data, features):
    results = to_sorted_pandas(training.train_ridge(spark, data), "recipe", "alpha_no")
    assert len(results) == 15
    for row in results.itertuples():
        expected = brute.fold_mae(
            brute.make_linear_predictor(alpha=row.alpha), features, row.recipe
        )
        assert (-row.mean_test_score, row.std_test_score) == approx(
            (np.mean(expected), np.std(expected))
        )
    ranks = results.groupby("recipe").mean_test_score.rank(
        method="min", ascending=False
    )
    assert list(results.rank_test_score) == list(ranks)
    assert list(results.index[results.chosen]) == [results.mean_test_score.idxmax()]


def test_lasso_grid_search_matches_reference(spark, small_data):
    features = expected_features(small_data)
    results = to_sorted_pandas(
        training.train_lasso(spark, small_data), "recipe", "alpha_no"
    )
    assert len(results) == 75
    for row in results.itertuples():
        predictor = brute.make_linear_predictor(brute.lasso_fit, alpha=row.alpha)
        expected = np.mean(brute.fold_mae(predictor, features, row.recipe))
        assert -row.mean_test_score == approx(expected, abs=1e-6)
    assert results[results.alpha >= 10].mean_test_score.nunique() == 1


def test_cross_validation_matches_reference(spark, data, features):
    results = to_sorted_pandas(training.cross_validate(spark, data), "fold")
    expected = [
        (len(train), len(test), *_reference_errors(train, test))
        for train, test in brute.folds(features)
    ]
    assert results[["n_train", "n_scored", "rmse", "mae"]].to_numpy() == approx(
        np.array(expected)
    )
    assert list(results.mean_mae) == approx([results.mae.mean()] * 5)


def test_engineered_feature_predictions_match_reference(spark, data, features, holdout):
    results = to_sorted_pandas(prediction.fit_linear_engineered(spark, data), "row_id")
    expected = brute.fit_predict(
        brute.make_linear_predictor(), features, holdout, inputs=ENGINEERED_INPUTS
    )
    assert list(results.prediction) == approx(list(expected), abs=1e-8)


def test_streaming_predictions_impute_missing_values_with_median(spark, data, features):
    holdout_sql = "SELECT * REPLACE (vendor_id - 1 AS vendor_id) FROM holdout_trips ORDER BY row_id"
    expected = brute.fit_predict(
        brute.make_linear_predictor(),
        features,
        connect_duckdb(data).sql(holdout_sql).df(),
    )
    assert list(
        to_sorted_pandas(stream_predict(spark, data), "row_id").prediction
    ) == approx(list(expected))


def test_ingest_train_test_matches_reference_and_is_idempotent(
    spark, small_data, tmp_path
):
    loaded = connect_duckdb(small_data).sql(
        load_sql_definition("requested_records", "'%'")
    )
    loaded.to_parquet(str(tmp_path / "trips.parquet"))
    train = expected_features(tmp_path)
    holdout = expected_features(small_data, "holdout_trips")
    validated = connect_duckdb(tmp_path).sql(
        load_sql_definition("vetted_trips", "trips", "0")
    )
    n_clean = len(validated.filter("failed_step > 4"))
    work_dir = tmp_path / "work"
    [row] = loading.ingest_train_test(spark, small_data, str(work_dir)).collect()
    expected_counts = (len(loaded), n_clean, len(train), len(holdout))
    assert tuple(row) == approx((*expected_counts, *_reference_errors(train, holdout)))

    paths_before_rerun = set(work_dir.rglob("*"))
    assert loading.ingest_train_test(spark, small_data, str(work_dir)).collect() == [
        row
    ]
    assert set(work_dir.rglob("*")) == paths_before_rerun


def test_constant_features_have_zero_weight(spark):
    trips_df = create_trips_df(
        spark, [make_trip(i, trip_duration=(500, 700)[i % 2]) for i in range(14)]
    )
    [moments] = compute_subset_moments(feature_rows(trips_df))
    *weights, (_, intercept) = least_squares(moments).coefficients()
    assert {weight for _, weight in weights} == {0}
    assert intercept == approx(np.log([501, 701]).mean())


def _make_collinear_problem(seed: int, n_rows: int) -> tuple[np.ndarray, ...]:
    """Build regression data with full one-hot encodings, a duplicate and a constant column."""
    rng = np.random.default_rng(seed)
    numeric = rng.normal(size=(n_rows, 3)) * [1, 0.01, 30]
    one_hot = [np.eye(width)[rng.integers(width, size=n_rows)] for width in (2, 5)]
    x = np.hstack([numeric, numeric[:, :1], np.zeros((n_rows, 1)), *one_hot])
    y = x @ rng.normal(size=x.shape[1]) + rng.normal(size=n_rows)
    covariance = np.cov(x.T, y, ddof=0)
    return x, y, covariance[:-1, :-1], covariance[:-1, -1]


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(3, 200), st.sampled_from([0, 1e-4, 1, 100]))
def test_ridge_matches_reference_on_collinear_features(seed, n_rows, alpha):
    x, y, covariance, label_covariance = _make_collinear_problem(seed, n_rows)
    expected, _ = brute.ridge_fit(x, y, alpha)
    weights = ridge_weights(covariance, label_covariance, alpha / n_rows)
    assert weights == approx(expected, rel=1e-4, abs=1e-4)


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.integers(0, 10**6), st.integers(3, 200), st.sampled_from([1e-4, 0.01, 0.3, 1e4])
)
def test_lasso_satisfies_kkt_conditions_on_collinear_features(seed, n_rows, alpha):
    _, _, covariance, label_covariance = _make_collinear_problem(seed, n_rows)
    weights = lasso_weights(covariance, label_covariance, alpha)
    neg_gradient = label_covariance - covariance @ weights
    assert np.abs(neg_gradient).max() <= alpha + 1e-8
    assert neg_gradient[weights != 0] == approx(
        alpha * np.sign(weights[weights != 0]), abs=1e-8
    )

"""Test the nearest-neighbour join against a brute-force pairwise search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests import brute_force as brute
from tests.support import expected_features, to_sorted_pandas
from tripmill.models.families import NEIGHBOUR_GRID
from tripmill.models.neighbours import join, kdtree
from tripmill.models.neighbours.join import SearchConfig, find_nearest_neighbours
from tripmill.models.neighbours.kdtree import CellIndex, Metric
from tripmill.models.neighbours.model import neighbour_fold_errors, prediction_sql
from tripmill.models.recipes import InputColumns
from tripmill.models.training_set import TrainingSet
from tripmill.plans import prediction, training
from tripmill.runtime import measured, create_small_dataframe
from tripmill.schema import LABEL

POINT_SCHEMA = "row_id bigint, fold int, label double, point array<double>"


def _make_skewed_points(rng: np.random.Generator, n_points: int) -> np.ndarray:
    """Sample a coarse grid to force distance ties. A third are identical; a few are outliers."""
    points = rng.integers(0, 9, (n_points, 3)).astype(float)
    points[rng.random(n_points) < 1 / 3] = 4
    points[rng.random(n_points) < 0.02] *= 1000
    return points


def _create_points_df(spark, points: np.ndarray, folds: np.ndarray):
    rows = zip(range(len(points)), folds.tolist(), [0.0] * len(points), points.tolist())
    return create_small_dataframe(spark, rows, POINT_SCHEMA)


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.integers(1, 1500),
    st.integers(1, 9),
    st.sampled_from([1, 2]),
)
def test_cell_index_matches_brute_force(seed, n_points, k, p):
    rng = np.random.default_rng(seed)
    points = _make_skewed_points(rng, n_points)
    queries = _make_skewed_points(rng, 50)
    points[:, 2] = 1
    weights = np.array([0.5, 2.0, 1.0])
    allowed = rng.random(n_points) < 0.8
    allowed[0] = True
    _, indices, distances = CellIndex(points, weights).nearest(
        queries, Metric(weights, p), k, np.full(len(queries), np.inf), allowed
    )
    expected_indices, expected_distances = brute.nearest(
        points[allowed] * weights, queries * weights, k, p
    )
    assert list(indices) == list(np.flatnonzero(allowed)[expected_indices].ravel())
    assert distances == approx(expected_distances.ravel())


def test_cell_index_matches_brute_force_with_low_memory_limits(monkeypatch):
    monkeypatch.setattr(kdtree, "MAX_PAIRS", 16)
    monkeypatch.setattr(kdtree, "MAX_CANDIDATES", 64)
    points, queries = np.random.default_rng(0).normal(size=(2, 400, 4))
    _, indices, _ = CellIndex(points, np.ones(4)).nearest(
        queries,
        Metric(np.ones(4), 2),
        5,
        np.full(400, np.inf),
        np.ones(400, dtype=bool),
    )
    assert list(indices) == list(brute.nearest(points, queries, 5, 2)[0].ravel())


@pytest.mark.parametrize(
    ("n_known", "cell_rows", "max_cells"),
    [(3, 50, 99), (900, 50, 99), (300, 4, 99), (900, 8, 4)],
)
def test_join_matches_brute_force_across_cells_tiles_and_salts(
    spark, monkeypatch, n_known, cell_rows, max_cells
):
    monkeypatch.setattr(join, "MAX_CELLS", max_cells)
    rng = np.random.default_rng(n_known)
    points = _make_skewed_points(rng, n_known)
    queries = _make_skewed_points(rng, 300)
    metrics = [[Metric(np.ones(3), p) for p in (1, 2)]]
    config = SearchConfig(
        5, metrics, np.ones(3), cell_rows=cell_rows, searches_per_task=60
    )
    train_df = _create_points_df(spark, points, np.full(n_known, -1))
    query_df = _create_points_df(spark, queries, np.zeros(300, int))
    results = to_sorted_pandas(
        find_nearest_neighbours(train_df, n_known, query_df, config),
        "metric_no",
        "row_id",
    )
    expected = [
        row for p in (1, 2) for row in brute.nearest(points, queries, 5, p)[0].tolist()
    ]
    assert [
        [neighbour["row_id"] for neighbour in row] for row in results.neighbours
    ] == expected


def test_join_handles_cells_entirely_in_held_out_fold(spark):
    points = np.random.default_rng(0).normal(size=(300, 3))
    folds = (points[:, 0] > 0).astype(int)
    config = SearchConfig(
        3, [[Metric(np.ones(3), 2)]] * 2, np.array([9.0, 1, 1]), cell_rows=30
    )
    points_df = _create_points_df(spark, points, folds)
    results = to_sorted_pandas(
        find_nearest_neighbours(points_df, 300, points_df, config), "row_id"
    )
    assert len(results) == 300
    for row in results.itertuples():
        train_indices = np.flatnonzero(folds != row.fold)
        [expected], _ = brute.nearest(points[train_indices], points[[row.row_id]], 3, 2)
        assert [neighbour["row_id"] for neighbour in row.neighbours] == list(
            train_indices[expected]
        )


def test_distance_weighting_uses_only_exact_matches_when_present(spark):
    neighbour_lists = [[(0.0, 5.0), (1.0, 7.0), (2.0, 9.0)], [(1.0, 5.0), (4.0, 10.0)]]
    schema = "neighbours array<struct<distance: double, label: double>>"
    prediction_exprs = [
        prediction_sql(3, weighting) for weighting in ("uniform", "distance")
    ]
    rows = (
        create_small_dataframe(spark, zip(neighbour_lists), schema)
        .selectExpr(*prediction_exprs)
        .collect()
    )
    assert [tuple(row) for row in rows] == [(7, 5), (7.5, 6)]


def _build_design_matrices(data_dir: str) -> tuple:
    train = expected_features(data_dir)
    holdout = expected_features(data_dir, "holdout_trips")
    return train, *(
        brute.build_design_matrix(train, split).to_numpy() for split in (train, holdout)
    )


@pytest.mark.parametrize("data_name", ["small_data", "odd_data"])
def test_holdout_predictions_match_brute_force(spark, request, data_name):
    data_dir = request.getfixturevalue(data_name)
    train, x, queries = _build_design_matrices(data_dir)
    results_by_p = to_sorted_pandas(
        prediction.knn_regress(spark, data_dir), "row_id"
    ).groupby("p")
    for p in (1, 2):
        results = results_by_p.get_group(p)
        indices, distances = brute.nearest(x, queries, 5, p)
        assert list(results.last_distance) == approx(list(distances[:, -1]))
        for weighting in ("uniform", "distance"):
            expected = brute.average_neighbour_labels(
                train[LABEL].to_numpy()[indices], distances, weighting
            )
            assert list(results[f"prediction_{weighting}"]) == approx(list(expected))


def test_approx_knn_returns_valid_neighbours_with_high_recall(spark, medium_data):
    train, x, queries = _build_design_matrices(medium_data)
    results = to_sorted_pandas(
        prediction.approx_knn(spark, medium_data), "row_id", "neighbour_no"
    )
    indices = train.row_id.searchsorted(results.neighbour_row_id).reshape(
        len(queries), 5
    )
    distances = results.distance.to_numpy().reshape(indices.shape)
    np.testing.assert_allclose(
        distances, np.linalg.norm(x[indices] - queries[:, None], axis=2)
    )
    np.testing.assert_allclose(
        results.prediction[::5], train[LABEL].to_numpy()[indices].mean(axis=1)
    )
    assert (np.diff(distances) >= 0).all() and np.diff(np.sort(indices)).all()
    kth_distances = brute.nearest(x, queries, 5, 2)[1][:, -1:] + 1e-9
    assert (distances <= kth_distances).mean() >= 0.97


@pytest.mark.parametrize("recall", [0.5, 0.95])
def test_target_recall_is_met_for_queries_near_cell_boundaries(spark, recall):
    points, queries = np.random.default_rng(0).normal(size=(2, 300, 3))
    config = SearchConfig(
        5, [[Metric(np.ones(3), 2)]], np.ones(3), recall, cell_rows=40
    )
    train_df = _create_points_df(spark, points, np.full(300, -1))
    query_df = _create_points_df(spark, queries, np.zeros(300, int))
    neighbour_lists = to_sorted_pandas(
        find_nearest_neighbours(train_df, 300, query_df, config), "row_id"
    ).neighbours
    distances = np.array(
        [[neighbour["distance"] for neighbour in row] for row in neighbour_lists]
    )
    assert (
        distances <= brute.nearest(points, queries, 5, 2)[1][:, -1:] + 1e-9
    ).mean() >= recall


@pytest.mark.parametrize("data_name", ["small_data", "odd_data"])
def test_grid_search_refits_preprocessing_for_each_fold(spark, request, data_name):
    data_dir = request.getfixturevalue(data_name)
    results = to_sorted_pandas(training.train_knn(spark, data_dir), "recipe", "p")
    assert len(results) == 48
    folds = list(brute.folds(expected_features(data_dir)))
    for (recipe, p), candidates in results.groupby(["recipe", "p"]):
        expected = np.zeros(len(candidates))
        for train, test in folds:
            x, queries = (
                brute.build_design_matrix(train, split, recipe).to_numpy()
                for split in (train, test)
            )
            indices, distances = brute.nearest(x, queries, 9, p)
            labels = train[LABEL].to_numpy()[indices]
            for i, (k, weighting) in enumerate(zip(candidates.k, candidates.weighting)):
                predicted = brute.average_neighbour_labels(
                    labels[:, :k], distances[:, :k], weighting
                )
                expected[i] -= brute.compute_errors(predicted, test)[1] / 5
        assert list(candidates.mean_test_score) == approx(list(expected))


def test_checkpoint_size_between_passes_is_bounded(spark, monkeypatch):
    checkpoint_sizes = []

    def measure_and_checkpoint(df):
        binary_columns = [name for name, dtype in df.dtypes if dtype == "binary"]
        cast_df = df.withColumns(
            {name: df[name].cast("string") for name in binary_columns}
        )
        checkpoint_sizes.append(measured(cast_df).n_bytes)
        return df.checkpoint()

    monkeypatch.setattr(join, "checkpointed", measure_and_checkpoint)
    values = np.random.default_rng(0).normal(size=(3, 5000)).tolist()
    schema = f"row_id bigint, x double, y double, {LABEL} double"
    train_df = create_small_dataframe(spark, zip(range(5000), *values), schema)
    with TrainingSet(train_df, InputColumns(("x", "y"), ())) as training_set:
        assert len(neighbour_fold_errors(training_set, NEIGHBOUR_GRID)) == 48
    assert max(checkpoint_sizes) < 200 * 5000


def test_join_handles_multiple_query_batches_per_tile(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 2))
    queries = rng.normal(size=(5 * join.BATCH_QUERIES, 2))
    config = SearchConfig(3, [[Metric(np.ones(2), 2)]], np.ones(2))
    train_df = _create_points_df(spark, points, np.full(100, -1))
    query_df = _create_points_df(spark, queries, np.zeros(len(queries), int))
    neighbours_df = find_nearest_neighbours(train_df, 100, query_df, config)
    ids = to_sorted_pandas(
        neighbours_df.selectExpr("row_id", "neighbours.row_id AS ids"), "row_id"
    ).ids
    assert list(map(list, ids)) == brute.nearest(points, queries, 3, 2)[0].tolist()


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_training_points_are_packed_for_shuffle_without_excess_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    original_salt_hot_keys = join.salt_hot_keys
    shuffled_dfs = []

    def spy_salt_hot_keys(query_df, packed_df, *args):
        shuffled_dfs.append(packed_df)
        return original_salt_hot_keys(query_df, packed_df, *args)

    monkeypatch.setattr(join, "salt_hot_keys", spy_salt_hot_keys)
    monkeypatch.setattr(join, "BROADCAST_BYTES", broadcast_bytes)
    points = np.random.default_rng(0).normal(size=(5000, 2))
    points[4000:] = 0
    config = SearchConfig(3, [[Metric(np.ones(2), 2)]], np.ones(2))
    train_df = _create_points_df(spark, points, np.full(5000, -1))
    queries = points[3990:4001]
    neighbours_df = find_nearest_neighbours(
        train_df, 5000, _create_points_df(spark, queries, np.zeros(11, int)), config
    )
    ids = to_sorted_pandas(
        neighbours_df.selectExpr("row_id", "neighbours.row_id AS ids"), "row_id"
    ).ids
    assert list(map(list, ids)) == brute.nearest(points, queries, 3, 2)[0].tolist()
    n_packed_rows, n_bytes = (
        shuffled_dfs[0].selectExpr("count(*)", "sum(length(packed))").first()
    )
    assert n_packed_rows < 200 and n_bytes == 4003 * config.row_layout.itemsize

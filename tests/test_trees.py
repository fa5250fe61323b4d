"""Tests that decision trees match exact greedy splits and random forests match their definition."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps
from pytest import approx

from tests import brute_force as brute
from tests.support import expected_features, to_sorted_pandas
from tripmill.models.families import build_param_grid, load_model
from tripmill.models.recipes import RECIPES, InputColumns
from tripmill.models.training_set import TrainingSet
from tripmill.models.trees import blocks, branches, forest, splitting
from tripmill.models.trees import crowns as levels
from tripmill.models.trees.blocks import BRANCH_ROWS, TreeSpec, learn_edges
from tripmill.models.trees.forest import fit_forest
from tripmill.models.trees.nodes import (
    TREE_TOP,
    TreeConstraints,
    Tree,
    deserialize_trees,
)
from tripmill.models.trees.validation import forest_fold_errors
from tripmill.plans import prediction, training
from tripmill.plans.common import holdout_features, stored_features
from tripmill.runtime import create_small_dataframe
from tripmill.schema import LABEL
from tripmill.sources.files import Folder

LATTICE_INPUTS = InputColumns(("x", "y"), ("kind",))


def _make_lattice_data(spark, n_rows: int = 1500, first_kind_effect: float = 0.3):
    """Generate low-cardinality features, so binning is lossless, and labels without ties."""
    rng = np.random.default_rng(1)
    x, y, kind = rng.integers(0, [[7], [5], [4]], (3, n_rows))
    label = np.sin(x) + 0.3 * y * (kind == 2) + first_kind_effect * (kind == 0)
    label += rng.normal(0, 0.2, n_rows)
    rows = zip(range(n_rows), *(column.tolist() for column in (x, y, kind, label)))
    return create_small_dataframe(
        spark, rows, f"row_id bigint, x int, y int, kind int, {LABEL} double"
    )


def _rmse(pdf) -> float:
    return brute.compute_errors(pdf.prediction.to_numpy(), pdf)[0]


@pytest.mark.parametrize("branch_rows", [BRANCH_ROWS, 300, 1])
def test_tree_matches_exact_greedy_splits_regardless_of_partitioning(
    spark, branch_rows
):
    df = _make_lattice_data(spark)
    params = {"max_depth": 5, "min_split": 40, "min_leaf": 15}
    with TrainingSet(df, LATTICE_INPUTS) as train_set:
        model = fit_forest(
            train_set, "option1", bootstrap=False, branch_rows=branch_rows, **params
        )
    pdf = to_sorted_pandas(df, "row_id")
    expected = brute.fit_predict(brute.tree(**params), pdf, pdf, inputs=LATTICE_INPUTS)
    for broadcast_nodes in (10**6, 0):
        predicted = to_sorted_pandas(
            model.predict(df, broadcast_nodes), "row_id"
        ).prediction
        assert list(predicted) == approx(list(expected))


@pytest.mark.parametrize(
    ("branch_rows", "effect"), [(BRANCH_ROWS, 0.8), (700, 0.3), (300, 5.0)]
)
def test_shared_tree_scores_match_independently_fitted_trees(
    spark, branch_rows, effect
):
    df = _make_lattice_data(spark, first_kind_effect=effect)
    grid = build_param_grid(max_depth=(1, 5), min_split=(2, 150), min_leaf=(25, 60))
    with TrainingSet(df, LATTICE_INPUTS) as train_set:
        errors = forest_fold_errors(
            train_set, grid, bootstrap=False, branch_rows=branch_rows
        )
    folds = list(brute.folds(to_sorted_pandas(df, "row_id")))
    assert len(errors) == len(RECIPES) * len(grid)
    for (recipe, grid_index), actual in errors.items():
        predictor = brute.tree(**grid[grid_index])
        expected = [
            brute.compute_errors(
                brute.fit_predict(predictor, train, val, recipe, LATTICE_INPUTS), val
            )[1]
            for train, val in folds
        ]
        assert actual == approx(expected), (recipe, grid[grid_index])


def test_forest_scores_are_independent_of_partitioning(spark):
    grid = build_param_grid(n_trees=(2, 7), max_depth=(2, 4))
    with TrainingSet(_make_lattice_data(spark), LATTICE_INPUTS) as train_set:
        task_local_errors = forest_fold_errors(train_set, grid, branch_rows=9999)
        distributed_errors = forest_fold_errors(train_set, grid, branch_rows=400)
        single_candidate_errors = forest_fold_errors(train_set, grid[:1])
    assert single_candidate_errors["option1", 0] == approx(
        task_local_errors["option1", 0]
    )
    assert task_local_errors["option1", 0] != approx(task_local_errors["option1", 2])
    for key, errors in task_local_errors.items():
        assert distributed_errors[key] == approx(errors)


def test_bootstrap_samples_are_seeded_and_match_input_size(spark):
    def fit_trees(df, seed):
        with TrainingSet(df, LATTICE_INPUTS, seed) as train_set:
            return fit_forest(train_set, "option1", n_trees=3, max_depth=2).trees

    df = _make_lattice_data(spark, 40_000)
    baseline = fit_trees(df, 1)
    repartitioned = fit_trees(df.repartition(5), 1)
    reseeded = fit_trees(df, 2)
    assert [tree.weight[0] for tree in baseline] == [40_000] * 3
    assert [list(tree.value) for tree in baseline] == [
        list(tree.value) for tree in repartitioned
    ]
    assert len({tree.value[0] for tree in baseline + reseeded}) == 6


@pytest.mark.parametrize("branch_rows", [BRANCH_ROWS, 10])
def test_constant_features_predict_label_mean(spark, branch_rows):
    df = _make_lattice_data(spark, 100).selectExpr(
        "row_id", "1 AS x", "1 AS y", "1 AS kind", LABEL
    )
    with TrainingSet(df, LATTICE_INPUTS) as train_set:
        model = fit_forest(
            train_set, "option2", bootstrap=False, branch_rows=branch_rows
        )
    predicted = to_sorted_pandas(model.predict(df), "row_id")
    assert list(predicted.prediction) == approx([predicted[LABEL].mean()] * 100)


def test_deep_forest_predictions_are_independent_of_size_limits(
    spark, small_data, tmp_path, monkeypatch
):
    holdout_df = holdout_features(spark, small_data)
    with TrainingSet(stored_features(spark, small_data)) as train_set:
        default_model = fit_forest(train_set, "option3", n_trees=3)
        for module in (branches, forest):
            monkeypatch.setattr(module, "CROWN_NODES_AT_ONCE", 100)
        chunked_model = fit_forest(train_set, "option3", branch_rows=150, n_trees=3)
    chunked_model.save(Folder(spark, tmp_path))
    expected = to_sorted_pandas(default_model.predict(holdout_df), "row_id")
    actual = to_sorted_pandas(
        load_model(Folder(spark, tmp_path)).predict(holdout_df, 0), "row_id"
    )
    assert list(actual.prediction) == approx(list(expected.prediction), abs=1e-11)

    tree_tops = [
        part
        for (_, part_id), part in deserialize_trees(
            default_model.pages.toArrow()
        ).items()
        if part_id == TREE_TOP
    ]
    assert (
        max(top.weight[top.branches >= 0].max() for top in tree_tops)
        < 0.6 * train_set.size
    )


def test_bin_edges_use_only_training_folds(spark, small_data):
    with TrainingSet(stored_features(spark, small_data)) as train_set:
        third_fold_edges = learn_edges(train_set, train_set.folds)[2]
        with TrainingSet(train_set.rows.where(f"{train_set.fold} != 2")) as other_folds:
            assert learn_edges(other_folds) == [third_fold_edges]


@pytest.mark.parametrize("data_name", ["small_data", "odd_data"])
def test_single_tree_leaves_satisfy_constraints_and_predict_mean(
    spark, request, data_name
):
    data_dir = request.getfixturevalue(data_name)
    features = expected_features(data_dir)
    pdf = to_sorted_pandas(prediction.fit_tree(spark, data_dir), "row_id")
    assert list(pdf.row_id) == list(features.row_id)
    assert pdf.leaf.str.fullmatch("[LR]{1,10}").all()
    assert sum(0.5 ** len(leaf) for leaf in set(pdf.leaf)) == 1
    assert pdf.leaf.value_counts().min() >= 4
    assert list(pdf.prediction) == approx(
        list(pdf.groupby("leaf")[LABEL].transform("mean"))
    )
    exact_predictor = brute.tree(max_depth=10, min_leaf=4)
    binned_rmse, exact_rmse = (
        brute.compute_errors(
            brute.fit_predict(predictor, features, features), features
        )[0]
        for predictor in (brute.on_bins(exact_predictor), exact_predictor)
    )
    assert _rmse(pdf) == approx(binned_rmse) and binned_rmse <= 1.15 * exact_rmse


@pytest.mark.parametrize("folder", ["small_data", "odd_data"])
def test_single_tree_fold_errors_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(training.cross_validate_tree(spark, data_dir).collect())
    for row, (train, val) in zip(
        rows, brute.folds(expected_features(data_dir)), strict=True
    ):
        expected = brute.fit_predict(
            brute.on_bins(brute.tree(max_depth=10, min_leaf=4)), train, val
        )
        assert (row.n_train, row.n_scored) == (len(train), len(val))
        # Several features can tie for a small node's best split but route unseen rows differently.
        assert (row.rmse, row.mae) == approx(
            brute.compute_errors(expected, val), rel=0.02, abs=1e-9
        )


def test_tree_grid_search_approximates_exact_trees(spark, small_data):
    features = expected_features(small_data)
    pdf = to_sorted_pandas(
        training.train_tree(spark, small_data), "recipe", "max_depth", "min_split"
    )
    assert (len(pdf), pdf.chosen.sum()) == (81, 1)
    for row in pdf[::7].itertuples():
        predictor = brute.tree(row.max_depth, row.min_split, row.min_leaf)
        for reference, tolerance in (
            (brute.on_bins(predictor), 0.02),
            (predictor, 0.15),
        ):
            expected = np.mean(brute.fold_mae(reference, features, row.recipe))
            assert -row.mean_test_score == approx(expected, rel=tolerance)


def test_forest_grid_search_approximates_exact_forests(spark, small_data):
    features = expected_features(small_data)
    rows = training.train_forest(spark, small_data).where("n_trees = 10").collect()
    for depth in (0, 2, 4):
        expected = np.mean(
            brute.fold_mae(brute.make_forest_predictor(10, depth), features, "option1")
        )
        actual = [-row.mean_test_score for row in rows if row.max_depth == depth]
        assert actual == approx([expected] * 3, rel=0.15)


def test_forest_grid_search_beats_mean_baseline(spark, medium_data):
    labels = expected_features(medium_data)[LABEL]
    pdf = to_sorted_pandas(training.train_forest(spark, medium_data), "recipe")
    assert len(pdf) == 27
    assert (
        -pdf[pdf.chosen].mean_test_score.item()
        < 0.75 * (labels - labels.mean()).abs().mean()
    )


@pytest.mark.parametrize(
    ("job", "share"),
    [(prediction.fit_forest, 0.8), (prediction.fit_forest_engineered, 0.6)],
)
def test_forests_beat_mean_baseline_on_holdout(spark, medium_data, job, share):
    labels = expected_features(medium_data)[LABEL]
    pdf = to_sorted_pandas(job(spark, medium_data), "row_id")
    assert list(pdf.row_id) == list(
        expected_features(medium_data, "holdout_trips").row_id
    )
    assert pdf.prediction.between(labels.min(), labels.max()).all()
    assert _rmse(pdf) < share * _rmse(pdf.assign(prediction=labels.mean()))


def test_save_and_load_preserves_predictions_for_all_families(spark, small_data):
    train = expected_features(small_data)
    holdout = expected_features(small_data, "holdout_trips")
    results = {
        row.family: row
        for row in prediction.model_roundtrip(spark, small_data).collect()
    }
    assert [(row.n_scored, row.n_changed) for row in results.values()] == [
        (len(holdout), 0)
    ] * 6
    reference_predictors = {
        "LR": brute.make_linear_predictor(),
        "Ridge": brute.make_linear_predictor(alpha=1),
        "Lasso": brute.make_linear_predictor(brute.lasso_fit, alpha=0.001),
        "KNN": brute.neighbours(5, "uniform", 2),
    }
    for family, predictor in reference_predictors.items():
        expected = brute.compute_errors(
            brute.fit_predict(predictor, train, holdout), holdout
        )
        assert (results[family].rmse, results[family].mae) == approx(expected)
    assert (
        max(results["DT"].rmse, results["RF"].rmse)
        < brute.compute_errors(train[LABEL].mean(), holdout)[0]
    )


def _grow_sample_tree(
    n_rows: int, max_depth: int
) -> tuple[Tree, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 256, (n_rows, 4), dtype=np.uint8)
    labels = np.sin(bins / 40).sum(axis=1) + rng.normal(0, 0.1, n_rows)
    sample = (bins, labels, np.ones(n_rows), np.zeros(n_rows, int))
    tree = splitting.HistogramGrid(4, 4, 256).grow(
        *sample, np.zeros(1, int), TreeConstraints(max_depth, 1, [])
    )
    return tree, bins, labels


@pytest.mark.parametrize("run_cells", [1 << 9, 1 << 20])
def test_deep_tree_grows_without_sorting_rows(monkeypatch, run_cells):
    monkeypatch.setattr(splitting, "RUN_CELLS", run_cells)
    monkeypatch.delattr(np, "sort")
    tree, bins, labels = _grow_sample_tree(3000, 60)
    assert tree.value[tree.descend(bins)] == approx(labels, abs=1e-5)


@pytest.mark.parametrize(("copies", "weight_bytes"), [(1, 1), (300, 2), (10**10, 8)])
def test_shuffled_weights_use_smallest_sufficient_dtype(copies, weight_bytes):
    block = np.zeros(
        5, [("bins", "u1", (1, 1)), ("label", "f8"), ("copies", "i8"), ("fold", "i4")]
    )
    block["copies"] = copies
    tree_top = Tree.leaves(*np.zeros((3, 1)))._replace(left=np.zeros(1, np.int32))
    spec = TreeSpec(0, TreeConstraints(5, 1, []), None)
    tree_group = branches.TreeGroup(
        [spec], [tree_top], splitting.HistogramGrid(1, 1, 256)
    )
    _, itemsize, packed = branches._partition_rows_by_branch([(0, block)], tree_group)
    rows = np.frombuffer(packed[0].as_py(), tree_group.layout(itemsize))
    assert (itemsize, rows["weights"].tolist()) == (weight_bytes, [[copies]] * 5)


def test_small_tree_traversal_avoids_per_row_comparisons_on_large_input(monkeypatch):
    tree, bins, _ = _grow_sample_tree(150_000, 8)
    stop_mask = np.arange(len(tree.value)) % 7 == 3
    expected = np.concatenate(
        [tree.descend(chunk, stop_mask) for chunk in np.array_split(bins, 50)]
    )
    original_child, call_sizes = Tree.child, []

    def spy_child(self, nodes, inputs):
        call_sizes.append(len(inputs))
        return original_child(self, nodes, inputs)

    monkeypatch.setattr(Tree, "child", spy_child)
    assert (tree.descend(bins, stop_mask) == expected).all()
    assert call_sizes == [256]


def test_task_builds_histogram_only_for_smaller_child(monkeypatch):
    original_add, call_sizes = np.add, []

    def spy_add_at(sums, indices, values):
        call_sizes.append(len(indices))
        original_add.at(sums, indices, values)

    monkeypatch.setattr(np, "add", SimpleNamespace(at=spy_add_at))
    tree, bins, labels = _grow_sample_tree(20_000, 60)
    monkeypatch.undo()
    assert tree.value[tree.descend(bins)] == approx(labels, abs=1e-5)
    assert (tree.weight[0], tree.value[0]) == (len(labels), approx(labels.mean()))
    assert sum(call_sizes) < 0.6 * bins.shape[1] * tree.weight[tree.feature >= 0].sum()


@pytest.mark.parametrize("max_tests", [0, 1000])
def test_scan_builds_histogram_only_for_smaller_child(monkeypatch, max_tests):
    monkeypatch.setattr(blocks, "MAX_SET_TESTS", max_tests)
    tree, bins, labels = _grow_sample_tree(5001, 4)
    dtype = [("bins", "u1", (1, 4)), ("label", "f8"), ("copies", "i8"), ("fold", "i4")]
    block = np.zeros(len(bins), dtype)
    block["bins"], block["label"], block["copies"] = bins[:, None], labels, 1
    fold_blocks = blocks.FoldBlocks([(0, block)], blocks.NO_FOLD)
    grid = splitting.HistogramGrid(4, 4, 256)
    spec = TreeSpec(0, TreeConstraints(9, 1, []), seed=3)
    level = levels._Level.at(4, spec, levels.TreeTop(tree, tree.weight), 200)

    def compute_histograms(nodes):
        return levels._histograms(grid, fold_blocks, level._replace(counted=nodes))

    scanned = compute_histograms(level.counted)
    expected = compute_histograms(level.large)
    parents = compute_histograms(np.flatnonzero(tree.depth == 3))
    actual = levels._merge_histograms(grid, level, np.concatenate([scanned, parents]))
    assert (
        scanned["sums"][:, -1].sum()
        == 4 * tree.weight[level.counted].sum()
        < bins.size / 2
    )
    assert list(actual["cell"]) == list(expected["cell"])
    np.testing.assert_allclose(actual["sums"], expected["sums"], rtol=0, atol=1e-9)


def test_large_forest_tasks_return_packed_tree_predictions(spark, monkeypatch):
    df = _make_lattice_data(spark, 3000)
    with TrainingSet(df, LATTICE_INPUTS) as train_set:
        model = fit_forest(train_set, "option1", n_trees=8, max_depth=4)
    original_apply = PandasCogroupedOps.applyInArrow
    n_returned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_returned.add(len(batch))
            yield batch

    def spy_apply(groups, func, schema):
        return original_apply(groups, func, schema).mapInArrow(count_rows, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", spy_apply)
    cogroup_predictions = to_sorted_pandas(model.predict(df, 0), "row_id").prediction
    assert list(cogroup_predictions) == approx(
        list(to_sorted_pandas(model.predict(df), "row_id").prediction)
    )
    assert 0 < n_returned.value < 2 * 3000


def test_tree_and_forest_reuse_packed_blocks_for_same_training_set(spark, monkeypatch):
    packed_sizes = []

    def spy_pack_blocks(train_set, *args):
        packed_sizes.append(train_set.size)
        return blocks.pack_blocks(train_set, *args)

    monkeypatch.setattr(forest, "pack_blocks", spy_pack_blocks)
    with TrainingSet(_make_lattice_data(spark), LATTICE_INPUTS) as train_set:
        full_model = fit_forest(train_set, "option1", max_depth=1)
        other_folds = train_set.leaving_out(0)
        fold_models = [
            fit_forest(other_folds, "option1", bootstrap, max_depth=1)
            for bootstrap in (False, True)
        ]
    assert [model.trees[0].weight[0] for model in (full_model, *fold_models)] == [
        1500,
        1200,
        1200,
    ]
    assert packed_sizes == [1500, 1200]

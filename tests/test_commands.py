"""Tests for commands, the model registry and successive training runs."""

import json
from itertools import product

import pytest

from tests.support import (
    assert_matches_sql_definition,
    expected_features,
    make_random_trips,
    trips_to_pandas,
    create_trips_df,
    collect_sorted,
)
from tripmill import cli, jobs
from tripmill.commands import evaluate, run_command, summ, train
from tripmill.errors import RequestRejectedError
from tripmill.models.search import get_suitable_families
from tripmill.operators.quality import DatasetProfile
from tripmill.plans import training
from tripmill.reports import read_quality_reports
from tripmill.schema import LABEL
from tripmill.workspace import Workspace

TRIPS = make_random_trips(200)


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark, history=create_trips_df(spark, TRIPS))


def test_cli_runs_from_ingestion_to_evaluation(spark, tmp_path, capsys):
    csv_path = str(tmp_path / "trips.csv")
    rules_path = tmp_path / "rules.json"
    trips_to_pandas(TRIPS).to_csv(csv_path, index=False)
    rules_path.write_text(
        '{"duration_quantiles": [0, 1], "distance_quantiles": [0, 1]}'
    )

    def run_cli(*args: str) -> str:
        common_args = [
            "--workspace",
            str(tmp_path / "work"),
            "--rules",
            str(rules_path),
        ]
        assert cli.main([*args, *common_args]) == 0
        return capsys.readouterr().out

    assert "|ok " in run_cli("add_data", csv_path, "--end", "150")
    assert "p95" in run_cli("summ", "--start", "100")
    assert "trained on 120 of 120 rows" in run_cli(
        "train", "--model", "LR", "--end", "120"
    )
    assert "on 200 of 200 rows" in run_cli("test", csv_path, "--metric", "mae")
    assert (
        cli.main(
            ["test", csv_path, "--model", "RF", "--workspace", str(tmp_path / "work")]
        )
        == 1
    )
    assert "no_model" in capsys.readouterr().err


def test_cli_resumes_from_existing_tables(spark, odd_data, tmp_path, capsys):
    table_args = ["--history", f"{odd_data}/trips.parquet"]
    table_args += ["--earlier-models", f"{odd_data}/saved_models.parquet"]
    assert (
        cli.main(["train", "--model", "LR", "--workspace", str(tmp_path), *table_args])
        == 0
    )
    assert "published version 7" in capsys.readouterr().out


def test_job_runs_from_cli(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "result")
    path_args = [
        odd_data,
        "--work-dir",
        str(tmp_path / "work"),
        "--output",
        output_path,
    ]
    assert jobs.main(["rejected_trips", *path_args]) == 0
    assert_matches_sql_definition(
        spark.read.parquet(output_path), "rejected_trips", odd_data
    )
    assert all(job.__doc__ for job in jobs.discover_jobs().values())


@pytest.mark.parametrize(
    ("reason", "command", "options"),
    [
        ("unknown_command", "deploy", {}),
        ("empty_range", "summ", {"start": 10_000}),
        ("empty_range", "train", {"family": "LR", "start": 90, "end": 10}),
        ("empty_range", "train", {"family": "Ridge", "end": 20}),
        ("unknown_model", "train", {"family": "ridge"}),
        ("bad_warm_start", "train", {"family": "LR", "warm_start": True}),
        ("bad_warm_start", "train", {"family": "RF", "warm_start": True}),
        ("bad_folds", "train", {"select": True, "n_folds": 1}),
        ("bad_selection", "train", {"select": True, "family": "LR"}),
        ("no_model", "test", {"labelled": "trips.csv"}),
        ("bad_metric", "test", {"labelled": "trips.csv", "metric": "R2"}),
    ],
)
def test_rejected_command_publishes_no_model(workspace, reason, command, options):
    with pytest.raises(RequestRejectedError) as exc_info:
        run_command(workspace, command, **options)
    assert exc_info.value.reason == reason
    assert workspace.registry.versions().isEmpty()


def test_model_names_resolve_to_latest_versions(workspace, tmp_path):
    ridge_run = train(workspace, "Ridge")
    linear_run = train(workspace, "LR", end=300)
    registry = workspace.registry
    assert [
        registry.resolve(name).version_id for name in ("Ridge", "LR", "latest")
    ] == [1, 2, 2]
    record = registry.resolve("Ridge")
    assert (record.recipe, json.loads(record.params)) == ridge_run.choice
    assert record.feature_names == registry.load(record).feature_names
    assert registry.results().where("version_id = 1").count() == 15
    reports_df = (
        read_quality_reports(workspace).select("n_rows", "cleaned_rows").distinct()
    )
    assert collect_sorted(reports_df) == [
        (100, linear_run.n_clean),
        (200, ridge_run.n_clean),
    ]
    with pytest.raises(RequestRejectedError, match="not_found"):
        evaluate(workspace, str(tmp_path / "absent.csv"))


def test_training_bounds_retain_exactly_the_training_rows(workspace):
    run = train(workspace, "LR")
    splits = [workspace.store.row_range(end=60), workspace.store.row_range(start=60)]
    results = [
        evaluate(workspace, trips_df, training_bounds=True) for trips_df in splits
    ]
    assert sum(result.n_clean for result in results) == run.n_clean
    assert sum(result.n_scored for result in results) == run.n_train


def test_commands_are_idempotent_per_run_id(spark, workspace):
    def run_all(target_workspace: Workspace) -> tuple:
        return (
            collect_sorted(summ(target_workspace, run_id="nightly")),
            train(target_workspace, "LR", run_id="nightly"),
            evaluate(
                target_workspace, target_workspace.store.trips(), run_id="nightly"
            ),
        )

    # The workspace is reopened without its history, so there are no rows to recompute from.
    assert run_all(workspace) == run_all(Workspace(spark, workspace.folder.path))


def test_warm_starts_can_be_chained(spark, odd_data, tmp_path):
    first_run_df = training.retrain_forest(spark, odd_data, tmp_path)
    assert set(collect_sorted(first_run_df, "base_version_id", "n_trees")) == {
        (5, 3),
        (5, 13),
        (5, 23),
    }
    [best] = first_run_df.where("chosen").collect()
    labels = expected_features(odd_data)[LABEL]
    assert -best.mean_test_score < 0.75 * abs(labels - labels.mean()).mean()
    second_run_df = training.retrain_forest(spark, odd_data, tmp_path)
    assert collect_sorted(second_run_df, "base_version_id", "n_trees")[0] == (
        7,
        best.n_trees,
    )


def test_selects_model_families_by_dataset_profile():
    for n_rows, n_duplicates, n_low_cardinality, n_keys, categorical_cols in product(
        (999, 1000),
        (300, 301),
        (2, 3),
        (2, 3),
        ("a b c", "a vendor_id", "a b vendor_id"),
    ):
        if n_rows < 1000:
            expected = {"LR", "Ridge"}
        elif n_duplicates > 300 or n_low_cardinality > 2:
            expected = {"Ridge", "Lasso"}
        else:
            expected = {"RF", "Ridge", "DT"}
        if n_keys == 3:
            expected = expected - {"RF", "DT"} | {"Lasso"}
        if categorical_cols == "a b vendor_id":
            expected |= {"LR"}
        uniqueness = dict.fromkeys("xyz"[:n_keys], 0.96) | dict.fromkeys(
            categorical_cols.split(), 0.04
        )
        profile = DatasetProfile(
            n_rows, n_duplicates, n_low_cardinality, uniqueness | {"v": 0.95, "w": 0.05}
        )
        assert get_suitable_families(profile) == sorted(expected)


def test_train_auto_fits_sampled_model_family(spark, odd_data):
    candidates = dict(training.model_candidates(spark, odd_data).collect())
    [run] = training.train_auto(spark, odd_data).collect()
    assert run.candidates == ",".join(candidates) == "LR,Ridge"
    assert [family for family, is_selected in candidates.items() if is_selected] == [
        run.family
    ]
    labels = expected_features(odd_data)[LABEL]
    assert (run.n_train, run.baseline_rmse) == (
        len(labels),
        pytest.approx(labels.std(ddof=0)),
    )
    assert run.train_rmse <= run.baseline_rmse

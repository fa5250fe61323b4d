"""Command-line interface: ``python -m tripmill <command> --workspace <folder> ...``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tripmill.commands import Evaluation, run_command
from tripmill.config import DEFAULT_RULES, DEFAULT_SEED, TripRules
from tripmill.errors import RequestRejectedError
from tripmill.models.families import FAMILIES
from tripmill.models.recipes import ENGINEERED_INPUTS
from tripmill.models.runs import TrainingRun
from tripmill.session import open_session
from tripmill.sources.formats import FORMATS
from tripmill.sources.tables import read_with_schema
from tripmill.workspace import Workspace

MAX_DISPLAY_ROWS = 200


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmill", description="Load and model cab trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str) -> argparse.ArgumentParser:
        # Suppress omitted options so that each command's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument(
            "--workspace", required=True, help="folder of the store and the models"
        )
        subparser.add_argument(
            "--rules", type=Path, help="JSON file that overrides trip rules"
        )
        subparser.add_argument(
            "--history", help="Parquet table of trips that the store continues"
        )
        subparser.add_argument(
            "--earlier-models", help="Parquet table of versions to continue"
        )
        return subparser

    load = add_command("add_data", "append a slice of a source to the store")
    summ = add_command("summ", "summarize a range of the store")
    train = add_command("train", "train on a range of the store and publish the model")
    test = add_command("test", "measure a saved model's errors on labelled trips")

    load.add_argument("file_path", help="file, folder or URL")
    load.add_argument(
        "--landing", action="store_true", help="serve a folder of landing tables"
    )
    load.add_argument(
        "--request-id", type=int, help="makes a repeated call load nothing"
    )
    load.add_argument(
        "--schema", help="the columns of a new store, as in 'id string, tip double'"
    )
    train.add_argument(
        "--select", action="store_true", help="publish the best of all families"
    )
    train.add_argument(
        "--folds", dest="n_folds", type=int, help="for cross-validation; 5 if left out"
    )
    train.add_argument(
        "--model", dest="family", help=f"{', '.join(FAMILIES)}; drawn if left out"
    )
    train.add_argument(
        "-w", "--warm-start", action="store_true", help="enlarge the newest forest"
    )
    train.add_argument(
        "--seed", type=int, help="for bootstrap samples and the drawn family"
    )
    train.add_argument(
        "--engineered",
        dest="inputs",
        action="store_const",
        const=ENGINEERED_INPUTS,
        help="learn from distance, calendar, airports and cells instead of coordinates",
    )
    test.add_argument("labelled", help="file, folder or URL")
    test.add_argument(
        "--model", dest="model_name", help="a family, or latest (the default)"
    )
    test.add_argument("--metric", default="RMSE", help="RMSE or MAE")
    test.add_argument(
        "--training-bounds", action="store_true", help="trim as in training"
    )
    for subparser, unit in ((load, "record"), (summ, "row id"), (train, "row id")):
        subparser.add_argument("-s", "--start", type=int, help=f"first {unit}")
        subparser.add_argument("-e", "--end", type=int, help=f"{unit} to stop before")
    for subparser in (load, test):
        subparser.add_argument(
            "--source-type", help=f"{', '.join(FORMATS)}; csv if left out"
        )
        subparser.add_argument(
            "--tolerant",
            action="store_true",
            help="accept line breaks inside quotes, fractions of seconds and dates without a time",
        )
    for subparser in (train, test):
        subparser.add_argument(
            "--charts", action="store_true", help="keep the figures of all six charts"
        )
    for subparser in (summ, train, test):
        subparser.add_argument(
            "--run-id", help="makes a repeated call return the first result"
        )
    return parser


def _print_result(
    result: DataFrame | TrainingRun | Evaluation, metric: str | None
) -> None:
    match result:
        case TrainingRun():
            recipe, params = result.choice
            print(
                f"published version {result.version_id}: {result.family} with {recipe} {params},"
                f" trained on {result.n_train} of {result.n_rows} rows"
            )
        case Evaluation():
            print(
                f"version {result.version_id}: {metric.upper()} {result.error(metric)}"
                f" in ln(1 + seconds), on {result.n_scored} of {result.n_rows} rows"
            )
        case _:
            result.show(MAX_DISPLAY_ROWS, truncate=False)


def _run(
    workspace: str,
    rules: Path | None = None,
    history: str | None = None,
    earlier_models: str | None = None,
    seed: int = DEFAULT_SEED,
    **options,
) -> None:
    spark = open_session()
    active_workspace = Workspace(
        spark,
        workspace,
        history=read_with_schema(spark, history, "trips") if history else None,
        earlier_models=(
            read_with_schema(spark, earlier_models, "saved_models")
            if earlier_models
            else None
        ),
        rules=TripRules.from_json(rules.read_text()) if rules else DEFAULT_RULES,
        seed=seed,
    )
    _print_result(run_command(active_workspace, **options), options.get("metric"))


def run_with_exit_status(func: Callable[[], None]) -> int:
    """Run ``func`` with INFO logging. Return 0 on success, or print a rejection and return 1."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        func()
    except RequestRejectedError as exc:
        print(f"refused, {exc}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status: 0 on success, 1 if the request is rejected."""
    options = vars(_build_parser().parse_args(argv))
    return run_with_exit_status(lambda: _run(**options))

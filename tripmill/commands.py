"""The four commands: ``add_data``, ``summ``, ``train`` and ``test``.

Commands share state only through their workspace. They are idempotent: given the id of a completed
run, a command returns the stored result, so an interrupted sequence can safely be rerun.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.errors import RequestRejectedError
from tripmill.models.base import error_metrics
from tripmill.models.families import get_model_family
from tripmill.models.folds import FOLDS
from tripmill.models.recipes import BASE_INPUTS, InputColumns
from tripmill.models.runs import TrainingRun, fit_best_family, fit_best_model
from tripmill.models.versions import LATEST
from tripmill.operators.inspection import InspectionResult, inspect_trips
from tripmill.operators.summary import Roles, summary_statistics
from tripmill.reports import append_charts, append_report, tag_dataset
from tripmill.runtime import run_in_parallel, create_small_dataframe, utc_now
from tripmill.schema import TRIP_CODES, TRIP_SCHEMA
from tripmill.sources.formats import FORMATS, open_source, read_trips
from tripmill.sources.loader import batch_log, load_from_landing, process_load_requests
from tripmill.sources.source import ReadOptions
from tripmill.sources.tables import SCHEMAS
from tripmill.workspace import Workspace, new_run_id

METRICS = ("RMSE", "MAE")
TRIP_ROLES = Roles.of(TRIP_SCHEMA, TRIP_CODES)
SUMMARY_SCHEMA = "column_name string, statistic string, item string, figure double"


def add_data(
    workspace: Workspace,
    file_path: str,
    start: int = 0,
    end: int | None = None,
    source_type: str = "csv",
    request_id: int | None = None,
    landing: bool = False,
    schema: StructType | str | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Append records ``start`` to ``end`` of a file, directory or URL and return the batch record.

    ``end`` is exclusive, and a negative bound counts from the end of the source. A rejected request
    is logged and then raises ``RequestRejectedError``.

    With ``landing``, the path is a directory of landing tables instead. All of its pending
    ``load_requests`` are processed, and the full batch log is returned.

    ``schema`` replaces the default trip schema for a new store. ``tolerant`` accepts formats that
    other tools export: multiline quoted fields, fractional seconds and date-only timestamps.
    """
    spark, store = workspace.spark, workspace.store
    if schema is not None:
        store.expect(schema)
    if landing:
        load_from_landing(store, file_path)
        return batch_log(store)
    if request_id is None:
        request_id = (batch_log(store).agg(F.max("request_id")).first()[0] or 0) + 1
    request = (request_id, utc_now(), file_path, source_type, start, end)
    read_options = ReadOptions(store.schema, tolerant)
    source_factories = {
        source_type: lambda _: open_source(spark, file_path, source_type, read_options)
    }
    process_load_requests(
        store,
        create_small_dataframe(spark, [request], SCHEMAS["load_requests"]),
        source_factories if source_type in FORMATS else {},
    )
    batch_record_df = batch_log(store).filter(F.col("request_id") == request_id)
    if (status := batch_record_df.first().status) != "ok":
        raise RequestRejectedError(status, f"nothing was loaded from {file_path}")
    return batch_record_df


def summ(
    workspace: Workspace,
    start: int | None = None,
    end: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write and return summary statistics for each trip column over a range of raw stored rows."""
    ledger = workspace.ledger("summaries")
    run_id = run_id or new_run_id()
    if run_id not in ledger:
        trips = workspace.store.row_range(start, end)
        if trips.isEmpty():
            raise RequestRejectedError(
                "empty_range", "the store has no rows in this range"
            )
        with ledger.append(run_id) as entry:
            entry.write(
                "summaries",
                summary_statistics(trips, TRIP_ROLES).drop("subset").coalesce(1),
            )
    return ledger[run_id].read("summaries", SUMMARY_SCHEMA)


def train(
    workspace: Workspace,
    family: str | None = None,
    start: int | None = None,
    end: int | None = None,
    warm_start: bool = False,
    inputs: InputColumns = BASE_INPUTS,
    run_id: str | None = None,
    select: bool = False,
    n_folds: int = FOLDS,
    charts: bool = False,
) -> TrainingRun:
    """Train on a range of stored rows and publish the model as latest, overall and in its family.

    If ``family`` is omitted, one suited to the raw rows is chosen at random. With ``select``, all
    families are instead cross-validated with their default hyperparameters, and the best is used.
    ``warm_start`` searches forest sizes upwards from that of the latest saved forest. ``charts``
    also saves chart data.
    """
    if n_folds < 2:
        raise RequestRejectedError(
            "bad_folds", "cross-validation needs at least two folds"
        )
    if select and (family or warm_start):
        raise RequestRejectedError(
            "bad_selection", "a selection cannot be given a family or a warm start"
        )
    run_id = run_id or new_run_id()
    if completed_run := workspace.registry.run(run_id):
        return completed_run
    if family is not None:
        get_model_family(family)
    base_forest = _get_warm_start_forest(workspace, family) if warm_start else None
    inspection = inspect_trips(workspace.store.row_range(start, end), workspace.rules)
    if select:
        run, model = fit_best_family(
            run_id, inspection, inputs, workspace.seed, n_folds
        )
    else:
        run, model = fit_best_model(
            run_id, inspection, family, base_forest, inputs, workspace.seed, n_folds
        )
    if charts:
        append_charts(
            workspace, run_id, tag_dataset(inspection.trips, "train", F.lit(run_id))
        )
    append_report(workspace, run_id, "training", inspection.quality, inspection.n_clean)
    return workspace.registry.publish(run, model)


def _get_warm_start_forest(workspace: Workspace, family: str | None) -> Row:
    if family != "RF":
        raise RequestRejectedError(
            "bad_warm_start", "only the family RF can be warm-started"
        )
    forest = workspace.registry.newest_forest()
    if forest is None:
        raise RequestRejectedError("bad_warm_start", "no forest has been saved yet")
    return forest


@dataclass(frozen=True)
class Evaluation:
    """A model version's error metrics on the ln(1 + seconds) scale; ``None`` with no usable rows."""

    version_id: int
    n_rows: int
    n_clean: int
    n_scored: int
    rmse: float | None
    mae: float | None

    def error(self, metric: str) -> float | None:
        return getattr(self, _validate_metric(metric).lower())


def _validate_metric(metric: str) -> str:
    if metric.upper() not in METRICS:
        raise RequestRejectedError(
            "bad_metric", f"{metric!r} is not one of {', '.join(METRICS)}"
        )
    return metric


def score(
    workspace: Workspace, version: Row | TrainingRun, labelled: InspectionResult
) -> Evaluation:
    """Load a model version and compute its error metrics on inspected trips."""
    predictions_df = workspace.registry.load(version).predict(labelled.features)
    [metrics] = predictions_df.agg(*error_metrics()).collect()
    return Evaluation(version.version_id, labelled.n_rows, labelled.n_clean, *metrics)


def evaluate(
    workspace: Workspace,
    labelled: DataFrame | str,
    model_name: str = LATEST,
    metric: str = "RMSE",
    source_type: str = "csv",
    training_bounds: bool = False,
    run_id: str | None = None,
    tolerant: bool = False,
    charts: bool = False,
) -> Evaluation:
    """Evaluate a saved model on labelled trips from a DataFrame or path (the ``test`` command).

    Outliers are removed using the trips' own quantiles or, with ``training_bounds``, the model's.
    See ``add_data`` for ``tolerant`` and ``train`` for ``charts``.
    """
    _validate_metric(metric)
    ledger, run_id = workspace.ledger("evaluations"), run_id or new_run_id()
    if run_id in ledger:
        return Evaluation(**ledger[run_id].read_json("evaluation"))
    version = workspace.registry.resolve(model_name)
    bounds = workspace.registry.bounds(version) if training_bounds else None
    dataset_name = run_id
    if isinstance(labelled, str):
        dataset_name = labelled
        labelled = read_trips(workspace.spark, labelled, source_type, tolerant)
    if charts:
        append_charts(
            workspace,
            f"{run_id}-test",
            tag_dataset(labelled, "test", F.lit(dataset_name)),
        )
    inspection = inspect_trips(labelled, workspace.rules, bounds)
    evaluation, _ = run_in_parallel(
        workspace.spark,
        lambda: score(workspace, version, inspection),
        lambda: append_report(
            workspace, f"{run_id}-test", "test", inspection.quality, inspection.n_clean
        ),
    )
    with ledger.append(run_id) as entry:
        entry.write_json("evaluation", asdict(evaluation))
    return evaluation


COMMANDS = {"add_data": add_data, "summ": summ, "train": train, "test": evaluate}


def run_command(workspace: Workspace, command: str, **options):
    """Dispatch a command by name. This is the single entry point for all commands."""
    if command not in COMMANDS:
        raise RequestRejectedError(
            "unknown_command", f"{command!r} is not one of {', '.join(COMMANDS)}"
        )
    return COMMANDS[command](workspace, **options)

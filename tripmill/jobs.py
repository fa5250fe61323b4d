"""Run a built-in job: ``python -m tripmill.jobs <job> <data_dir>``. ``--help`` lists the jobs."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripmill.cli import MAX_DISPLAY_ROWS, run_with_exit_status
from tripmill.plans import (
    evaluation,
    exploration,
    loading,
    prediction,
    preparation,
    preprocessing,
    profiling,
    training,
    versioning,
)
from tripmill.session import open_session
from tripmill.streaming import ingest, monitors, retraining, scoring

_JOB_MODULES = (
    loading,
    profiling,
    preparation,
    exploration,
    preprocessing,
    training,
    prediction,
    evaluation,
    versioning,
    ingest,
    monitors,
    scoring,
    retraining,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name: public job module functions that take ``(spark, data_dir)``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmill-job", description="Run a job on trip tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="folder of tables, each called <name>.parquet"
        )
        job_parser.add_argument(
            "--output", help="new Parquet folder for the result; shown if left out"
        )
        if "work_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--work-dir", help="folder of the job's state; reuse it to resume"
            )
    return parser


def _run(
    job: Callable[..., DataFrame], output: str | None, **job_dirs: str | None
) -> None:
    result = job(open_session(), **job_dirs)
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 if the request is rejected."""
    options = vars(_build_parser().parse_args(argv))
    return run_with_exit_status(lambda: _run(**options))


if __name__ == "__main__":
    sys.exit(main())

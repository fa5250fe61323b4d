"""Jobs that validate files in the landing zone and ingest them into the store."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tripmill.commands import run_command
from tripmill.errors import RequestRejectedError
from tripmill.operators.cleaning import fit_trim
from tripmill.plans.common import (
    holdout_trips,
    create_seeded_workspace,
    iter_requested_ranges,
    read_stored_trips,
)
from tripmill.runtime import run_in_parallel, create_small_dataframe
from tripmill.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripmill.sources.csv_files import infer_schema, parse_errors
from tripmill.sources.feeds import HttpGetter, feed_source, fetch_responses, http_get
from tripmill.sources.formats import FORMATS, open_landed
from tripmill.sources.loader import read_loaded_trips, load_from_landing
from tripmill.sources.source import FILE_ERROR_SQL
from tripmill.sources.tables import read_table
from tripmill.workspace import Workspace

SHARED_RIDE_SCHEMA = StructType(
    [*TRIP_SCHEMA, StructField("shared_ride", BooleanType())]
)


def add_data(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process load requests for all formats and return each request's status and row counts."""
    load_log_df = run_command(
        Workspace(spark, work_dir), "add_data", file_path=data_dir, landing=True
    )
    return load_log_df.select(
        "request_id",
        "status",
        "csv_total_size",
        "batch_size",
        "db_total_size",
        "batch_ratio",
        "num_duplicates",
    )


def _ingest(workspace: Workspace, data_dir: str, source_type: str) -> DataFrame:
    load_from_landing(workspace.store, data_dir, source_type)
    return read_loaded_trips(workspace.store).select(
        "request_id", "record_no", "row_id", *TRIP_COLUMNS
    )


def ingest_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the requested CSV record ranges, matching columns by header, and return the trips."""
    return _ingest(Workspace(spark, work_dir), data_dir, "csv")


def ingest_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the requested ranges of record- or column-oriented JSON files and return the trips."""
    return _ingest(Workspace(spark, work_dir), data_dir, "json")


def ingest_api(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the requested record ranges from recorded API responses, rejecting failed calls."""
    return _ingest(Workspace(spark, work_dir), data_dir, "api")


def ingest_parquet(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the requested Parquet record ranges to the stored trips and return the new rows."""
    return _ingest(
        create_seeded_workspace(spark, data_dir, work_dir), data_dir, "parquet"
    )


def ingest_with_schema(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: StructType | str = SHARED_RIDE_SCHEMA,
) -> DataFrame:
    """Process all load requests with an extended schema, which adds ``shared_ride`` by default."""
    workspace = Workspace(spark, work_dir)
    run_command(workspace, "add_data", file_path=data_dir, landing=True, schema=schema)
    return read_loaded_trips(workspace.store).drop("batch_id")


def fetch_live_api(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    get: HttpGetter = http_get,
) -> DataFrame:
    """Fetch each requested feed URL once, save the responses and return the parsed trips.

    Trip rows have ``status`` 'ok'. A URL that returns no trips produces a single row with the
    reason in ``status``.
    """
    requests_df = read_table(spark, data_dir, "load_requests").filter(
        "source_type = 'api'"
    )
    responses_df = fetch_responses(requests_df.selectExpr("file_path AS url"), get)
    feed = feed_source(Workspace(spark, work_dir).keep("api_responses", responses_df))
    failed_df = feed.files.selectExpr(
        "file_path", f"{FILE_ERROR_SQL} AS status"
    ).dropna()
    trips_df = feed.records().withColumn("status", F.lit("ok"))
    return failed_df.unionByName(trips_df, allowMissingColumns=True).withColumnRenamed(
        "file_path", "url"
    )


def scan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips in each training request's row range, using shared scans."""
    trips_df = read_stored_trips(spark, data_dir)
    batches = iter_requested_ranges(spark, data_dir)
    return reduce(
        DataFrame.union,
        (
            batch.by_request(batch.subsets.tag(batch.rows_of(trips_df)))
            for batch in batches
        ),
        create_small_dataframe(
            spark, [], f"request_id bigint, {trips_df.schema.toDDL()}"
        ),
    )


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and record count of each landed file or API response."""

    def check_format(source_type: str) -> DataFrame:
        return open_landed(spark, data_dir, source_type).files.select(
            "source_type",
            "file_path",
            F.expr(f"coalesce({FILE_ERROR_SQL}, 'ok') AS status"),
            "n_records",
        )

    status_dfs = run_in_parallel(
        spark, *(partial(check_format, name) for name in FORMATS)
    )
    return reduce(DataFrame.union, status_dfs)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to detect schema drift before loading."""
    return infer_schema(read_table(spark, data_dir, "csv_lines"))


def csv_parse_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return all invalid numbers, invalid timestamps and field count mismatches."""
    errors_df = parse_errors(read_table(spark, data_dir, "csv_lines"))
    return Workspace(spark, work_dir).keep("parse_errors", errors_df)


def ingest_train_test(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all four commands: load every source, summarize, train a linear model and test it.

    Rerunning with the same ``work_dir`` skips completed commands. If there are no valid trips,
    no model is trained, nothing is scored and the error metrics are null.
    """
    workspace = Workspace(spark, work_dir)
    run_id = "first-model"
    run_command(workspace, "add_data", file_path=data_dir, landing=True)
    try:
        _, train_run = run_in_parallel(
            spark,
            lambda: run_command(workspace, "summ", run_id=run_id),
            lambda: run_command(workspace, "train", family="LR", run_id=run_id),
        )
    except RequestRejectedError as exc:
        if exc.reason != "empty_range":
            raise
        trim = fit_trim(workspace.store.trips())
        metrics = (trim.n_rows, trim.n_clean, 0, 0, None, None)
    else:
        holdout_df = holdout_trips(spark, data_dir)
        test_run = run_command(workspace, "test", labelled=holdout_df, run_id=run_id)
        metrics = (
            train_run.n_rows,
            train_run.n_clean,
            train_run.n_train,
            test_run.n_scored,
            test_run.rmse,
            test_run.mae,
        )
    return create_small_dataframe(
        spark,
        [metrics],
        "n_stored bigint, n_clean bigint, n_train bigint, n_scored bigint, rmse double, mae double",
    )

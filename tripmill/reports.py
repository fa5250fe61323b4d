"""Report history: column completeness and uniqueness, row counts after cleaning, and chart data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.charts import compute_chart_data
from tripmill.operators.cleaning import clean_per_group
from tripmill.operators.joins import join_lookup
from tripmill.operators.quality import column_quality
from tripmill.runtime import checkpointed, run_in_parallel, utc_now
from tripmill.schema import TRIP_COLUMNS
from tripmill.workspace import Workspace, new_run_id

REPORT_SCHEMA = (
    "report_id string, reported_at timestamp_ntz, subject string, batch_id bigint, n_columns int,"
    " column_name string, n_rows bigint, non_null bigint, n_null bigint, completeness double,"
    " n_unique bigint, duplicates bigint, uniqueness double, cleaned_rows bigint,"
    " cleaned_columns int"
)
CHART_SCHEMA = (
    "report_id string, reported_at timestamp_ntz, command string, dataset string, stage string,"
    " panel string, series string, point bigint, statistic string, figure double"
)


def read_chart_history(workspace: Workspace) -> DataFrame:
    """Read the chart data for all recorded runs."""
    return workspace.ledger("charts").read("figures", CHART_SCHEMA)


def tag_dataset(trips: DataFrame, command: str, dataset: Column) -> DataFrame:
    """Tag trips with the ``command`` and ``dataset`` columns that ``append_charts`` groups by."""
    tag_columns = (
        F.lit(command).alias("command"),
        dataset.cast("string").alias("dataset"),
    )
    return trips.select(*tag_columns, "row_id", *TRIP_COLUMNS)


def append_charts(
    workspace: Workspace, report_id: str, datasets: DataFrame
) -> DataFrame:
    """Append chart data for ``datasets`` unless ``report_id`` exists; return the stored data."""
    ledger = workspace.ledger("charts")
    if report_id not in ledger:
        chart_data = compute_chart_data(
            datasets, ["command", "dataset"], workspace.rules
        )
        with ledger.append(report_id) as entry:
            entry.write(
                "figures", chart_data.withColumns(_build_audit_columns(report_id))
            )
    return ledger[report_id].read("figures", CHART_SCHEMA)


def _build_audit_columns(report_id: str) -> dict[str, Column]:
    now = F.lit(utc_now().isoformat()).cast("timestamp_ntz")
    return {"report_id": F.lit(report_id), "reported_at": now}


def read_quality_reports(workspace: Workspace) -> DataFrame:
    """Read all quality reports, with one row per report and column."""
    return workspace.ledger("quality").read("reports", REPORT_SCHEMA)


def append_report(
    workspace: Workspace,
    report_id: str,
    subject: str,
    quality_df: DataFrame,
    cleaned_rows: int,
) -> None:
    """Append a quality report for one table, unless ``report_id`` already exists."""
    report = quality_df.withColumn("cleaned_rows", F.lit(cleaned_rows).cast("bigint"))
    _write_report(workspace, report_id, subject, report.coalesce(1))


def report_batches(workspace: Workspace) -> None:
    """Append a quality report for each unreported batch, treating each as a separate dataset."""
    trips = workspace.store.trips()
    if len(workspace.ledger("quality")):
        batches = trips.select("batch_id").distinct()
        unreported_batches = batches.join(
            read_quality_reports(workspace), "batch_id", "left_anti"
        )
        trips = join_lookup(trips, unreported_batches, ["batch_id"], spread_by="row_id")
    quality_df, cleaned_df = run_in_parallel(
        workspace.spark,
        lambda: checkpointed(column_quality(trips, TRIP_COLUMNS, ["batch_id"])),
        lambda: clean_per_group(trips, ["batch_id"], workspace.rules),
    )
    cleaned_counts = cleaned_df.groupBy("batch_id").agg(
        F.count("*").alias("cleaned_rows")
    )
    reports = quality_df.join(cleaned_counts, "batch_id", "left").fillna(
        {"cleaned_rows": 0}
    )
    _write_report(workspace, new_run_id(), "batch", reports)


def _write_report(
    workspace: Workspace, report_id: str, subject: str, quality_df: DataFrame
) -> None:
    ledger = workspace.ledger("quality")
    if report_id in ledger:
        return
    metadata_columns = _build_audit_columns(report_id) | {
        "subject": F.lit(subject),
        "n_columns": F.lit(len(TRIP_COLUMNS)),
        "cleaned_columns": F.lit(len(TRIP_COLUMNS)),
    }
    with ledger.append(report_id) as entry:
        entry.write("reports", quality_df.withColumns(metadata_columns))

"""Profiling jobs for the raw store: statistics, completeness, uniqueness and duplicates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.commands import SUMMARY_SCHEMA, TRIP_ROLES, summ
from tripmill.operators.duplicates import (
    find_conflicting_keys,
    find_duplicate_rows,
    compute_overlap,
)
from tripmill.operators.quality import (
    column_quality,
    estimate_uniqueness,
    profile_dataset,
)
from tripmill.operators.summary import (
    estimate_percentiles,
    profile_table,
    summary_statistics,
)
from tripmill.plans.common import (
    RequestedRanges,
    create_seeded_workspace,
    iter_requested_ranges,
    read_stored_trips,
)
from tripmill.reports import read_quality_reports, report_batches
from tripmill.runtime import run_in_parallel, create_small_dataframe
from tripmill.schema import TRIP_COLUMNS
from tripmill.sources.tables import read_table
from tripmill.workspace import Workspace


def summarize(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize each stored column by role, including the most frequent categorical values."""
    return summ(create_seeded_workspace(spark, data_dir, work_dir))


def summarize_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the ``summarize`` statistics for each training request's range, using shared scans.

    Empty and reversed ranges produce no statistics and are written to ``refused_ranges``.
    """
    workspace = create_seeded_workspace(spark, data_dir, work_dir)
    return reduce(
        DataFrame.union,
        (
            _summarize_requested_ranges(workspace, ranges)
            for ranges in iter_requested_ranges(spark, data_dir)
        ),
        create_small_dataframe(spark, [], f"request_id bigint, {SUMMARY_SCHEMA}"),
    )


def _summarize_requested_ranges(
    workspace: Workspace, ranges: RequestedRanges
) -> DataFrame:
    spark = workspace.spark
    trips = ranges.rows_of(workspace.store.trips())

    def reject_empty_ranges() -> list[int]:
        sizes = zip(ranges.request_ids, ranges.subsets.sizes(trips), strict=True)
        empty_ids = [request_id for request_id, size in sizes if not size]
        rejected_rows = [(request_id, "empty_range") for request_id in empty_ids]
        rejected_df = create_small_dataframe(
            spark, rejected_rows, "request_id bigint, status string"
        )
        workspace.keep("refused_ranges", rejected_df.coalesce(1))
        return empty_ids

    statistics, empty_ids = run_in_parallel(
        spark,
        lambda: summary_statistics(trips, TRIP_ROLES, ranges.subsets),
        reject_empty_ranges,
    )
    return ranges.by_request(statistics).filter(~F.col("request_id").isin(empty_ids))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and exact uniqueness for each stored column."""
    return column_quality(read_stored_trips(spark, data_dir), TRIP_COLUMNS)


def quality_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missing quality reports, one per batch, and return the batch report history."""
    workspace = create_seeded_workspace(spark, data_dir, work_dir)
    report_batches(workspace)
    reports = read_quality_reports(workspace).filter("subject = 'batch'")
    return reports.drop(
        "report_id", "reported_at", "subject", "n_columns", "cleaned_columns"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, duplicate rate and low-cardinality column count used for model selection."""
    profile = profile_dataset(read_stored_trips(spark, data_dir), TRIP_COLUMNS)
    duplicate_stats = (profile.n_duplicates, profile.duplicate_rate)
    return create_small_dataframe(
        spark,
        [
            (
                profile.n_samples,
                len(TRIP_COLUMNS),
                *duplicate_stats,
                profile.low_unique_cols,
            )
        ],
        "n_samples bigint, n_features bigint, n_duplicates bigint, duplicate_rate double,"
        " low_unique_cols bigint",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that duplicate an earlier row on all trip columns, with the first row's ID."""
    duplicates = find_duplicate_rows(read_stored_trips(spark, data_dir), TRIP_COLUMNS)
    return duplicates.select("row_id", "batch_id", "first_row_id", "copy_no")


def corrected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip IDs stored with conflicting values, which exact duplicate counts miss."""
    return find_conflicting_keys(read_stored_trips(spark, data_dir), "id", TRIP_COLUMNS)


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previously seen, new and intra-batch duplicate rows per batch to detect reloads."""
    return compute_overlap(
        read_stored_trips(spark, data_dir), TRIP_COLUMNS, "batch_id"
    ).selectExpr(
        "batch_id",
        "n_rows",
        "n_rows - n_first AS n_seen_before",
        "n_new",
        "n_first - n_new AS n_repeated_within",
        "(n_rows - n_first) / n_rows AS seen_share",
    )


def profile_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the non-trip table ``lineitem``, inferring column roles from its schema."""
    return profile_table(
        read_table(spark, data_dir, "lineitem"), codes=["l_linenumber"]
    )


def approx_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored column's distinct count, for when exact counts are too expensive."""
    return estimate_uniqueness(read_stored_trips(spark, data_dir), TRIP_COLUMNS)


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five reported percentiles of each numeric column in a single scan."""
    return estimate_percentiles(read_stored_trips(spark, data_dir), TRIP_ROLES.numeric)

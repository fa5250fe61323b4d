"""Streaming volume and data quality metrics for raw trips."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.values import is_missing, rounded_ratio
from tripmill.operators.traffic import CALENDAR_KEYS, calendar_counts
from tripmill.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripmill.streaming.io import read_table_stream, upsert_stream
from tripmill.workspace import Workspace


def _trip_digest() -> Column:
    """Return a SHA-256 digest column that is identical for duplicate trips."""
    # Adding zero normalizes -0.0 to 0.0 so that equal values have the same hash.
    normalized_exprs = (
        (
            f"nanvl({field.name}, NULL) + 0D"
            if field.dataType == DoubleType()
            else field.name
        )
        for field in TRIP_SCHEMA
    )
    string_casts = ", ".join(f"string({expr})" for expr in normalized_exprs)
    return F.expr(f"unhex(sha2(to_json(array({string_casts})), 256))")


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def count_stream_duplicates(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``n_duplicates`` per group, however far apart duplicates arrive.

    Every distinct trip must be tracked in state, so only its digest is stored.
    """
    digests_df = trips.select(*by, _trip_digest().alias("digest"))
    # On a stream, dropDuplicates would shuffle all duplicates of a trip to one task.
    # Deduplicate within each Arrow batch first to reduce skew.
    batch_deduped_df = digests_df.mapInArrow(
        _deduplicate_per_batch, digests_df.schema.toNullable()
    )
    distinct_df = batch_deduped_df.dropDuplicates().selectExpr(
        *by, "0 AS arrived", "1 AS new"
    )
    return (
        trips.selectExpr(*by, "1 AS arrived", "0 AS new")
        .union(distinct_df)
        .groupBy(*by)
        .agg(
            F.expr("sum(arrived) AS n_rows"),
            F.expr("sum(arrived - new) AS n_duplicates"),
        )
    )


def batch_completeness(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Count missing values per batch and column, and flag completeness below the threshold."""
    missing_counts = (
        F.count_if(is_missing(field)).alias(field.name) for field in TRIP_SCHEMA
    )
    return (
        trips.groupBy("batch_id")
        .agg(F.count("*").alias("n_rows"), *missing_counts)
        .unpivot(["batch_id", "n_rows"], list(TRIP_COLUMNS), "column_name", "n_null")
        .select("batch_id", "column_name", "n_rows", "n_null")
        .withColumn("completeness", rounded_ratio("n_rows - n_null", "n_rows"))
        .withColumn("below_threshold", F.col("completeness") < rules.min_completeness)
    )


def stream_trip_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update trip counts and mean durations by hour, month and weekday."""
    counts_df = calendar_counts(read_table_stream(spark, data_dir, "trips"))
    return upsert_stream(
        counts_df, Workspace(spark, work_dir).folder / "trip_counts", CALENDAR_KEYS
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track column completeness per incoming batch and flag columns below the threshold."""
    completeness_df = batch_completeness(read_table_stream(spark, data_dir, "trips"))
    folder = Workspace(spark, work_dir).folder / "batch_completeness"
    return upsert_stream(completeness_df, folder, ["batch_id", "column_name"])


def stream_duplicate_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count and rate of duplicate trips per pickup date."""
    trips = read_table_stream(spark, data_dir, "trips").filter(
        "pickup_datetime IS NOT NULL"
    )
    with_date_df = trips.withColumn("pickup_date", F.to_date("pickup_datetime"))
    counts_df = count_stream_duplicates(with_date_df, ["pickup_date"])
    rates_df = counts_df.withColumn("duplicate_rate", F.expr("n_duplicates / n_rows"))
    folder = Workspace(spark, work_dir).folder / "daily_duplicates"
    return upsert_stream(rates_df, folder, ["pickup_date"], large_state=True)

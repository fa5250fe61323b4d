"""Column completeness and uniqueness metrics for any table."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import quoted
from tripmill.functions.values import nan_to_null, rounded_ratio
from tripmill.operators.duplicates import count_duplicates
from tripmill.operators.subsets import ALL_ROWS, Subsets
from tripmill.runtime import checkpointed, run_in_parallel

# HyperLogLog sketches have 2 ** SKETCH_BITS buckets, for a standard error of 0.8%.
SKETCH_BITS = 14
# Sketches are first merged into this many buckets, so no single task has to merge them all.
MERGE_BUCKETS = 256
# A column has low cardinality when its ratio of distinct values to rows is below this threshold.
LOW_CARDINALITY_RATIO = 0.01
# Target number of counters per task. Each value needs one per subset, plus a few for its key.
COUNTS_PER_TASK = 1 << 23
COUNTS_PER_KEY = 8
# Sample size for detecting hot keys. Sampling does not affect the resulting counts.
SAMPLE_ROWS = 1 << 16


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    subsets: Subsets = ALL_ROWS,
    n_rows: int = 0,
) -> DataFrame:
    """Count the occurrences of each value in each column, shuffling each value once.

    Returns ``by``, ``column_no``, ``present``, ``value``, ``item``, ``subset`` and the count ``n``.
    Missing values are counted together, with ``present`` false. ``value`` is a struct with one
    field per data type, which preserves the native sort order. ``item`` is the value as a string.
    Passing the table's ``n_rows`` bounds the aggregation state per task regardless of cardinality.
    """
    column_nos_by_type = defaultdict(list)
    for column_no, name in enumerate(columns):
        column_nos_by_type[df.schema[name].dataType].append(column_no)
    normalized = nan_to_null(df)
    fields = [f"slot{i}" for i in range(len(column_nos_by_type))]
    count_dfs = []
    for field, column_nos in zip(fields, column_nos_by_type.values(), strict=True):
        pairs = ", ".join(f"{i}, {quoted(columns[i])}" for i in column_nos)
        stack_expr = f"stack({len(column_nos)}, {pairs}) AS (column_no, {field})"
        exprs = (*by, f"{subsets.part} AS _part", stack_expr)
        keys = [*by, "column_no", field]
        values = normalized.selectExpr(*exprs)
        counts = subsets.counts("_part").alias("counts")
        n_counters = n_rows * len(column_nos) * (len(subsets.members) + COUNTS_PER_KEY)
        if n_counters <= COUNTS_PER_TASK:
            count_dfs.append(values.groupBy(*keys).agg(counts))
        else:
            sample = normalized.sample(
                min(SAMPLE_ROWS / n_rows, 1.0), seed=0
            ).selectExpr(*exprs)
            n_tasks = math.ceil(n_counters / COUNTS_PER_TASK)
            count_dfs.append(
                _count_with_hot_key_preaggregation(
                    values, sample, keys, counts, n_tasks
                )
            )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            count_dfs,
        )
        .selectExpr(
            *by,
            "column_no",
            f"{' OR '.join(f'{field} IS NOT NULL' for field in fields)} AS present",
            f"struct({', '.join(fields)}) AS value",
            f"coalesce({', '.join(f'string({field})' for field in fields)}) AS item",
            "posexplode_outer(counts) AS (subset, n)",
        )
        .filter("n > 0")
    )


def _count_with_hot_key_preaggregation(
    values: DataFrame,
    sample: DataFrame,
    keys: Sequence[str],
    counts: Column,
    n_tasks: int,
) -> DataFrame:
    """Count keys that repeat in ``sample`` map-side, and the rest in ``n_tasks`` partitions.

    Pre-aggregating rare keys would not shrink the shuffle and would hold a whole split in memory.
    """
    key_hash = F.xxhash64(*keys).alias("_digest")
    repeated_hashes = (
        sample.groupBy(key_hash).count().filter("count > 1").select("_digest")
    )
    hot_keys = F.broadcast(checkpointed(repeated_hashes))
    hashed_df = values.select("*", key_hash)
    hot_df, rare_df = (
        hashed_df.join(hot_keys, "_digest", how).drop("_digest")
        for how in ("semi", "anti")
    )
    repartitioned_df = rare_df.repartition(n_tasks, *keys)
    return (
        hot_df.groupBy(*keys)
        .agg(counts)
        .union(repartitioned_df.groupBy(*keys).agg(counts))
    )


def column_quality(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact completeness and uniqueness per group and column.

    Missing values are excluded from the distinct count, so they count as ``duplicates``.
    """
    counts = value_counts(df, columns, by).select(*by, "column_no", "present", "n")
    if not by:
        # Emit a row per column even if the table is empty.
        column_indices = df.sparkSession.range(len(columns), numPartitions=1)
        counts = counts.union(column_indices.selectExpr("int(id)", "false", "0L"))
    return (
        counts.groupBy(*by, "column_no")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(present, n, 0)) AS non_null"),
            F.expr("count_if(present) AS n_unique"),
        )
        .select(
            *by,
            F.lit(list(columns))[F.col("column_no")].alias("column_name"),
            "n_rows",
            "non_null",
            F.expr("n_rows - non_null AS n_null"),
            rounded_ratio("non_null", "n_rows").alias("completeness"),
            "n_unique",
            F.expr("n_rows - n_unique AS duplicates"),
            rounded_ratio("n_unique", "n_rows").alias("uniqueness"),
        )
    )


def estimate_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per column with HyperLogLog, in one scan with no value shuffle."""
    partial_aggs = [F.expr("count(*) AS n_rows")]
    column_stats = []
    for i, name in enumerate(columns):
        hash_expr = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        partial_aggs.append(F.expr(f"count({quoted(name)}) AS present{i}"))
        partial_aggs.append(
            F.expr(f"hll_sketch_agg({hash_expr}, {SKETCH_BITS}) AS sketch{i}")
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
                F.expr(f"coalesce(sum(present{i}), 0) AS non_null"),
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch{i})) AS approx_unique"
                ),
            )
        )
    return (
        nan_to_null(df)
        .withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("_lane")
        .agg(*partial_aggs)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("approx_unique", F.least("approx_unique", "non_null"))
        .withColumn(
            "approx_uniqueness",
            F.expr("coalesce(try_divide(approx_unique, n_rows), 0D)"),
        )
    )


@dataclass(frozen=True)
class DatasetProfile:
    """Row counts and cardinality of a table. ``uniqueness`` holds each column's rounded ratio."""

    n_samples: int
    n_duplicates: int
    low_unique_cols: int
    uniqueness: dict[str, float]

    @property
    def duplicate_rate(self) -> float | None:
        return self.n_duplicates / self.n_samples if self.n_samples else None


def profile_dataset(
    df: DataFrame, columns: Sequence[str], quality: DataFrame | None = None
) -> DatasetProfile:
    """Compute the row count, duplicate count and cardinality of ``columns``.

    Pass ``quality`` to reuse an existing ``column_quality`` result.
    """
    quality = column_quality(df, columns) if quality is None else quality
    [totals], metrics = run_in_parallel(
        df.sparkSession, count_duplicates(df, columns).collect, quality.collect
    )
    return DatasetProfile(
        totals.n_rows,
        totals.n_duplicates,
        sum(
            row.n_unique / row.n_rows < LOW_CARDINALITY_RATIO
            for row in metrics
            if row.n_rows
        ),
        {row.column_name: row.uniqueness for row in metrics},
    )

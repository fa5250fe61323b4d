"""Statistics for histograms, kernel density estimates and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import quoted, text
from tripmill.functions.values import is_missing
from tripmill.operators.joins import join_lookup
from tripmill.operators.quantiles import quantiles_from_counts
from tripmill.runtime import checkpointed

BINS = 50
CURVE_POINTS = 200
MIN_HEIGHT = 1e-9
# Kernel cutoff in bandwidths. Beyond it, a kernel is negligible (below 1e-36 of its peak).
KERNEL_REACH = 13
# Pool width as a fraction of the bandwidth. Pooling changes a curve by well under 1%.
POOLING_WIDTH = 1 / 32
# Number of power series terms needed to sum a pool's kernels to floating-point precision.
SERIES_TERMS = 10
WHISKER_IQRS = 1.5


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot to ``by``, ``column_name`` and a double ``value``, dropping nulls and NaNs."""
    pairs = ", ".join(f"{text(name)}, double({quoted(name)})" for name in columns)
    stacked = df.selectExpr(
        *by, f"stack({len(columns)}, {pairs}) AS (column_name, value)"
    )
    return stacked.filter("value IS NOT NULL AND NOT isnan(value)")


def histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Compute an equal-width histogram per group and column, from its minimum to its maximum.

    Empty bins are included, and the last bin contains the maximum. The range of a constant column
    is padded by 0.5 on each side.
    """
    values = _unpivot_columns(df, columns, by)
    keys = [*by, "column_name"]
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    bound_exprs = (f"min(value) - {padding} AS low", f"max(value) + {padding} AS high")
    ranges = checkpointed(values.groupBy(*keys).agg(*map(F.expr, bound_exprs)))
    bin_expr = (
        f"least(1 + int({bins} * (value - low) / (high - low)), {bins}) AS bin_no"
    )
    joined = join_lookup(values, ranges, keys, spread_by="value")
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin_no", "0 AS n"
    )
    return (
        joined.selectExpr(*ranges.columns, bin_expr, "1 AS n")
        .union(empty_bins)
        .groupBy(*ranges.columns, "bin_no")
        .agg(F.sum("n").alias("n_values"))
        .selectExpr(
            *(
                *keys,
                "bin_no",
                f"low + (high - low) * (bin_no - 1) / {bins} AS bin_low",
            ),
            *(f"low + (high - low) * bin_no / {bins} AS bin_high", "n_values"),
        )
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    approximate: bool = False,
    points: int = CURVE_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Compute Gaussian KDEs per group with Scott's bandwidth, scaled to overlay ``histograms``.

    Nearby values are pooled, and each pool contributes only to points within the kernel cutoff.
    At z bandwidths from the pool's midpoint, a value u bandwidths from that midpoint has the kernel
    exp(-z^2 / 2) exp(-u^2 / 2) exp(z u). The last factor expands to a short power series, so a few
    sums per pool give the exact curve. ``approximate`` replaces a pool's values with their mean
    instead. Columns with fewer than two distinct values are omitted.
    """
    values = _unpivot_columns(df, columns, by)
    keys = [*by, "column_name"]
    curves = checkpointed(
        values.groupBy(*keys)
        .agg(
            F.expr("min(value) AS low"),
            F.expr(f"(max(value) - min(value)) / {points - 1} AS step"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2) AS width"),
        )
        .filter("step > 0")
        .withColumn("curve", F.monotonically_increasing_id())
    )
    pooled = join_lookup(values, curves, keys, spread_by="value").withColumn(
        "pool", F.expr(f"floor((value - low) / (width * {POOLING_WIDTH}D))")
    )
    pools, weight = _compute_pool_means(pooled) if approximate else _pool_series(pooled)
    first_point = (
        f"int(greatest(floor((value - low - {KERNEL_REACH} * width) / step), 0))"
    )
    last_point = (
        f"int(least(ceil((value - low + {KERNEL_REACH} * width) / step), {points - 1}))"
    )
    kernel = f"exp(-0.5D * z * z) / {math.sqrt(math.tau)}D"
    heights = (
        pools.withColumn(
            "point_no", F.expr(f"explode(sequence({first_point}, {last_point}))")
        )
        .withColumn("z", F.expr("(low + point_no * step - value) / width"))
        .groupBy("curve", "point_no")
        .agg(
            F.expr(
                f"sum({weight} * {kernel} * step / width) * {points - 1} / {bins} AS height"
            )
        )
    )
    grid = curves.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
    return grid.join(heights, ["curve", "point_no"], "left").selectExpr(
        *(*keys, "point_no", "low + point_no * step AS x"),
        f"if(height >= {MIN_HEIGHT}, height, 0D) AS height",
    )


def _compute_pool_means(pooled: DataFrame) -> tuple[DataFrame, str]:
    """Return each pool's mean ``value`` and count, plus a SQL expression for its kernel weight."""
    pools = pooled.groupBy("curve", "low", "step", "width", "pool")
    return pools.agg(F.expr("avg(value) AS value"), F.expr("count(*) AS n")), "n"


def _pool_series(pooled: DataFrame) -> tuple[DataFrame, str]:
    """Return each pool's midpoint ``value`` and series sums, plus SQL for its weight at ``z``."""
    terms = (f"term{i - 1} * u * {1 / i}D AS term{i}" for i in range(1, SERIES_TERMS))
    pools = (
        pooled.selectExpr(
            *("curve", "low", "step", "width"),
            f"low + (pool + 0.5D) * width * {POOLING_WIDTH}D AS middle",
            "(value - middle) / width AS u",
            "exp(-0.5D * u * u) AS term0",
            *terms,
        )
        .groupBy("curve", "low", "step", "width", F.col("middle").alias("value"))
        .agg(*(F.expr(f"sum(term{i}) AS sum{i}") for i in range(SERIES_TERMS)))
    )
    series_expr = "0D"
    for i in reversed(range(SERIES_TERMS)):
        series_expr = f"(sum{i} + z * {series_expr})"
    return pools, series_expr


def box_stats(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of ``column`` per group.

    The input is scanned once; fences and whiskers are derived from the value counts.
    """
    counts = checkpointed(
        df.filter(~is_missing(df.schema[column]))
        .dropna(subset=list(by))
        .groupBy(*by, F.col(column).alias("value"))
        .agg(F.expr("count(*) AS n"))
    )
    quartiles = quantiles_from_counts(
        counts, by, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    margin = f"{WHISKER_IQRS}D * (q3 - q1)"
    return (
        join_lookup(counts, quartiles, by, spread_by="value")
        .groupBy(*quartiles.columns)
        .agg(
            F.expr(
                f"least(min(if(value >= q1 - {margin}, value, NULL)), q1) AS whisker_low"
            ),
            F.expr(
                f"greatest(max(if(value <= q3 + {margin}, value, NULL)), q3) AS whisker_high"
            ),
            F.expr(
                f"sum(if(value < q1 - {margin} OR value > q3 + {margin}, n, 0)) AS n_outliers"
            ),
        )
    )

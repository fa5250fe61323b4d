"""Summary statistics for the numeric and categorical columns of any table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tripmill.functions.sql_text import number, quoted
from tripmill.operators.quality import value_counts
from tripmill.operators.quantiles import compute_quantiles
from tripmill.operators.subsets import ALL_ROWS, Subsets
from tripmill.runtime import run_in_parallel, create_small_dataframe

# The reported percentiles.
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
TOP_VALUES = 10
MAX_SKETCHES = 1 << 13


@dataclass(frozen=True)
class Roles:
    """Column names split into numeric and categorical."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, codes: Sequence[str] = ()) -> "Roles":
        """Classify columns by data type, treating those listed in ``codes`` as categorical."""
        numeric = tuple(
            field.name
            for field in schema
            if isinstance(field.dataType, NumericType) and field.name not in codes
        )
        return cls(
            numeric, tuple(name for name in schema.fieldNames() if name not in numeric)
        )


@dataclass(frozen=True)
class NumericStats:
    """Count, mean, standard deviations and range of a column. Undefined statistics are ``None``."""

    n: int = 0
    mean: float | None = None
    sample_std: float | None = None
    population_std: float | None = None
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class FrequencyStats:
    """Row count, null count, cardinality and most frequent values of a column.

    ``commonest`` holds (value as string, count) pairs in descending order of frequency.
    """

    n_rows: int = 0
    n_null: int = 0
    n_unique: int = 0
    commonest: Sequence[tuple[str, int]] = ()


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_columns``, ``column_no`` and a double ``value``, dropping nulls and NaNs."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        *id_columns, f"posexplode(array({values_sql})) AS (column_no, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")


def compute_numeric_stats(
    df: DataFrame, columns: Sequence[str], subsets: Subsets = ALL_ROWS
) -> list[dict[str, NumericStats]]:
    """Compute ``NumericStats`` per subset and column in a single scan."""
    agg_functions = ("avg", "stddev_samp", "stddev_pop", "min", "max")
    rows = (
        unpivot_numeric_columns(subsets.tag(df), columns, ["subset"])
        .groupBy("subset", "column_no")
        .agg(
            F.count("*"),
            *(F.expr(f"nanvl({func}(value), NULL)") for func in agg_functions),
        )
        .collect()
    )
    stats_by_subset = [dict.fromkeys(columns, NumericStats()) for _ in subsets.members]
    for subset, column_no, *aggregates in rows:
        stats_by_subset[subset][columns[column_no]] = NumericStats(*aggregates)
    return stats_by_subset


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str], subsets: Subsets = ALL_ROWS
) -> list[dict[str, dict[str, float | None]]]:
    """Compute ``mean``, sample ``std`` and exact ``PERCENTILES`` per subset and column."""
    if not columns:
        return [{} for _ in subsets.members]
    stats_by_subset, quantiles_by_subset = run_in_parallel(
        df.sparkSession,
        lambda: compute_numeric_stats(df, columns, subsets),
        lambda: compute_quantiles(df, columns, list(PERCENTILES.values()), subsets),
    )
    return [
        {
            name: {"mean": stats[name].mean, "std": stats[name].sample_std}
            | {
                label: quantiles[name].quantile(prob)
                for label, prob in PERCENTILES.items()
            }
            for name in columns
        }
        for stats, quantiles in zip(stats_by_subset, quantiles_by_subset, strict=True)
    ]


def compute_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    subsets: Subsets = ALL_ROWS,
    top: int = TOP_VALUES,
) -> list[dict[str, FrequencyStats]]:
    """Compute the exact cardinality and ``top`` most frequent values per subset and column.

    Ties are broken by ascending value.
    """
    stats_by_subset = [
        dict.fromkeys(columns, FrequencyStats()) for _ in subsets.members
    ]
    if not columns:
        return stats_by_subset
    keys = ["subset", "column_no"]
    counts_df = value_counts(df, columns, subsets=subsets, n_rows=df.count())
    rank_window = Window.partitionBy(*keys, "present").orderBy(F.desc("n"), "value")
    # Both sides of the join reuse the same shuffle. Few values are frequent enough to be ranked,
    # and Spark applies the limit within each task first.
    top_values_df = (
        counts_df.join(F.broadcast(_compute_cardinality(counts_df, keys, top)), keys)
        .filter("n >= least_n OR NOT present")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .groupBy(*keys, "n_rows", "n_null", "n_unique")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, item, n)) FILTER (WHERE present))"
            )
        )
    )
    for subset, column_no, *counts, ranked_rows in top_values_df.collect():
        most_frequent = [(row.item, row.n) for row in ranked_rows]
        stats_by_subset[subset][columns[column_no]] = FrequencyStats(
            *counts, most_frequent
        )
    return stats_by_subset


def _compute_cardinality(
    counts_df: DataFrame, keys: Sequence[str], top: int
) -> DataFrame:
    """Compute row, null and distinct counts per subset and column.

    ``least_n`` is the minimum count a value needs to rank among the ``top`` most frequent.
    """
    higher_counts_window = (
        Window.partitionBy(*keys, "present")
        .orderBy(F.desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A column of N rows has fewer than sqrt(2N) distinct counts, which bounds the window size.
    return (
        counts_df.groupBy(*keys, "present", "n")
        .agg(F.count("*").alias("n_values"))
        .withColumn(
            "ahead", F.coalesce(F.sum("n_values").over(higher_counts_window), F.lit(0))
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n * n_values) AS n_rows"),
            F.expr("sum(if(present, 0, n)) AS n_null"),
            F.expr("sum(if(present, n_values, 0)) AS n_unique"),
            F.expr(f"min(n) FILTER (WHERE present AND ahead < {top}) AS least_n"),
        )
    )


def summary_statistics(
    df: DataFrame, roles: Roles, subsets: Subsets = ALL_ROWS
) -> DataFrame:
    """Return summary statistics in long format, with one row per subset, column and statistic.

    The output columns are ``subset``, ``column_name``, ``statistic``, ``item`` and ``figure``.
    Numeric columns get the statistics from ``summarize_numeric_columns``. Categorical columns get
    ``n_unique``, ``top_freq`` (the most frequent value's fraction of all rows) and ``share_1`` to
    ``share_10`` (the most frequent values' fractions of non-missing rows).
    """
    numeric_stats, categorical_stats = run_in_parallel(
        df.sparkSession,
        lambda: summarize_numeric_columns(df, roles.numeric, subsets),
        lambda: compute_frequencies(df, roles.categorical, subsets),
    )
    rows = []
    for subset in range(len(subsets.members)):
        for name, summary in numeric_stats[subset].items():
            rows += [
                (subset, name, stat_name, None, value)
                for stat_name, value in summary.items()
            ]
        for name, stats in categorical_stats[subset].items():
            rows += [
                (subset, name, *statistic) for statistic in _category_statistics(stats)
            ]
    schema = (
        "subset int, column_name string, statistic string, item string, figure double"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def _category_statistics(stats: FrequencyStats) -> list[tuple[str, str | None, float]]:
    n_non_null = stats.n_rows - stats.n_null
    return [
        ("n_unique", None, float(stats.n_unique)),
        *(("top_freq", value, n / stats.n_rows) for value, n in stats.commonest[:1]),
        *(
            (f"share_{rank}", value, n / n_non_null)
            for rank, (value, n) in enumerate(stats.commonest, 1)
        ),
    ]


def profile_table(df: DataFrame, codes: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its role, null count, cardinality and role-specific stats."""
    roles = Roles.of(df.schema, codes)
    [numeric_stats], [frequency_stats] = run_in_parallel(
        df.sparkSession,
        lambda: summarize_numeric_columns(df, roles.numeric),
        lambda: compute_frequencies(df, df.columns, top=1),
    )
    stat_names = ["mean", "std", *PERCENTILES]
    rows = []
    for name, stats in frequency_stats.items():
        role = "numeric" if name in numeric_stats else "categorical"
        stat_values = [
            numeric_stats.get(name, {}).get(stat_name) for stat_name in stat_names
        ]
        most_frequent = (None, None)
        if role == "categorical" and stats.commonest:
            value, n = stats.commonest[0]
            most_frequent = (value, n / stats.n_rows)
        rows.append(
            (name, role, stats.n_null, stats.n_unique, *stat_values, *most_frequent)
        )
    schema = (
        "column_name string, role string, n_null bigint, n_unique bigint, "
        + "".join(f"{stat_name} double, " for stat_name in stat_names)
        + "top_value string, top_freq double"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Approximate ``PERCENTILES`` in a single scan using quantile sketches.

    ``rank_error`` is the maximum rank error as a fraction of the row count.
    """
    probabilities_sql = f"array({', '.join(map(number, PERCENTILES.values()))})"
    sketches = []
    for name in columns:
        value_sql = f"nanvl(double({quoted(name)}), NULL)"
        sketches.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr(f"count({value_sql}) AS n_values"),
                F.expr(
                    f"percentile_approx({value_sql}, {probabilities_sql}, {round(1 / rank_error)}) AS figures"
                ),
            )
        )
    # A single task merges the sketches from every partition, so cap the partition count.
    return (
        df.coalesce(MAX_SKETCHES)
        .agg(F.array(*sketches).alias("columns"))
        .select(F.inline("columns"))
        .selectExpr("*", f"posexplode({probabilities_sql}) AS (place, share)")
        .selectExpr(
            "column_name",
            "int(round(100 * share)) AS pct",
            "n_values",
            "figures[place] AS figure",
        )
    )

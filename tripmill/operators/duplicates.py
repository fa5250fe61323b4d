"""Duplicate detection: rows that match on all compared columns, treating null and NaN as equal.

Duplicates are counted, never dropped. Every operator starts from an aggregation or bounded
windows, so a row that is repeated billions of times does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.values import nan_to_null
from tripmill.operators.ordering import running_totals


def count_duplicates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_duplicates`` per group. First occurrences are not duplicates."""
    return (
        nan_to_null(df)
        .groupBy(*by, *columns)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(_copies), 0) AS n_rows"),
            F.expr("coalesce(sum(_copies - 1), 0) AS n_duplicates"),
        )
    )


def find_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicates of earlier rows, with their ``first_row_id`` and a 1-based ``copy_no``."""
    return running_totals(
        nan_to_null(df),
        "row_id",
        {"copy_no": F.lit(1)},
        by=columns,
        overall={"first_row_id": (F.min, F.col("row_id"))},
    ).filter("copy_no > 0")


def find_conflicting_keys(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the ``key`` values whose rows differ, with the names of the ``changed_columns``."""
    compared_columns = sorted(set(columns) - {key})

    def name_if_changed(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return F.when((F.min(name) != F.max(name)) | is_partially_null, name)

    return (
        nan_to_null(df.dropna(subset=key))
        .groupBy(key, *compared_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .groupBy(key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("first_row_id").alias("first_row_id"),
            F.max("last_row_id").alias("last_row_id"),
            F.concat_ws(",", *map(name_if_changed, compared_columns)).alias(
                "changed_columns"
            ),
        )
        .filter("n_versions > 1")
    )


def compute_overlap(df: DataFrame, columns: Sequence[str], part: str) -> DataFrame:
    """Measure the row overlap between the parts of a table, such as batches or folds.

    Returns, per part: ``n_rows``; ``n_first``, the rows with no duplicate in an earlier part;
    ``n_new``, the distinct rows among those; and ``n_own``, the rows found in no other part.
    """
    distinct_row_stats = (
        nan_to_null(df)
        .groupBy(*columns, part)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(*columns)
        .agg(
            F.expr(f"min({part}) AS _first"),
            F.expr(f"max({part}) AS _last"),
            F.expr(f"min_by(_copies, {part}) AS n_first"),
        )
        .selectExpr(
            f"_first AS {part}",
            "n_first",
            "1L AS n_new",
            "if(_first = _last, n_first, 0) AS n_own",
        )
    )
    count_columns = ("n_rows", "n_first", "n_new", "n_own")
    return (
        df.selectExpr(part, "1L AS n_rows")
        .unionByName(distinct_row_stats, allowMissingColumns=True)
        .groupBy(part)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
    )

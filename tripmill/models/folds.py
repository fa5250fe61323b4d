"""Contiguous, unshuffled cross-validation folds in ``row_id`` order.

With n rows and k folds, each fold has n // k rows, and the first n % k folds get one extra.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import interval_lookup_sql
from tripmill.operators.ordering import running_totals
from tripmill.operators.quantiles import find_values_at_ranks

FOLDS = 5


def fold_index_sql(
    df: DataFrame, id_range: tuple[int, int] | None = None, n_folds: int = FOLDS
) -> str:
    """Build a SQL expression for a row's zero-based fold index.

    Only the ids at fold boundaries are looked up, so the rows are neither sorted nor shuffled.
    """

    def get_boundary_ranks(n_rows: int) -> list[int]:
        fold_size, remainder = divmod(n_rows, n_folds)
        return [
            fold * fold_size + min(fold, remainder)
            for fold in range(1, min(n_folds, n_rows))
        ]

    range_hints = {"row_id": [id_range]} if id_range else None
    [rank_values] = find_values_at_ranks(
        df, ["row_id"], get_boundary_ranks, likely=range_hints
    )
    boundaries = sorted(rank_values["row_id"].values.values())
    return interval_lookup_sql(
        "row_id", boundaries, [str(fold) for fold in range(len(boundaries) + 1)]
    )


def assign_folds(df: DataFrame) -> DataFrame:
    """Add a zero-based ``row_no`` column and a one-based ``fold`` column."""
    numbered_df = running_totals(
        df, "row_id", {"row_no": F.lit(1)}, overall={"_size": (F.sum, F.lit(1))}
    )
    fold_started_exprs = (
        f"int(row_no >= {fold} * (_size div {FOLDS}) + least({fold}, _size % {FOLDS}))"
        for fold in range(FOLDS)
    )
    return numbered_df.withColumn("fold", F.expr(" + ".join(fold_started_exprs))).drop(
        "_size"
    )

"""Drift of each batch relative to all previous batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import numbers
from tripmill.operators.ordering import running_totals
from tripmill.operators.summary import unpivot_numeric_columns
from tripmill.runtime import checkpointed


def compute_batch_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute, per batch and column, the batch mean, the mean and sample standard deviation of all
    prior batches combined, and the ``shift`` between the two means in standard deviations.
    """
    batch_stats = checkpointed(
        unpivot_numeric_columns(df, columns, ["batch_id"])
        .groupBy("batch_id", "column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("if(min(value) = max(value), min(value), avg(value)) AS batch_mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    # Center the sums of squares on the mean of the first batch, which is part of every baseline.
    # This preserves precision and gives a constant baseline a standard deviation of exactly 0.
    offsets = dict(
        batch_stats.groupBy("column_no")
        .agg(F.min_by("batch_mean", "batch_id"))
        .collect()
    )
    offset = f"{numbers(map(offsets.get, range(len(columns))))}[column_no]"
    prior_totals = {
        "prior_rows": F.col("n_rows"),
        "prior_sum": F.expr(f"n_rows * (batch_mean - {offset})"),
        "prior_squares": F.expr(f"n_rows * (variance + pow(batch_mean - {offset}, 2))"),
    }
    prior_var = "greatest(prior_squares - prior_sum * prior_sum / prior_rows, 0) / (prior_rows - 1)"
    return (
        running_totals(batch_stats, "batch_id", prior_totals, by=["column_no"])
        .select(
            "batch_id",
            F.lit(list(columns))[F.col("column_no")].alias("column_name"),
            "n_rows",
            "batch_mean",
            "prior_rows",
            F.expr(f"{offset} + try_divide(prior_sum, prior_rows) AS prior_mean"),
            F.expr(f"if(prior_rows > 1, sqrt({prior_var}), NULL) AS prior_std"),
        )
        .withColumn("shift", F.expr("try_divide(batch_mean - prior_mean, prior_std)"))
    )

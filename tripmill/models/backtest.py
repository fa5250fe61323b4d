"""Expanding-window backtest: each batch is scored by a model fitted on all earlier batches."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.models.arrays import to_matrix
from tripmill.models.base import error_metrics
from tripmill.models.linear import least_squares, weighted_sum
from tripmill.models.moments import Basis, Moments
from tripmill.models.recipes import BASE_INPUTS, InputColumns
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import running_totals
from tripmill.runtime import checkpointed

MIN_TRAINING_ROWS = 100


def backtest_linear(
    features_df: DataFrame,
    inputs: InputColumns = BASE_INPUTS,
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Return ``n_train`` and error metrics per ``batch_id`` with at least ``min_rows`` prior rows.

    Models are never refitted from raw rows. A running total of per-batch moments gives each batch
    its training moments, and the executors solve the resulting small linear systems.
    """
    input_df = inputs.cast(features_df)
    basis = Basis.centered(inputs, input_df)
    sums_df = checkpointed(basis.product_sums(input_df, "batch_id"))
    global_sums = sums_df.groupBy("pair").sum("total").collect()
    pairs = sorted(pair for pair, _ in global_sums)
    factors = Moments(basis, global_sums).standard_recipe().features

    def fit_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prior_moments = [
                Moments(basis, zip(pairs, totals))
                for totals in to_matrix(batch["totals"])
            ]
            eligible_moments = [m for m in prior_moments if m.size >= min_rows]
            weights = [
                least_squares(m).unscaled_weights(factors) for m in eligible_moments
            ]
            yield pa.record_batch(
                {
                    "batch_id": batch["part"].filter(
                        [m.size >= min_rows for m in prior_moments]
                    ),
                    "n_train": pa.array([m.size for m in eligible_moments], pa.int64()),
                    "weights": pa.array(weights, pa.list_(pa.float64())),
                }
            )

    # Zero-fill missing pairs: a batch that lacks a category still needs its running totals.
    zeros_df = sums_df.filter("pair = '0*0'").select(
        "part", F.explode(F.split(F.lit(" ".join(pairs)), " ")), F.lit(0.0)
    )
    dense_sums_df = (
        sums_df.union(zeros_df)
        .groupBy("part", "pair")
        .agg(F.sum("total").alias("total"))
    )
    models_df = (
        running_totals(dense_sums_df, "part", {"earlier": F.col("total")}, by=["pair"])
        .groupBy("part")
        .agg(
            F.expr("sort_array(collect_list(struct(pair, earlier))).earlier AS totals")
        )
        .mapInArrow(fit_models, "batch_id long, n_train long, weights array<double>")
    )
    return (
        join_lookup(input_df, models_df, ["batch_id"], spread_by="row_id")
        .withColumn("prediction", weighted_sum(factors))
        .groupBy("batch_id", "n_train")
        .agg(*error_metrics(label=inputs.label))
    )

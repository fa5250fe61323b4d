"""Group aggregations for skewed data, where a hot key may account for a large share of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_KEY_ROW_THRESHOLD = 128
# Any group outside the MAX_HOT_KEYS largest contains at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1 << 16


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    above: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return the keys with more than ``above`` rows, their ``crowd_rows`` count and aggregates.

    The result is limited to the ``MAX_HOT_KEYS`` largest groups so it can be broadcast.
    """
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("crowd_rows"), *agg_exprs)
    hot_keys_df = counts_df.filter(F.col("crowd_rows") > above).orderBy(
        F.desc("crowd_rows"), *keys
    )
    return F.broadcast(hot_keys_df.limit(MAX_HOT_KEYS))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a hot key to one partition.

    Hot keys get their values from a partial aggregation and are salted by ``spread_by``.
    ``df`` is read twice, so it should be staged or cheap to recompute. Keys must not be null.
    """
    hot_keys_df = find_hot_keys(
        df, keys, *(expr.alias(f"crowd_{name}") for name, expr in agg_exprs.items())
    )
    is_hot_key = F.col("crowd_rows").isNotNull()
    window = Window.partitionBy(*keys, "crowd_salt")
    salted_df = df.join(hot_keys_df, list(keys), "left").withColumn(
        "crowd_salt", F.when(is_hot_key, F.xxhash64(spread_by))
    )
    return salted_df.select(
        *df.columns,
        *(
            F.when(is_hot_key, F.col(f"crowd_{name}"))
            .otherwise(expr.over(window))
            .alias(name)
            for name, expr in agg_exprs.items()
        ),
    )

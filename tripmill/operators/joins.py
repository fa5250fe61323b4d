"""Joins that handle heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.runtime import measured, create_small_dataframe

BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 1 << 20
# Only the hottest keys are salted. Any other key has at most 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 1 << 16
RANGE_BLOCK_BITS = 10


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join ``rows`` to a ``lookup`` that has one row per key.

    The lookup is materialized once to measure its size. A small lookup is broadcast. A large one
    uses a shuffle join, with hot keys salted by the ``spread_by`` column of ``rows``.
    """
    materialized = measured(lookup)
    if materialized.n_bytes <= broadcast_bytes:
        return rows.join(F.broadcast(materialized.table), list(keys))
    rows, lookup = salt_hot_keys(rows, materialized.table, keys, spread_by)
    return rows.join(lookup, [*keys, "salt"]).drop("salt")


def salt_hot_keys(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_task: int = ROWS_PER_TASK,
    weight: str = "1",
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both sides of a join, targeting ``rows_per_task`` rows per salted key.

    Each row of ``rows`` gets one salt, and ``partners`` are replicated for every salt of their key.
    ``weight`` is a SQL expression for the number of rows that a packed row represents.
    """
    salt_counts = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.sum(F.expr(weight)) / rows_per_task).alias("salts"))
        .filter("salts > 1")
        .orderBy(F.desc("salts"))
    )
    # Collect the salt counts once, because both sides must use the same ones.
    hot_keys = salt_counts.take(MAX_SALTED_KEYS)
    if not hot_keys:
        return rows.withColumn("salt", F.lit(0)), partners.withColumn("salt", F.lit(0))
    hot_df = F.broadcast(
        create_small_dataframe(rows.sparkSession, hot_keys, salt_counts.schema)
    )

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        return (
            df.join(hot_df, list(keys), "left")
            .withColumn("salt", F.expr(salt))
            .drop("salts")
        )

    return (
        add_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(salts, 1))"),
        add_salt(partners, "explode(sequence(0L, coalesce(salts, 1) - 1))"),
    )


def join_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    *,
    position: str,
    start: str,
    end: str,
    spread_by: str | None,
) -> DataFrame:
    """Join each row to the non-empty ranges of its key where ``start <= position < end``.

    Positions are binned into blocks that extend the join key. This spreads a hot key across tasks
    and compares each row only with the ranges that overlap its block. Blocks with many ranges are
    salted by the ranges' ``spread_by`` column; pass ``None`` if there are known to be few ranges.
    """
    first, last = (
        f"shiftright({bound}, {RANGE_BLOCK_BITS})" for bound in (start, f"{end} - 1")
    )
    # Explode blocks in chunks to keep array sizes bounded for long ranges.
    chunk_size = 1 << RANGE_BLOCK_BITS
    chunks = ranges.withColumn(
        "_run", F.expr(f"explode(sequence({first}, {last}, {chunk_size}))")
    )
    block_expr = f"explode(sequence(_run, least(_run + {chunk_size - 1}, {last})))"
    binned_ranges = chunks.withColumn("_block", F.expr(block_expr))
    on = [*keys, "_block"]
    binned_rows = rows.withColumn("_block", F.shiftright(position, RANGE_BLOCK_BITS))
    if spread_by:
        ranges_per_task = ROWS_PER_TASK >> RANGE_BLOCK_BITS
        binned_ranges, binned_rows = salt_hot_keys(
            binned_ranges, binned_rows, on, spread_by, ranges_per_task
        )
        on.append("salt")
    return (
        binned_rows.join(binned_ranges, on)
        .filter(f"{position} >= {start} AND {position} < {end}")
        .drop("_run", "_block", "salt")
    )

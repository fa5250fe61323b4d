"""Distributed running totals and row numbers for groups of any size.

A plain window sends each group to one task. Here, group sizes are computed first, and oversized
groups are split into blocks by the ordering key. Each block gets an extra offset row with the
total of the preceding blocks, so a window per block yields the running totals of the group.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Approximate row limit per window partition, for both input rows and block totals.
WINDOW_ROWS = 1 << 18
# Maximum number of large groups to handle separately. Above it, all groups are split into blocks.
MAX_LISTED_GROUPS = 256

MergeFunction = Callable[[str], Column]


def running_totals(
    df: DataFrame,
    order: str,
    before: Mapping[str, Column],
    by: Sequence[str] = (),
    overall: Mapping[str, tuple[MergeFunction, Column]] | None = None,
    window_rows: int = WINDOW_ROWS,
    n_rows: float = math.inf,
) -> DataFrame:
    """Add a column per ``before`` entry with its sum over the preceding rows of the ``by`` group.

    ``order`` must be a numeric column that has no missing values and is unique within a group. Each
    ``overall`` entry adds a group-level aggregate, such as ``(F.min, column)``, which must be able
    to merge its own partial results. ``df`` is scanned more than once, so it should be cheap or
    checkpointed. ``n_rows`` is an upper bound on its size; a small one skips the group size scan.
    """
    overall = overall or {}
    input_df = df.withColumns(
        {**before, **{name: value for name, (_, value) in overall.items()}}
    )
    merge_fns = {name: merge_fn for name, (merge_fn, _) in overall.items()}
    totals = _RunningTotals(order, list(before), merge_fns, window_rows)
    return (totals.in_window if n_rows <= window_rows else totals.per_group)(
        input_df, list(by)
    )


def number_rows(
    df: DataFrame, order: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 0-based row numbers per group, sorted by the unique ``order`` column."""
    return running_totals(df, order, {name: F.lit(1)}, by)


@dataclass(frozen=True)
class _RunningTotals:
    """Replaces ``sums`` columns with running sums and ``merges`` columns with group aggregates."""

    order: str
    sums: list[str]
    merges: dict[str, MergeFunction]
    window_rows: int

    def per_group(self, df: DataFrame, by: list[str]) -> DataFrame:
        # Hash collisions only overestimate a group's size, which is harmless.
        group_hash = F.xxhash64(F.lit(0), *by)
        large_groups = self._large_groups(df, group_hash)
        if not large_groups:
            return self.in_window(df, by)
        width = max(large_groups[0].half_span / self.window_rows * 4, math.ulp(0))
        if not by or len(large_groups) > MAX_LISTED_GROUPS:
            return self._in_blocks(df, by, width)
        is_large = group_hash.isin([row.group for row in large_groups])
        small_group_totals = self.in_window(df.filter(~is_large), by)
        return small_group_totals.unionByName(
            self._in_blocks(df.filter(is_large), by, width)
        )

    def _large_groups(self, df: DataFrame, group_hash: Column) -> list[Row]:
        """Return the groups that exceed ``window_rows``, widest ordering key range first."""
        order_key = F.col(self.order).cast("double")
        # Halve the keys, because the difference between two finite doubles can overflow.
        half_key = F.when(F.abs(order_key) < math.inf, order_key / 2)
        return (
            df.groupBy(group_hash.alias("group"))
            .agg(
                F.count("*").alias("size"),
                (F.max(half_key) - F.min(half_key)).alias("half_span"),
            )
            .filter(F.col("size") > self.window_rows)
            .orderBy(F.desc("half_span"))
            .take(MAX_LISTED_GROUPS + 1)
        )

    def in_window(
        self, df: DataFrame, by: list[str], order: str | None = None
    ) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(order or self.order)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_frame), F.lit(0))
                for name in self.sums
            }
            | {
                name: merge_fn(name).over(full_frame)
                for name, merge_fn in self.merges.items()
            }
        )

    def _in_blocks(self, df: DataFrame, by: list[str], width: float) -> DataFrame:
        # A narrow block of unique integers cannot be oversized. Others are checked recursively.
        narrow_width = self.window_rows / 4
        is_narrow = (
            dict(df.dtypes)[self.order] in ("int", "bigint") and width <= narrow_width
        )
        block_column = f"_block{len(by)}"
        keys = [*by, block_column]
        binned_df = df.withColumn(
            block_column,
            F.rint(F.col(self.order) / (narrow_width if is_narrow else width)),
        )
        agg_fns = dict.fromkeys(self.sums, F.sum) | self.merges
        block_totals = binned_df.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )
        # Offset rows have a null ordering key, so each sorts first in its block.
        offsets = self.in_window(block_totals, by, order=block_column)
        combined = binned_df.drop(*self.merges).unionByName(
            offsets, allowMissingColumns=True
        )
        totals = (
            self.in_window(combined, keys)
            if is_narrow
            else self.per_group(combined, keys)
        )
        return totals.filter(F.col(self.order).isNotNull()).select(*df.columns)

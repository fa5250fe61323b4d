"""Exact quantiles without a global sort or collecting a column's values on one node.

Spark's ``percentile`` keeps all distinct values of a group in one buffer, which billions of
distances would overflow. For a few subsets of a table, ``compute_quantiles`` instead refines
histograms around the target ranks, which takes a few scans and does not shuffle the rows. For any
number of groups, ``grouped_quantiles`` uses running totals of the value counts.

The quantile p of n sorted values lies at position (n - 1)p and is interpolated linearly.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import numbers, quoted
from tripmill.functions.values import is_missing
from tripmill.operators.ordering import running_totals
from tripmill.operators.subsets import ALL_ROWS, Subsets
from tripmill.runtime import checkpointed

# Approximate limit on the histogram cells collected per scan, regardless of table size.
CELLS_PER_SCAN = 1 << 17
MIN_BINS = 32

Bracket = tuple[float, float]

_CELLS_PER_BRACKET = 4 * CELLS_PER_SCAN
_MISSING_CELL = -1


@dataclass
class OrderStatistics:
    """A column's non-missing and missing counts, and the values resolved so far by 0-based rank."""

    size: int = 0
    n_missing: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return one of the requested quantiles, or ``None`` if there are no values."""
        if not self.size:
            return None
        position = (self.size - 1) * _as_fraction(probability)
        low = self.values[math.floor(position)]
        high = self.values[math.ceil(position)]
        return low if low == high else low + float(position % 1) * (high - low)


def _as_fraction(probability: float) -> Fraction:
    """Convert to a fraction, so a quantile that falls on a value has no rounding error."""
    return Fraction(probability).limit_denominator(10**6)


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    subsets: Subsets = ALL_ROWS,
    likely: Mapping[str, list[Bracket]] | None = None,
    rank_error: float = 0.0,
) -> list[dict[str, OrderStatistics]]:
    """Return the quantiles' ``OrderStatistics`` per subset and column, skipping missing values."""

    def get_ranks(size: int) -> set[int]:
        positions = [
            (size - 1) * _as_fraction(probability) for probability in probabilities
        ]
        return {
            round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)
        }

    doubles_df = df.withColumns(
        {name: F.expr(f"nanvl(double({quoted(name)}), NULL)") for name in columns}
    )
    return find_values_at_ranks(
        doubles_df, columns, get_ranks, subsets, likely, rank_error
    )


def find_values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    subsets: Subsets = ALL_ROWS,
    likely: Mapping[str, list[Bracket]] | None = None,
    rank_error: float = 0.0,
) -> list[dict[str, OrderStatistics]]:
    """Find the values at ``get_ranks(size)`` per subset. All ``columns`` must have the same type.

    Each scan counts the values in fine bins within a few brackets, and in the gaps between them.
    Cells that contain a target rank become the next brackets. ``likely`` gives initial brackets
    per column, and a good hint saves a scan. ``rank_error`` lets a rank be off by that fraction of
    the rows, which saves the final scans. The hint affects results only if ``rank_error`` is set.
    """
    results = [{name: OrderStatistics() for name in columns} for _ in subsets.members]
    brackets = {name: (likely or {}).get(name) or [(0, 0)] for name in columns}
    while brackets:
        histograms = _histograms(df, brackets, subsets)
        unresolved = {name: [] for name in brackets}
        for column_no, name in enumerate(brackets):
            cells = histograms[histograms.column_no == column_no]
            for stats, parts in zip(results, subsets.members, strict=True):
                subset_cells = cells[cells.part.isin(parts)]
                unresolved[name] += _resolve_ranks(
                    stats[name], subset_cells, get_ranks, rank_error
                )
        brackets = {name: spans for name, spans in unresolved.items() if spans}
    return results


def _histograms(
    df: DataFrame, brackets: Mapping[str, list[Bracket]], subsets: Subsets
) -> pd.DataFrame:
    """Collect the count, minimum and maximum of each non-empty cell, in value order."""
    columns_sql = ", ".join(map(quoted, brackets))
    stacked = df.selectExpr(
        f"{subsets.part} AS part",
        f"posexplode(array({columns_sql})) AS (column_no, value)",
    )
    histograms = (
        _with_cell(
            stacked,
            [_normalize_brackets(spans) for spans in brackets.values()],
            subsets.n_parts,
        )
        .groupBy("column_no", "part", "cell")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    return histograms.toArrow().to_pandas().sort_values("cell")


def _with_cell(
    stacked: DataFrame, brackets: list[list[Bracket]], n_parts: int
) -> DataFrame:
    """Add a ``cell`` index ordered by ``value``: equal-width bins per bracket and one per gap.

    Brackets are looked up by binary search over literal arrays. This keeps Spark's generated code
    small enough to compile and lets it be reused across scans.
    """
    bins = max(CELLS_PER_SCAN // (sum(map(len, brackets)) * n_parts), MIN_BINS)
    n_steps = max(*(len(spans) - 1 for spans in brackets), 1).bit_length()
    # Pad each column to 2 ** n_steps slots by repeating its last bracket.
    slots = [
        spans[min(i, len(spans) - 1)] for spans in brackets for i in range(2**n_steps)
    ]
    lows, highs = (numbers(edges) for edges in zip(*slots, strict=True))
    widths = numbers(
        max((high - low) / bins, math.ulp(0)) if low < high else 1.0
        for low, high in slots
    )
    search_exprs = [f"column_no * {2**n_steps} AS slot{n_steps}"]
    for step in reversed(range(n_steps)):
        current = f"slot{step + 1}"
        mid = f"slot{step + 1} + {2**step}"
        search_exprs.append(
            f"if(value >= {lows}[{mid}], {mid}, {current}) AS slot{step}"
        )
    cell_offset = f"""CASE
        WHEN value < {lows}[slot0] THEN 0
        WHEN value = {lows}[slot0] THEN 1
        WHEN value > {highs}[slot0] THEN {_CELLS_PER_BRACKET - 1}
        ELSE 2 + bigint((value - {lows}[slot0]) / {widths}[slot0]) END"""
    cell_expr = (
        f"coalesce(slot0 * {_CELLS_PER_BRACKET}L + {cell_offset}, {_MISSING_CELL})"
    )
    return stacked.selectExpr("*", *search_exprs, f"{cell_expr} AS cell")


def _normalize_brackets(brackets: list[Bracket]) -> list[Bracket]:
    """Sort brackets, merge overlapping ones, and split those whose width would overflow."""
    merged = []
    for low, high in sorted(brackets):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], high))
        else:
            merged.append((low, high))
    normalized = []
    for low, high in merged:
        if high - low >= (2**63 if isinstance(low, int) else math.inf):
            # Isolating both endpoints and zero leaves gaps that the next scan can subdivide.
            normalized += [(low, low), (0, 0), (high, high)]
        else:
            normalized.append((low, high))
    return sorted(normalized)


def _resolve_ranks(
    stats: OrderStatistics,
    cells: pd.DataFrame,
    get_ranks: Callable[[int], Iterable[int]],
    rank_error: float,
) -> list[Bracket]:
    """Update ``stats`` with the ranks that ``cells`` resolve, and return the brackets to refine."""
    missing_mask = cells.cell == _MISSING_CELL
    stats.n_missing, cells = int(cells.n[missing_mask].sum()), cells[~missing_mask]
    if cells.empty:
        return []
    # Each cell has one row per part of the subset, so aggregate them by cell.
    cell_starts = np.flatnonzero(np.diff(cells.cell.to_numpy(), prepend=-1))
    counts = np.add.reduceat(cells.n.to_numpy(), cell_starts)
    lows = np.minimum.reduceat(cells.low.to_numpy(), cell_starts)
    highs = np.maximum.reduceat(cells.high.to_numpy(), cell_starts)
    cum_counts = counts.cumsum()
    stats.size = int(cum_counts[-1])
    unresolved = []
    for rank in set(get_ranks(stats.size)) - stats.values.keys():
        idx = cum_counts.searchsorted(rank, side="right")
        low, high = lows[idx].item(), highs[idx].item()
        if (
            low == high
            or rank - (cum_counts[idx] - counts[idx]) <= rank_error * stats.size
        ):
            stats.values[rank] = low
        elif cum_counts[idx] - 1 - rank <= rank_error * stats.size:
            stats.values[rank] = high
        else:
            unresolved.append((low, high))
    return unresolved


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n_values``, the named quantiles of ``column`` and the sums of ``totals`` per group.

    Rows where ``column`` is missing are excluded.
    """
    totals = totals or {}
    counts = (
        df.where(~is_missing(df.schema[column]))
        .groupBy(*by, F.col(column).alias("value"))
        .agg(
            F.count("*").alias("n"),
            *(F.sum(total).alias(name) for name, total in totals.items()),
        )
    )
    return quantiles_from_counts(checkpointed(counts), by, probabilities, list(totals))


def quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute ``grouped_quantiles`` from pre-aggregated counts ``n`` per group and ``value``."""
    ranked = running_totals(
        counts,
        "value",
        {"_rank": F.col("n")},
        by,
        overall={"_size": (F.sum, F.col("n"))},
    )
    return ranked.groupBy(*by).agg(
        F.sum("n").alias("n_values"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        *(F.sum(name).alias(name) for name in totals),
    )


def _interpolate_quantile(probability: float) -> Column:
    """Build a quantile aggregate, given the ``_rank`` of each value's first occurrence."""
    numer, denom = _as_fraction(probability).as_integer_ratio()
    position = f"((_size - 1) * {numer})"
    low = f"max(if(_rank <= {position} div {denom}, double(value), NULL))"
    high = (
        f"max(if(_rank <= ({position} + {denom - 1}) div {denom}, double(value), NULL))"
    )
    fraction = f"max({position} % {denom}) / {denom}"
    return F.expr(f"if({low} = {high}, {low}, {low} + {fraction} * ({high} - {low}))")

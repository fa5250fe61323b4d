"""Small collections of overlapping table subsets, such as row ranges or training folds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import interval_lookup_sql

# Longer lists of subsets are processed in chunks of this size to keep query plans small.
MAX_SUBSETS = 32

RowRange = tuple[int, int | None]


def in_range(start: int | None, end: int | None) -> Column:
    """Build the predicate ``start <= row_id < end``, where ``None`` means unbounded."""
    start_condition = F.lit(True) if start is None else F.col("row_id") >= start
    return start_condition if end is None else start_condition & (F.col("row_id") < end)


@dataclass(frozen=True)
class Subsets:
    """Subsets defined as unions of disjoint parts, so all can be processed in a single pass.

    ``part`` is a SQL expression for a row's part number, in ``range(n_parts)``.
    ``members`` lists the parts of each subset.
    """

    part: str
    n_parts: int
    members: tuple[tuple[int, ...], ...]

    @classmethod
    def disjoint(cls, part_expr: str, n_parts: int) -> "Subsets":
        """Create one subset per part."""
        return cls(part_expr, n_parts, tuple((part,) for part in range(n_parts)))

    @classmethod
    def leaving_one_out(cls, part_expr: str, n_parts: int) -> "Subsets":
        """Create a leave-one-out subset per part, followed by one subset for the whole table."""
        parts = range(n_parts)
        complements = (
            tuple(part for part in parts if part != held_out) for held_out in parts
        )
        return cls(part_expr, n_parts, (*complements, tuple(parts)))

    @classmethod
    def of_ranges(cls, ranges: Sequence[RowRange]) -> "Subsets":
        """Create one subset per half-open ``row_id`` range. A reversed range is empty."""
        edges = sorted(
            {edge for bounds in ranges for edge in bounds if edge is not None}
        )
        n_parts = len(edges) + 1
        part_by_edge = {edge: part for part, edge in enumerate(edges, 1)} | {
            None: n_parts
        }
        return cls(
            interval_lookup_sql(
                "row_id", edges, [str(part) for part in range(n_parts)]
            ),
            n_parts,
            tuple(
                tuple(range(part_by_edge[start], part_by_edge[end]))
                for start, end in ranges
            ),
        )

    def sizes(self, df: DataFrame) -> list[int]:
        """Return the row count of each subset."""
        counts = dict(df.groupBy(F.expr(f"{self.part} AS part")).count().collect())
        return [sum(counts.get(part, 0) for part in parts) for parts in self.members]

    def counts(self, part_column: str) -> Column:
        """Build an aggregate of row counts per subset from the part numbers in ``part_column``."""
        count_exprs = (
            (
                f"count_if({part_column} IN ({', '.join(map(str, parts))}))"
                if parts
                else "0L"
            )
            for parts in self.members
        )
        return F.expr(f"array({', '.join(count_exprs)})")

    def tag(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every subset that contains it, adding a ``subset`` index."""
        if self == ALL_ROWS:
            return df.withColumn("subset", F.lit(0))
        subset_ids_by_part = (
            ", ".join(str(i) for i, parts in enumerate(self.members) if part in parts)
            for part in range(self.n_parts)
        )
        lookup_sql = ", ".join(
            f"CAST(array({ids}) AS array<int>)" for ids in subset_ids_by_part
        )
        return df.withColumn(
            "subset", F.expr(f"explode(array({lookup_sql})[{self.part}])")
        )

    def tagged(self) -> "Subsets":
        """Return the equivalent subsets for a DataFrame produced by ``tag``."""
        return Subsets.disjoint("subset", len(self.members))


ALL_ROWS = Subsets.disjoint("0", 1)

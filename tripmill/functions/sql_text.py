"""Helpers for building SQL expression strings.

Expressions generated from fitted parameters can have hundreds of nodes. Sending them to
the JVM as one string is far cheaper than building them with one call per node.
"""

import json
from collections.abc import Iterable, Sequence
from numbers import Integral


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Return a lossless numeric literal: a bigint for integers, otherwise a double."""
    if value is None:
        return "double(NULL)"
    return (
        f"({value}L)" if isinstance(value, Integral) else f"double('{float(value)!r}')"
    )


def array_literal_sql(values: list, data_type: str) -> str:
    """Return a constant numeric array, possibly nested, as one expression node at any length."""
    return f"from_json('{json.dumps(values)}', '{data_type}')"


def numbers(values: Iterable[float | None]) -> str:
    """Return a constant array of bigints if all values are integers, otherwise of doubles."""
    value_list = list(values)
    element_type = (
        "bigint" if all(isinstance(value, int) for value in value_list) else "double"
    )
    return array_literal_sql(value_list, f"array<{element_type}>")


def interval_lookup_sql(
    value: str, edges: Sequence[float], results: Sequence[str]
) -> str:
    """Return SQL that selects ``results[i]``, where ``i`` is the number of ``edges`` <= ``value``.

    The comparisons are nested as a binary search, so ``edges`` must be in ascending order.
    """
    if not edges:
        return results[0]
    mid = len(edges) // 2
    left_sql = interval_lookup_sql(value, edges[:mid], results[: mid + 1])
    right_sql = interval_lookup_sql(value, edges[mid + 1 :], results[mid + 1 :])
    return f"if({value} < {number(edges[mid])}, {left_sql}, {right_sql})"

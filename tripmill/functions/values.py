"""Column helpers for missing values, conditions, rounded ratios and sort keys."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tripmill.functions.sql_text import quoted


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def _can_be_nan(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Check whether the column is null or NaN. Empty strings do not count as missing."""
    name = quoted(field.name)
    return F.expr(
        f"{name} IS NULL OR isnan({name})" if _can_be_nan(field) else f"{name} IS NULL"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return df.withColumns(
        {
            field.name: F.expr(f"nanvl({quoted(field.name)}, NULL)")
            for field in df.schema
            if _can_be_nan(field)
        }
    )


def rounded_ratio(numerator: str, denominator: str, percent: bool = False) -> Column:
    """Return ``numerator / denominator`` rounded half up to 4 decimals (2 as a percentage).

    A zero or null denominator gives 0. Rounding uses integer arithmetic, so floating-point error
    cannot affect a ratio such as 3 / 20000.
    """
    ten_thousandths = (
        f"(20000 * ({numerator}) + {denominator}) div nullif(2 * {denominator}, 0)"
    )
    return F.expr(f"coalesce({ten_thousandths}, 0) / {100 if percent else 10000}")


def prevent_inlining(value: Column) -> Column:
    """Add an optimizer barrier so that ``value`` is evaluated in its own plan node.

    Catalyst would otherwise inline it into every downstream filter, or merge it with other
    expensive columns into a generated method that is too large for the JVM to compile.
    """
    return F.explode(F.array(value))

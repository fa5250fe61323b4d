"""Pass a caller's columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sql_text import quoted


def set_aside(df: DataFrame) -> list[Column]:
    """Alias all columns of ``df`` to temporary names that no operator uses."""
    return [
        F.col(quoted(name)).alias(f"aside_{index}")
        for index, name in enumerate(df.columns)
    ]


def restore_column_names(df: DataFrame) -> list[Column]:
    """Alias the temporary columns back to their original names in ``df``."""
    return [
        F.col(f"aside_{index}").alias(name) for index, name in enumerate(df.columns)
    ]

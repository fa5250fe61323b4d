import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted
from tripmill.operators import ordering
from tripmill.operators.ordering import number_rows, running_totals
from tripmill.runtime import create_small_dataframe

RNG = np.random.default_rng(0)
ORDERING_CASES = {
    "dense": ("long", list(range(-150, 150))),
    "clustered": ("long", [*range(200), *range(2**62, 2**62 + 99), -(2**63)]),
    "fractions": ("double", [*RNG.lognormal(0, 1, 298).tolist(), -math.inf, math.inf]),
    "extremes": ("double", [*RNG.normal(0, 1e-300, 298).tolist(), -1.7e308, 1.7e308]),
}


def reference_running_totals(rows: list[tuple]) -> set[tuple]:
    groups = defaultdict(list)
    for group, sort_key, amount in rows:
        groups[group].append((sort_key, amount))
    return {
        (
            group,
            sort_key,
            sum(amount for other_key, amount in group_rows if other_key < sort_key),
            min(amount for _, amount in group_rows),
            len(group_rows),
        )
        for group, group_rows in groups.items()
        for sort_key, _ in group_rows
    }


def collect_running_totals(
    spark, rows: list[tuple], key_type: str, group_by: list[str]
) -> list[tuple]:
    df = create_small_dataframe(
        spark, rows, f"group string, position {key_type}, amount long"
    )
    group_aggs = {"least": (F.min, F.col("amount")), "size": (F.sum, F.lit(1))}
    totals_df = running_totals(
        df, "position", {"sum": F.col("amount")}, group_by, group_aggs, window_rows=64
    )
    return collect_sorted(totals_df, "group", "position", "sum", "least", "size")


@pytest.mark.parametrize("name", ORDERING_CASES)
def test_running_totals_with_skewed_groups(spark, name):
    key_type, sort_keys = ORDERING_CASES[name]
    rows = [(None, sort_key, i % 7 + 1) for i, sort_key in enumerate(sort_keys)]
    rows += [(f"g{i % 40}", sort_key, i) for i, sort_key in enumerate(sort_keys)]
    actual = collect_running_totals(spark, rows, key_type, ["group"])
    assert len(actual) == len(rows)
    assert set(actual) == reference_running_totals(rows)


def test_running_totals_when_large_groups_exceed_max_listed_groups(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_LISTED_GROUPS", 2)
    rows = [(f"g{i % 4}", i * i, i) for i in range(400)] + [("small", 5, 5)]
    assert set(
        collect_running_totals(spark, rows, "long", ["group"])
    ) == reference_running_totals(rows)


def test_numbering_large_dataframe_avoids_single_partition(spark):
    df = spark.range(0, 30_000, 3)
    numbered_df = running_totals(df, "id", {"no": F.lit(1)}, window_rows=1000)
    per_partition_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("id != 3 * no"))
    )
    assert all(n_mismatches == 0 for _, n_mismatches in per_partition_df.collect())
    assert "hashpartitioning(_block" in get_physical_plan(numbered_df)


def test_number_rows_handles_empty_dataframe(spark):
    assert number_rows(spark.range(0), "id", "no").collect() == []

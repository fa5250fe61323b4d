"""Tests that value counts are exact regardless of partitioning."""

from pyspark.sql import functions as F

from tripmill.operators import quality
from tripmill.operators.subsets import Subsets
from tripmill.operators.summary import compute_frequencies


def test_rare_values_are_counted_in_bounded_partitions(spark, monkeypatch):
    name_expr = "CASE id % 5 WHEN 0 THEN 'common' WHEN 1 THEN NULL ELSE string(id % 5001) END AS name"
    df = spark.range(6000, numPartitions=1).selectExpr("id AS row_id", name_expr)
    ranges = Subsets.of_ranges([(0, None), (1000, 5500), (9, 3)])
    expected = compute_frequencies(df, ["name"], ranges)
    monkeypatch.setattr(quality, "COUNTS_PER_TASK", 5000)
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 100)
    assert compute_frequencies(df, ["name"], ranges) == expected
    counts_df = quality.value_counts(df, ["name"], subsets=ranges, n_rows=6000).filter(
        "subset = 0"
    )
    partition_sizes_df = (
        counts_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 500

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted
from tripmill.operators.joins import join_lookup, join_ranges, salt_hot_keys
from tripmill.runtime import create_small_dataframe


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 101) AS key")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_lookup_join_matches_inner_join_with_broadcast_or_shuffle(
    spark, skewed, broadcast_bytes
):
    lookup_df = spark.range(60).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(skewed, lookup_df, ["key"], "id", broadcast_bytes)
    assert collect_sorted(joined_df) == collect_sorted(skewed.join(lookup_df, "key"))


def test_salting_splits_hot_key_and_preserves_join_matches(spark, skewed):
    lookup_df = spark.range(101).selectExpr("id AS key")
    salted_df, replicated_df = salt_hot_keys(
        skewed, lookup_df, ["key"], "id", rows_per_task=100
    )
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 150
    assert collect_sorted(
        salted_df.join(replicated_df, ["key", "salt"]), "id", "key"
    ) == collect_sorted(skewed)


def test_range_join_handles_overlapping_and_multi_block_ranges(spark):
    n_rows = 2_200_000
    spans = [(0, 1), *[(1023, 1025)] * 2500, (5, n_rows), (n_rows - 1, n_rows + 99)]
    ranges = [(i, "file", *span) for i, span in enumerate(spans)] + [
        (9, "other", 0, 10)
    ]
    joined_df = join_ranges(
        spark.range(n_rows).withColumn("path", F.lit("file")),
        create_small_dataframe(
            spark, ranges, "no int, path string, start long, stop long"
        ),
        ["path"],
        position="id",
        start="start",
        end="stop",
        spread_by="no",
    )
    totals_df = joined_df.groupBy("no").agg(
        F.count("*").alias("n"), F.sum("id").alias("total")
    )
    expected_ids = [range(start, min(stop, n_rows)) for start, stop in spans]
    assert collect_sorted(totals_df) == [
        (i, len(ids), sum(ids)) for i, ids in enumerate(expected_ids)
    ]

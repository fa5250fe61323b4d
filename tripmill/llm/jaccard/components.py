"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.groups import with_group_aggregates
from tripmill.runtime import stage_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. The root is the component's smallest node.

    ``edges_df`` has two ID columns. Self-loops, duplicates and edges with a null endpoint are
    ignored. Each step is staged to the shared directory, and no step shuffles all neighbours of a
    high-degree node into one partition.
    """
    id_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("other")
    )
    edges_df = stage_as_parquet(edges_df.filter("node != other").distinct())
    while True:
        edges_df = stage_as_parquet(_large_star(edges_df))
        if edges_df.filter("NOT settled").isEmpty():
            return edges_df.select("node", F.col("other").alias("root"))
        edges_df = stage_as_parquet(_small_star(edges_df.drop("settled")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    All edges are ``settled`` at convergence, when each node is a root or adjacent only to its root.
    """
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    neighbours_df = with_group_aggregates(
        bidirectional_df, ["node"], "other", lowest=F.min("other"), degree=F.count("*")
    )
    is_converged = (F.col("lowest") > F.col("node")) | (F.col("degree") == 1)
    # Re-emit an unconverged node's minimum edge so it is detected even without larger neighbours.
    is_unconverged_min_edge = ~is_converged & (F.col("other") == F.col("lowest"))
    return neighbours_df.filter(
        (F.col("other") > F.col("node")) | is_unconverged_min_edge
    ).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "lowest").alias("other"),
        is_converged.alias("settled"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(
        edges_df, ["node"], "other", lowest=F.min("other")
    )
    star_edges_df = neighbours_df.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
    return star_edges_df.distinct()

"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from formulint.operators.joins import skew_aware_join
from formulint.runtime import checkpoint


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its smallest reachable node.

    The smallest node of each component is omitted from the result.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Paths shrink by a constant factor in
    each iteration, and the edge list never grows.
    """
    node_cols = df.columns
    edges = _normalize_edges(
        df.select(greatest(*node_cols), least(*node_cols)).toDF("high", "low")
    )
    while not _is_star_forest(edges):
        edges = _normalize_edges(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter(col("high") != col("low")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    The centre of a large star is a hot key, so this join is salted.
    """
    endpoints_df = edges.selectExpr(
        "stack(2, high, low, 0, low, low, 1) AS (low, neighbour, larger)"
    )
    nodes_df = endpoints_df.groupBy("low").agg(
        F.min("neighbour").alias("smallest"), F.sum("larger").alias("group_size")
    )
    joined_df = skew_aware_join(edges, nodes_df.filter("group_size > 0"), ["low"])
    return joined_df.select("high", col("smallest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = col("high")
    low = col("low")
    smallest = col("smallest")
    joined_df = edges.join(
        edges.groupBy(high).agg(F.min(low).alias("smallest")), "high"
    )
    new_high = when(low == smallest, high).otherwise(low)
    return joined_df.select(new_high.alias("high"), smallest.alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every component is a star: each node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        bool_or("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return nodes_df.filter("is_leaf AND n > 1").isEmpty()

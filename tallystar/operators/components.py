"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never increases,
a path converges in a logarithmic number of steps, and neighbours are only ever aggregated to their minimum,
so the adjacency list of a high-degree node never has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.combine import join_lookup
from tallystar.runtime import materialize


def build_group_edges(
    memberships: DataFrame, node_col: str, group_keys: Sequence[str]
) -> DataFrame:
    """Connect each group with an edge from every other member (``high``) to its minimum node (``low``)."""
    min_nodes = memberships.groupBy(*group_keys).agg(
        F.min(node_col).alias("low"), F.count("*").alias("_members")
    )
    joined_df = join_lookup(
        memberships, min_nodes.filter("_members > 1"), group_keys, "inner"
    )
    return (
        joined_df.select(F.col(node_col).alias("high"), "low")
        .filter("high <> low")
        .distinct()
    )


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum node in each row's connected component."""
    edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    labelled_df = df.join(edges.withColumnRenamed("high", node_col), node_col, "left")
    return labelled_df.withColumn("component", F.coalesce("low", node_col)).drop("low")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.select(
        "high", F.coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges, _get_min_neighbours(edges), ["high"], "inner")
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high AND degree > 1").isEmpty()

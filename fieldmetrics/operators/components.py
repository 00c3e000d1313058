"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (SoCC 2014). Paths shorten geometrically, the
edge count never grows, and no step collects a node's adjacency list in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.operators.joins import lookup_join, with_group_aggregate
from fieldmetrics.storage import checkpoint, materialize_with_cleanup


def link_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build ``(node, root)`` edges from each node to the minimum node with the same key.

    A key shared by n nodes produces n - 1 edges, with the same connectivity as all pairwise edges.
    """
    roots_df = df.groupBy(key_col).agg(
        F.min(node_col).alias("root"), F.count("*").alias("members")
    )
    joined_df = lookup_join(df, roots_df.filter(F.col("members") > 1), [key_col])
    return joined_df.filter(F.col("root") < F.col(node_col)).select(
        F.col(node_col).alias("node"), "root"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, root)`` edges to the minimum node of its connected component.

    The minimum node itself and isolated nodes have no output row.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_to_stars(edges)
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    endpoint_cols = ("node", "root")
    edges = checkpoint(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter(F.col("root") < F.col("node"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints_df = edges.unpivot([], ["node", "root"], "role", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count_if(F.col("role") == "node").alias("roots"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    bidirectional_edges = edges.toDF("centre", "neighbour").union(
        edges.select("root", "node")
    )
    return (
        _with_min_neighbour(bidirectional_edges)
        .filter(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"), F.least("lowest", "centre").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    is_min_neighbour = F.col("neighbour") == F.col("lowest")
    node = F.when(is_min_neighbour, F.col("centre")).otherwise(F.col("neighbour"))
    return (
        _with_min_neighbour(edges.toDF("centre", "neighbour"))
        .select(node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "lowest", F.min, F.col("neighbour"), ["centre"], spread_by="neighbour"
    )

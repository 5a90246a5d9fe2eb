"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.frames import materialize_small
from postloom.operators.joins import join_skewed_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-isolated node in ``edges``, which has two long columns.

    ``root`` is the minimum node ID in the component. The edge count never grows, and a path of n
    nodes converges in about log n steps. Each step is materialized, so losing an executor only
    requires recomputing the current step.
    """
    pairs = edges.toDF("a", "b").filter("a <> b")
    edges = materialize_small(
        pairs.select(
            F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
        ).distinct()
    )
    while True:
        forward_edges = edges.selectExpr("low AS node", "high AS neighbour")
        reverse_edges = edges.selectExpr("high AS node", "low AS neighbour")
        nodes = _find_min_neighbors(forward_edges.union(reverse_edges))
        # Converged once the graph is a star forest: each non-root node's only edge is to its root.
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return nodes.select("node", F.col("least").alias("root"))
        edges = _small_star(_large_star(forward_edges, nodes))


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    min_node = F.min(F.least("node", "neighbour")).alias("least")
    return materialize_small(
        edges.groupBy("node").agg(min_node, F.count("*").alias("degree"))
    )


def _large_star(forward_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and all its neighbors."""
    joined = join_skewed_lookup(forward_edges, nodes, ["node"], "degree")
    return materialize_small(
        joined.selectExpr("least AS low", "neighbour AS high").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    reverse_edges = edges.selectExpr("high AS node", "low AS neighbour")
    joined = join_skewed_lookup(
        reverse_edges, _find_min_neighbors(reverse_edges), ["node"], "degree"
    )
    high_expr = "IF(neighbour = least, node, neighbour) AS high"
    return materialize_small(joined.selectExpr("least AS low", high_expr).distinct())

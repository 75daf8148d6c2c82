"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tallyrank.operators.skew import join_lookup
from tallyrank.sources.scratch import materialize, materialize_with_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of any orderable type. Each iteration hooks every node to its smallest
    neighbour, shortcuts to that neighbour's parent, and moves the node's other edges to these
    parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components",
    2019). A path of n nodes converges in about log n iterations, and a node's edges are never
    collected into a single task.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("parent"),
    ]
    while True:
        directed_edges = materialize(
            edges.select(*endpoints).filter("node != parent").distinct()
        )
        # Converged when every component is a star: no node with a parent has any other edge.
        unconverged = materialize_with_size(
            directed_edges.union(directed_edges.selectExpr("parent", "NULL"))
            .groupBy("node")
            .agg(expr("min(parent) AS lowest"), expr("count(*) AS links"))
            .filter("lowest IS NOT NULL AND links > 1")
            .drop("links")
        )
        if unconverged.rows == 0:
            return directed_edges.withColumnRenamed("parent", "root")
        parents = unconverged.bounding(unconverged.frame.toDF("parent", "grandparent"))
        with_grandparent = join_lookup(directed_edges, parents, ["parent"], "left")
        edges = (
            join_lookup(with_grandparent, unconverged, ["node"], "left")
            .selectExpr(
                "IF(lowest != parent, lowest, node)", "coalesce(grandparent, parent)"
            )
            .toDF(*edges.columns)
        )

"""Distributed connected components for graphs too large for one task.

Each iteration relinks edge endpoints to their minimum neighbours, as in Liu and Tarjan, "Simple
Concurrent Labeling Algorithms for Connected Components" (SOSA 2019), so even long chains converge
quickly. An iteration is a partial aggregation and two joins of checkpointed tables, whose skewed
partitions adaptive query execution can split, so no task has to hold all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from flowforest.runtime import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has two non-null columns, the endpoints of undirected edges.
    """
    current_edges = edges.toDF("one", "other").withColumn("moved", lit(True))
    while True:
        canonical_edges = checkpoint(
            current_edges.filter("one != other")
            .groupBy(
                greatest("one", "other").alias("node"),
                least("one", "other").alias("root"),
            )
            .agg(F.max("moved").alias("moved"))
        )
        if not canonical_edges.select(F.max("moved")).first()[0]:
            return canonical_edges.drop("moved")
        current_edges = _relink_to_min_neighbour(canonical_edges)


def _relink_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Shortcut each node past its minimum neighbour and move the node's other edges to that neighbour."""
    min_neighbours = checkpoint(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    return (
        edges.join(min_neighbours, "node")
        .join(min_neighbours.toDF("root", "onward"), "root", "left")
        .selectExpr(
            "IF(root = lowest, node, lowest) AS one",
            "coalesce(onward, root) AS other",
            "root != lowest OR onward IS NOT NULL AS moved",
        )
    )

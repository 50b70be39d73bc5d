"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.work_tables import written


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of every node to the least node among them and itself.

    With ``larger`` only neighbours above the node move, otherwise only those
    below it.  The least neighbour is aggregated and written first, so Spark
    can split the join for nodes with very many neighbours.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
    # Here "high" is the node and "low" its neighbour.
    least = written(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "least-neighbours"
    ).withColumn("least", F.least("node", "least"))
    joined = edges.join(least, F.col("high") == F.col("node"))
    if larger:
        moved = joined.filter(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.filter(F.col("low") != F.col("least")).select(
            F.col("low").alias("high"), F.col("least").alias("low")
        ).unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.filter(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node with an edge; the component is its least node.

    ``edges`` has the columns ``high`` and ``low`` with ``high > low``.  Large-
    and small-star steps alternate until every node hangs on its component; the
    number of steps grows with the logarithm of the graph.
    """
    edges = written(edges.distinct(), "component-edges")
    while True:
        step = written(_towards_least(_towards_least(edges, larger=True), larger=False), "component-edges")
        if step.exceptAll(edges).isEmpty() and edges.exceptAll(step).isEmpty():
            return step.select(F.col("high").alias("node"), F.col("low").alias("component"))
        edges = step

"""Connected components of an undirected graph given as edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-attach neighbours to the smallest node around each node.

    ``larger_only`` moves each node's larger neighbours, read from both
    directions; otherwise each node's smaller neighbours and the node itself
    move, read from the edges as they are (``a > b``).
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    if larger_only:
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge; ``root`` is the smallest node of its component.

    ``edges`` has two long columns ``a`` and ``b``; loops, repeats and both
    directions are allowed, rows with a null are ignored. Neighbours are moved
    to the local minimum in alternating steps until every component is a star
    around its smallest node, which takes a number of passes logarithmic in
    the component's diameter. A node's neighbours are never gathered: minima
    are pre-aggregated and joins on a hub's id can be split.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_toward_minimum(_toward_minimum(edges, True), False))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)

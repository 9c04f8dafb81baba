"""Connected components of a large edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.settings import materialize


def _to_smallest(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    all_neighbours: read every edge from both ends and move only larger neighbours; else each node
    moves itself and its smaller neighbours. Either keeps the components as they are.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if all_neighbours else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if all_neighbours:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for every node of edges (a, b).

    Edges are undirected; nulls and loops are left out. Minima are combined before each shuffle and
    joined back to the edges, so that a node with very many neighbours is split like any skewed join
    key. The number of passes grows with the logarithm of the largest component.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        edges = _to_smallest(_to_smallest(edges, True), False)

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from headway.llm.shared import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Moves edges to the smallest neighbour of each node.

    ``larger``: a node hands its larger neighbours to the smallest one it knows;
    otherwise it hands over itself and its smaller neighbours.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of ``edges`` (a, b) with the smallest node of its component.

    Alternates two star operations until the edges stop changing; each leaves one
    edge for each node at most per known root, so the work stays near the number of
    edges and no component is ever gathered in one place. Returns (node, component);
    nodes without an edge to another node are not in the result.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.select("a", "b").where("a <> b").distinct())
    before = state(edges)
    while before[0]:
        edges = stored(_star(_star(edges, larger=True), larger=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

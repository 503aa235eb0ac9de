"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetpay.llm.storage import stored


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each node's neighbours to the least node around it.  With
    ``larger_only`` all neighbours are seen and the larger ones rewired;
    otherwise only the smaller ones, and the node itself is rewired too."""
    if larger_only:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = near.join(least, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v")))
    return moved.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``u``, ``v``,
    both bigint); ``component`` is the least node that links reach.

    Every pass rewires edges toward least nodes until each component is a star
    around its least node, which takes a number of passes logarithmic in the
    size of the largest component.  Each pass aggregates before it joins, so a
    node with very many edges is combined on the map side and split by
    adaptive execution.  Self-links give a component of one; null ends are
    ignored; an empty table gives an empty table.
    """
    edges = edges.select("u", "v").where("u is not null and v is not null")
    alone = edges.where("u = v").select(F.col("u").alias("node"))
    stars = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        stars = stored(stars, "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        stars = _toward_least(_toward_least(stars, larger_only=True), larger_only=False)
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    own = alone.select("node", F.col("node").alias("component"))
    return nodes.unionByName(roots).unionByName(own).groupBy("node").agg(F.min("component").alias("component"))

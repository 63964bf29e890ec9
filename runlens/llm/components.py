"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm import tables


def _to_lowest(edges: DataFrame, larger: bool) -> DataFrame:
    """Every node's neighbours (the ``larger`` ones, or the smaller ones and the
    node itself) linked to the lowest of its neighbourhood instead."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    if larger:
        lowest = lowest.select("u", F.least("u", "low").alias("low"))
        moved = edges.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(lowest.select("u", F.col("low").alias("v")))
    return moved.filter("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) but the lowest of a component:
    doc_id and component_id, the lowest node that can be reached.

    Alternating star operations: all neighbours of a node are linked to the
    lowest one, first the larger and then the smaller ones, until every
    component is a star. The number of links never grows, and the rounds grow
    with the logarithm of the longest path. Links of a node to itself, repeated
    links and null ends count for nothing."""
    edges = tables.stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .filter("a is not null and b is not null and a != b").distinct(), "links")
    mark = lambda x: tuple(x.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    before, now = None, mark(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # written in between, as the second operation reads the result of the first several times
        to_larger = tables.stored(_to_lowest(both, larger=True), "links")
        edges = tables.stored(_to_lowest(to_larger, larger=False), "links")
        before, now = now, mark(edges)
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))

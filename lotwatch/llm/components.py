"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.staging import materialize


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Re-link neighbours to the smallest node around them.

    Both ways, a node's larger neighbours move to its smallest neighbour; else
    the node and its smaller neighbours do. Minima are combined before the
    shuffle and joined back, so no node's neighbours meet in one record.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    if both_ways:
        low = low.select("a", F.least("a", "low").alias("low"))
    moved = links.join(low, "a")
    if both_ways:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats, nulls and
    self-links don't matter. Returns ``node`` and ``root``; nodes without links
    to others are absent. Alternating star operations need a number of rounds
    that grows with the logarithm of the largest component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = materialize(_star(_star(links, True), False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

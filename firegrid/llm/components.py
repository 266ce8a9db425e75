"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.llm.storage import stored


def to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the smallest of them all.

    With ``larger_only``, only neighbours above the node are moved; else only those below.
    ``links`` holds each link once, as ``node`` and a smaller ``to``.
    """
    both = links.union(links.select("to", "node")) if larger_only else links
    smallest = both.groupBy("node").agg(F.min("to").alias("least")).select(
        F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    around = both.join(smallest, both["node"] == smallest["centre"])
    moved = around.where(F.col("to") > F.col("node")) if larger_only else around
    moved = moved.select(F.col("to").alias("node"), F.col("least").alias("to"))
    if not larger_only:
        moved = moved.union(smallest.select(F.col("centre").alias("node"), F.col("least").alias("to")))
    return moved.where(F.col("node") != F.col("to")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached.

    That smallest node itself gets no row, nor does a node without links.

    ``links`` has two columns of numbers. Rounds of large and small stars move all links of a
    component to its smallest node; their number grows with the logarithm of its size. A node
    with very many links is a plain join key here: no list of its neighbours is made.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                   .where(F.col("node") != F.col("to")).distinct(), "components")
    before = None
    while True:
        # The links are settled when a round changes neither their number nor their hashes.
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component"))
        before = state
        links = stored(to_smallest(to_smallest(links, True), False), "components")

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.session import scratch_path
from firegrid.sources.folders import delete_folder

# Functions of this module that run in Python workers are sent along with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: So many links take a few megabytes, and less time in one task than a round over all tasks.
FEW_LINKS = 500_000


def connected_components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """``node`` and ``component``, a value that all nodes linked directly or through others share.

    ``links`` has two columns of whole numbers, in either direction. Nodes without links get no row.
    In each round, every node merges into the one with the smallest hash among itself and its
    neighbours, and links between merged nodes are kept once. At least a third of the nodes go each
    time on average, so the rounds together cost little more than the first, however long a chain
    is. Neighbours are only ever reduced to the smallest, so a node with very many links is never
    gathered in one task. Hashes of single numbers never coincide; they are the next round's nodes.
    Once no more than ``few`` links are left, one task puts them together without further rounds.
    """
    spark = links.sparkSession
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links, path = written(_distinct_links(links.select(a.alias("a"), b.alias("b"))))
    merged = []
    while left := links.count():
        if left <= few:
            merged.append(written(links.groupBy().applyInArrow(_put_together, "node long, into long"))[0])
            break
        hashed = [F.xxhash64(F.lit(len(merged)), c).alias(c) for c in ("a", "b")]
        both = links.select(F.col("a").alias("node"), *hashed).union(links.select("b", *hashed))
        into, _ = written(both.groupBy("node").agg(F.min(F.least("a", "b")).alias("into")))
        merged.append(into)
        for end in ("a", "b"):
            links = links.join(into.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        old, (links, path) = path, written(_distinct_links(links))
        delete_folder(spark, old)
    if not merged:
        return links.select(F.col("a").alias("node"), F.struct(F.lit(0).alias("round"), F.col("b").alias("node")).alias("component"))
    found = None
    for step in reversed(range(len(merged))):
        own = F.struct(F.lit(step).alias("round"), F.col("into").alias("node"))
        found = merged[step].select("node", own.alias("component")) if found is None else merged[step].join(
            found.withColumnRenamed("node", "into"), "into", "left").select("node", F.coalesce("component", own).alias("component"))
    return found


def _put_together(links: pa.Table) -> pa.Table:
    nodes, ends = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    return pa.table({"node": nodes, "into": nodes[smallest_linked(len(nodes), *np.split(ends, 2))]})


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the numbers below ``n`` the smallest that the links from ``a`` to ``b`` join it with."""
    found = np.arange(n)
    while True:
        a, b = found[a], found[b]
        apart = a != b
        if not apart.any():
            return found
        a, b = a[apart], b[apart]
        np.minimum.at(found, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(found, further := found[found]):
            found = further


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def written(df: DataFrame, name: str = "components") -> tuple[DataFrame, str]:
    """``df`` as Parquet below the checkpoint folder, and its path."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path

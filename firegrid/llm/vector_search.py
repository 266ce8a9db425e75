"""Nearest vectors by inner product, searched by one-bit codes of rotated vectors.

A random rotation spreads each vector's length over all dimensions; the signs that remain are
its code, one bit for each. With the vector's norm and the cosine between it and its code, an
inner product with a query follows from the bits alone, within an error that is bounded with
high probability. Only vectors whose upper bound reaches the best lower bounds are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firegrid.llm.storage import stored

#: Vectors and queries that a task compares at once.
VECTORS, QUERIES = 8192, 1024
#: Width of the error bounds in standard deviations of the estimate.
WIDTH = 3.0


def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    return np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]


def usable(embedding: Column) -> Column:
    """Whether a vector takes part: finite in all components, and not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def coded(vectors: DataFrame, size: int) -> DataFrame:
    """The index: each vector with its packed ``bits``, its ``norm`` and its ``cosine`` with the code."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.array(batch["embedding"].flatten(), np.float64).reshape(-1, size)
            scale = np.abs(values).max(axis=1)  # squares of very large numbers would overflow
            turned = values / scale[:, None] @ turn
            norm = np.linalg.norm(values / scale[:, None], axis=1)
            bits = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "embedding": batch["embedding"], "bits": pa.array([b.tobytes() for b in bits], pa.binary()),
                "norm": norm * scale, "cosine": np.abs(turned).sum(axis=1) / norm / np.sqrt(size)})

    return vectors.mapInArrow(encode, "vec_id long, embedding array<double>, bits binary, norm double, cosine double")


def best_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, size: int, nearest: int) -> pd.DataFrame:
    """Each query's nearest vectors of one block, by codes first and exactly among those that can win."""
    found = []
    if len(queries) and len(vectors):
        asked, values = np.stack(queries["embedding"]), np.stack(vectors["embedding"])
        ids = vectors["vec_id"].to_numpy()
        packed = np.frombuffer(b"".join(vectors["bits"]), np.uint8).reshape(len(vectors), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        norm, cosine = vectors["norm"].to_numpy(), vectors["cosine"].to_numpy()
        # Bounds are for queries of length 1, whose nearest vectors are the same.
        units = asked / np.abs(asked).max(axis=1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        estimate = ((units @ rotation(size)).astype(np.float32) @ signs.T) * (norm / cosine / np.sqrt(size))
        error = WIDTH * norm * np.sqrt(np.maximum(1 - cosine ** 2, 0)) / cosine / np.sqrt(max(size - 1, 1))
        for row, query in enumerate(queries["vec_id"]):
            others = ids != query
            low, high = estimate[row] - error, estimate[row] + error
            low = low[others]
            bar = np.partition(low, -nearest)[-nearest] if len(low) > nearest else -np.inf
            chosen = np.flatnonzero(others & (high >= bar))
            # Row by row, so that equal vectors get equal scores wherever they stand.
            score = (values[chosen] * asked[row]).sum(axis=1)
            best = np.lexsort((ids[chosen], -score))[:nearest]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(embeddings: DataFrame, query: Column, nearest: int = 20) -> DataFrame:
    """The ``nearest`` vectors with the largest inner products for each row where ``query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product in
    double precision. A vector is no candidate for itself. Ties go to the smaller ``vec_id``.

    Queries and vectors meet in blocks of bounded size. Each block of codes and vectors is sent
    once for each block of queries.

    Odd input: vectors that are null, zero, or hold a null or non-finite component take no part,
    nor do rows without a ``vec_id`` or with another number of components than most rows.
    Repeated rows are candidates each for itself, but not for their own id. An empty table gives
    an empty result, and other columns are ignored.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    index = stored(coded(rows.where(F.size("embedding") == size), size), "vector-index")
    asked = index.where(query).select("vec_id", "embedding").distinct()
    blocks, parts = ceil(count / VECTORS) or 1, ceil(asked.count() / QUERIES) or 1

    def numbered(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Deal rows out to ``n`` blocks, and copy them for each of the ``m`` blocks that they meet."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(left, right, size, nearest)

    left = numbered(asked, "part", parts, "block", blocks).groupBy("part", "block")
    right = numbered(index, "block", blocks, "part", parts).groupBy("part", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")

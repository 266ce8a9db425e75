"""The best documents for each of a set of query texts, ranked by the terms they share.

Rare terms count more, repeated terms count ever less, and terms of long documents count less.
For each query, documents are grouped by the mask of query terms that they have. All documents
of a mask share an upper limit to their score, so masks are evaluated from the highest limit
down until no further mask can reach the best documents found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firegrid.llm.storage import stored
from firegrid.llm.words import WordHasher

#: Queries are searched in blocks of about this many bytes, each held by the driver and every task.
BLOCK = 16_000_000
#: Terms of a query that one step of grouping looks at.
MASK_BITS = 40
#: How much longer documents count against a term, in percent.
LENGTH_SHARE = 75
#: Stands for a missing document id, so that it comes after all others.
NO_ID = np.iinfo(np.int64).max
NOTHING = np.zeros(0, np.int64)


def letters_and_digits() -> np.ndarray:
    """Terms as runs of ASCII letters, digits and all characters beyond ASCII."""
    inside = np.zeros(256, bool)
    inside[48:58] = inside[65:91] = inside[97:123] = inside[128:] = True
    return inside


class Queries:
    """The terms of some query texts, numbered by their place in a sorted vocabulary."""

    def __init__(self, texts: list[str]):
        hasher = WordHasher(letters_and_digits())
        hashes = [hasher.hashes(*hasher.split(text)) for text in texts]
        # The largest number ends the vocabulary, so that every hash finds a place in it.
        self.vocabulary = np.unique(np.concatenate([np.array([2 ** 64 - 1], np.uint64), *hashes]))
        #: For each text, its distinct terms and how often it has each.
        self.terms = [np.unique(np.searchsorted(self.vocabulary, h), return_counts=True) for h in hashes]


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms with repeats), and the ``terms`` in the vocabulary with ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(letters_and_digits())
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                hashes = hasher.hashes(*hasher.split(text.as_py() or ""))
                at = np.searchsorted(vocabulary, hashes)
                found, uses = np.unique(at[vocabulary[at] == hashes], return_counts=True)
                sizes.append(len(hashes))
                terms.append(found)
                counts.append(uses)
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, np.concatenate(terms, dtype=np.int32, casting="same_kind")),
                "counts": pa.ListArray.from_arrays(ends, np.concatenate(counts, dtype=np.int32, casting="same_kind"))})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def term_weights(found: DataFrame, size: int, n_docs: int) -> np.ndarray:
    """Weight of each term of the vocabulary by how many documents have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(used, pa.int32()), "docs": pa.array(total[used], pa.int64())})

    weights = np.zeros(size, np.int64)
    for row in found.select("terms").mapInArrow(count, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        weights[row["term"]] = floor(1000 * log((2 * n_docs + 2) / (2 * row["docs"] + 1)))
    return weights


class Batch:
    """Postings of some documents by term, each with what it adds to a document's score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        n, self.rows = batch["n"].to_numpy(), len(batch)
        terms, uses = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        row = np.repeat(np.arange(self.rows), np.diff(batch["terms"].offsets))
        long = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms
        points = weights[terms] * (1_000_000_000 * uses // (1000 * uses + 8 * long[row]))
        order = np.argsort(terms * self.rows + row)
        self.keys, self.row, self.points = (terms * self.rows + row)[order], row[order], points[order]
        self.start = np.searchsorted(self.keys, np.arange(len(weights) + 1) * self.rows)
        self.most = np.zeros(len(weights), np.int64)
        used = np.flatnonzero(np.diff(self.start))
        if used.size:
            self.most[used] = np.maximum.reduceat(self.points, self.start[used])

    def scores(self, rows: np.ndarray, terms: np.ndarray, uses: np.ndarray) -> np.ndarray:
        wanted = terms[:, None] * self.rows + rows
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (np.where(self.keys[at] == wanted, self.points[at], 0) * uses[:, None]).sum(0)

    def masks(self, terms: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's group by the terms that it has, and the highest score in each group."""
        group, limit = np.zeros(self.rows, np.int64), np.zeros(self.rows, np.int64)
        for start in range(0, len(terms), MASK_BITS):
            mask = group << MASK_BITS
            for bit, place in enumerate(range(start, min(start + MASK_BITS, len(terms)))):
                rows = self.row[self.start[terms[place]]:self.start[terms[place] + 1]]
                mask[rows] |= 1 << bit
                limit[rows] += most[place]
            _, first, group = np.unique(mask, return_index=True, return_inverse=True)
        return group, limit[first]

    def search(self, terms: np.ndarray, uses: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents that can be among the best ``top`` and have ``least`` points."""
        most = self.most[terms] * uses
        rows, scores = NOTHING, NOTHING
        if most.sum() < least:
            return rows, scores
        group, limits = self.masks(terms, most)
        fitting = np.flatnonzero(limits[group] >= least)
        fitting = fitting[np.argsort(-limits[group[fitting]], kind="stable")]
        limits, done, step = limits[group[fitting]], 0, 4 * top
        while done < len(fitting) and limits[done] >= least:
            # Whole masks at a time, more of them as the search goes on.
            end = np.searchsorted(-limits, -limits[min(done + step, len(fitting)) - 1], "right")
            rows = np.r_[rows, fitting[done:end]]
            scores = np.r_[scores, self.scores(fitting[done:end], terms, uses)]
            if len(scores) >= top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            done, step = end, 2 * step
        return rows[scores >= least], scores[scores >= least]


def search_block(docs: DataFrame, items: list[tuple[int | None, str]], top: int) -> DataFrame:
    """Best documents for some queries within each task: ``item``, ``item_id``, ``doc_id``, ``score``."""
    queries = Queries([text for _, text in items])
    found = stored(postings(docs, queries.vocabulary), "search-postings")
    n_docs, n_terms = found.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = term_weights(found, len(queries.vocabulary), n_docs)
    terms_of = queries.terms

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(NOTHING, NOTHING) for _ in terms_of]
        for batch in batches:
            part, ids = Batch(batch, weights, n_docs, n_terms), batch["doc_id"].fill_null(NO_ID).to_numpy()
            for item, (terms, uses) in enumerate(terms_of):
                old_ids, old_scores = best[item]
                rows, scores = part.search(terms, uses, top, max(1, old_scores[-1]) if len(old_ids) == top else 1)
                all_ids, all_scores = np.r_[old_ids, ids[rows]], np.r_[old_scores, scores]
                order = np.lexsort((all_ids, -all_scores))[:top]
                best[item] = all_ids[order], all_scores[order]
        ids, scores = (np.concatenate([NOTHING, *(found[i] for found in best)]) for i in (0, 1))
        item = np.repeat(np.arange(len(best)), [len(found[0]) for found in best])
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(item, pa.int32()), "item_id": pa.array([items[i][0] for i in item], pa.int64()),
            "doc_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    return found.where("size(terms) > 0").mapInArrow(search, "item int, item_id long, doc_id long, score long")


def best_of(found: DataFrame, group: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query text.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores are ranked by ``doc_id``.
    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case, and are
    told apart by 64-bit hashes. A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for
    N documents with terms, df of which have it. All further numbers are whole.

    Queries are searched in blocks of bounded size, each against all documents.

    Odd input: null texts have no terms, and queries without terms get no rows. Repeated document
    rows are ranked each for itself, and a null ``doc_id`` after all others of its score. Repeated
    rows of one query count once; different texts with one ``item_id`` are ranked apart. Empty
    tables give an empty result, and other columns are ignored.
    """
    texts = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    found = []
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = search_block(docs, [tuple(row) for row in own], top)
        found.append(part.withColumn("block", F.lit(block)))
    # Each task's best are reduced within groups of tasks first, so no task gets those of all.
    both = reduce(DataFrame.union, found).withColumn("group", F.spark_partition_id() % 64)
    best = best_of(best_of(both, ["block", "item", "group"], top), ["block", "item"], top)
    return best.select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")

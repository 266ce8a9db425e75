"""Severity of toxic language by ordinal regression.

A cumulative-link model gives each text the probability of exceeding each severity grade. All
thresholds between grades share one set of term weights, so more toxic terms can only raise
all of these probabilities together. Their sum is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.llm.storage import stored
from firegrid.llm.words import WordHasher, letters

#: Besides whole words, their first bytes are terms, which catches inflected forms.
PREFIXES = (4, 5, 6)
#: A text counts as toxic from this probability on: clean texts stay far below it.
LIKELY = 0.3


def terms(hasher: WordHasher, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of a text in order, and how often each occurs."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts, ends, sums = hasher.split(text)
    found = [hasher.hashes(starts, ends, sums)]
    for size in PREFIXES:
        longer = starts[ends - starts > size]
        found.append(hasher.hashes(longer, longer + size, sums) ^ np.uint64(size))
    return np.unique(np.concatenate(found).view(np.int64), return_counts=True)


def amount(times: np.ndarray) -> np.ndarray:
    """What a term adds by how often it occurs: most of it comes with the first time."""
    return 1 + np.log(times)


def text_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(letters())
    for batch in batches:
        found = [terms(hasher, text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "toxic": batch["toxic"], "terms": pa.array([t for t, _ in found], pa.list_(pa.int64())),
            "times": pa.array([n for _, n in found], pa.list_(pa.int64()))})


@dataclass(frozen=True)
class SeverityModel:
    """Weights of terms, sorted by hash, and the thresholds between grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def strength(self, found: np.ndarray, times: np.ndarray) -> float:
        """The weighted sum that all thresholds are compared with."""
        if not len(self.terms):
            return 0.0
        place = np.searchsorted(self.terms, found).clip(max=len(self.terms) - 1)
        known = self.terms[place] == found
        return float(self.weights[place[known]] @ amount(times[known]))

    def exceeding(self, strengths: np.ndarray) -> np.ndarray:
        """For each strength, the probability of exceeding each grade but the highest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(strengths)[:, None], -50, 50)))

    def severity(self, text: Column) -> Column:
        """Struct of ``severity``, the expected grade, and ``toxic``, the probability of any grade above 0."""
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            hasher = WordHasher(letters())
            for batch in batches:
                above = self.exceeding(np.array([self.strength(*terms(hasher, t)) for t in batch]))
                yield pd.DataFrame({"severity": above.sum(axis=1), "toxic": above[:, 0]})

        score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
        return F.pandas_udf(score, "severity double, toxic double")(text)


def fitted(counts: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05,
           penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely cumulative-link model.

    ``counts`` has a row of term strengths for each text. Thresholds stay in order since only
    the first is free and the others add positive gaps. Weights stay positive: a term can
    speak for toxic language, but none excuses it.
    """
    levels = int(grades.max(initial=1))
    free = np.r_[np.zeros(counts.shape[1]), 2.0, np.zeros(levels - 1)]
    mean, square = np.zeros_like(free), np.zeros_like(free)
    above = grades[:, None] > np.arange(levels)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = free[:counts.shape[1]], np.exp(free[counts.shape[1] + 1:])
        thresholds = np.cumsum(np.r_[free[counts.shape[1]], gaps])
        p = 1 / (1 + np.exp(np.clip(thresholds - (counts @ weights)[:, None], -50, 50)))
        # A grade's probability is the difference of two neighbouring exceedances.
        bounded = np.c_[np.ones(len(p)), p, np.zeros(len(p))]
        likely = np.maximum(bounded[rows, grades] - bounded[rows, grades + 1], 1e-9)
        slope = p * (1 - p)
        pull = (np.where(np.arange(levels) == grades[:, None] - 1, slope, 0)
                - np.where(np.arange(levels) == grades[:, None], slope, 0)) / likely[:, None]
        to_thresholds = pull.mean(axis=0)
        gradient = np.r_[-(counts.T @ pull.sum(axis=1)) / len(p) + penalty * weights, to_thresholds.sum(),
                         np.cumsum(to_thresholds[::-1])[::-1][1:] * gaps]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        free = free - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        free[:counts.shape[1]] = free[:counts.shape[1]].clip(min=0)
    gaps = np.exp(free[counts.shape[1] + 1:])
    return free[:counts.shape[1]], np.cumsum(np.r_[free[counts.shape[1]], gaps])


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, most_terms: int = 1_000,
                 grades: int = 3) -> SeverityModel:
    """Fit the model on at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Terms that toxic documents hold more
    often than chance explains are candidates, the ``most_terms`` clearest of them. As the
    labels have no severities, toxic documents are graded from 1 to ``grades`` by how much of
    those terms they hold. Rows without an id or a label take no part. Without examples that
    tell toxic from clean, the model calls nothing toxic.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample's size is bounded, so its ids can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    found = stored(texts.mapInArrow(text_terms, "toxic int, terms array<long>, times array<long>"), "toxicity-sample")
    sizes = {row["toxic"]: row["count"] for row in found.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    unknown = SeverityModel(np.empty(0, np.int64), np.empty(0), np.full(grades, 10.0))
    if not clean or not toxic:
        return unknown
    share = toxic / (clean + toxic)
    held = found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n"))
    surprise = (F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    picked = held.where("hits >= 3").withColumn("surprise", surprise).where("surprise > 5") \
        .orderBy(F.desc("surprise"), "term").limit(most_terms)
    names = np.sort(np.array([row["term"] for row in picked.collect()], np.int64))
    if not len(names):
        return unknown
    rows = found.select("toxic", F.filter(F.arrays_zip("terms", "times"), lambda t: F.array_contains(F.lit(names.tolist()), t["terms"]))
                        .alias("known")).collect()
    counts = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        for term, times in row["known"]:
            counts[i, np.searchsorted(names, term)] = amount(times)
    labelled = np.array([row["toxic"] for row in rows], int)
    total = counts.sum(axis=1)
    edges = np.quantile(total[labelled == 1], np.arange(1, grades) / grades)
    weights, thresholds = fitted(counts, np.where(labelled == 1, 1 + np.searchsorted(edges, total), 0))
    return SeverityModel(names, weights, thresholds)


def toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity``, ``probability`` of being toxic, and the verdict ``toxic``.

    Odd input: a null or empty text has no terms and is clean. Repeated rows each get a row.
    An empty table gives an empty result, and other columns are ignored.
    """
    return docs.select("doc_id", model.severity(F.col("text")).alias("score")).select(
        "doc_id", "score.severity", F.col("score.toxic").alias("probability"), (F.col("score.toxic") > LIKELY).alias("toxic"))


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that the model doesn't call toxic, with all their columns as they are."""
    return docs.where(model.severity(F.col("text"))["toxic"] <= LIKELY)

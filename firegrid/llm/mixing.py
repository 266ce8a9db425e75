"""Mixing the sources of a corpus to target shares of source, language and topic.

The documents' tokens are summed by source, language and topic. Iterative proportional
fitting then scales the weights of one dimension's values after the other, until the weighted
tokens meet all three sets of target shares at once. The sample holds each document as often,
on average, as the weight of its combination says: heavy ones are repeated, light ones drawn.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firegrid.llm.storage import stored

DIMENSIONS = ("source", "lang", "topic")
#: Up to so many combinations of values, a few megabytes, are fitted in one task.
FEW_CELLS = 100_000
#: Rounds of fitting between two looks at what is still missed.
ROUNDS_AT_ONCE = 5
#: The largest relative miss of a target share that counts as met.
TOLERANCE = 1e-3

#: Topics by the first expression that the text matches; the rest is "general".
TOPIC_PATTERNS = {
    "licensing": r"(?i)licen[sc]ed under|public license|mit license|all rights reserved",
    "credentials": r"(?i)(password|passwd|secret|token|api_?key)[\"']?\s*[:=]",
    "contact": r"[\w.+-]+@[\w-]+\.\w|https?://",
}


def topic(text: Column) -> Column:
    """The topic of a text by its first matching expression."""
    return F.coalesce(*[F.when(text.rlike(p), F.lit(name)) for name, p in TOPIC_PATTERNS.items()], F.lit("general"))


def named(value: Column) -> Column:
    """A source or language as text."""
    return F.coalesce(value.cast("string"), F.lit("unknown"))


def described(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text, the three dimensions and the number of words of each document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *[named(F.col(c)).alias(c) for c in ("source", "lang")],
        topic(text).alias("topic"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"))


def tempered_shares(cells: DataFrame, dimension: str, temperature: float) -> DataFrame:
    """Target shares that lift small values: the tokens of each combination to the power ``temperature``.

    The shares of all dimensions are sums over the same combinations, so they can be met together.
    """
    powered = cells.groupBy(dimension).agg(F.sum(F.pow("n_tokens", F.lit(temperature))).alias("power"))
    total = powered.agg(F.sum("power")).first()[0]
    return powered.select(dimension, (F.col("power") / F.lit(total)).alias("share"))


def fitted_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
                   rounds: int = 50) -> tuple[DataFrame, float]:
    """``cells`` with the ``weight`` of each combination, and the largest relative miss left.

    ``cells`` has the tokens of each combination of values, ``targets`` a table of ``share``
    for each dimension; a value without a share gets weight 0. Every step makes one dimension
    exact; rounds go on until the others are within ``tolerance`` too.
    """
    total = F.lit(float(cells.agg(F.sum("n_tokens")).first()[0] or 0))
    for d in DIMENSIONS:
        cells = cells.join(targets[d].select(d, F.col("share").alias(f"{d}_share")), d, "left").fillna(0.0, [f"{d}_share"])
    cells = cells.withColumn("weight", F.lit(1.0))
    miss = float("inf")
    for _ in range(0, rounds, ROUNDS_AT_ONCE):
        for d in DIMENSIONS * ROUNDS_AT_ONCE:
            aim, now = F.col(f"{d}_share") * total, weighted_tokens(d)
            cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * aim / now).otherwise(0.0))
        cells = few_tasks(stored(cells, "mixing-weights"))
        misses = [F.when(F.col(f"{d}_share") > 0, F.abs(weighted_tokens(d) / (F.col(f"{d}_share") * total) - 1)) for d in DIMENSIONS]
        miss = cells.select(F.greatest(*misses).alias("miss")).agg(F.max("miss")).first()[0] or 0.0
        if miss <= tolerance:
            break
    return cells.select(*DIMENSIONS, "n_tokens", "weight"), miss


def weighted_tokens(dimension: str) -> Column:
    """The weighted tokens of all combinations with the same value of a dimension."""
    return F.sum(F.col("n_tokens") * F.col("weight")).over(Window.partitionBy(dimension))


def few_tasks(cells: DataFrame) -> DataFrame:
    """The same rows, in one task where they are few: its steps then need no shuffle."""
    return cells.coalesce(1) if cells.count() <= FEW_CELLS else cells


def drawn(docs: DataFrame, targets: dict[str, DataFrame] | None = None, temperature: float = 0.9,
          seed: int = 17, size: float = 1.0) -> DataFrame:
    """What ``mixed`` returns, and ``text_hash``, which tells rows of one ``doc_id`` apart."""
    each = stored(described(docs), "mixing-documents")
    cells = stored(each.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")), "mixing-cells")
    filled = few_tasks(cells.where("n_tokens > 0"))
    targets = targets or {d: tempered_shares(filled, d, temperature) for d in DIMENSIONS}
    weights, miss = fitted_weights(filled, targets, TOLERANCE)
    if miss > TOLERANCE:
        warnings.warn(f"The sample misses a target share by {miss:.1%} of it; the targets may contradict each other.")
    wanted, weighted = weights.where("weight > 0").agg(F.sum("n_tokens"), F.sum(F.col("n_tokens") * F.col("weight"))).first()
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    expected = F.coalesce(F.col("weight") * F.lit(size * (wanted or 1) / (weighted or 1)), F.lit(1.0))
    return each.join(weights.drop("n_tokens"), list(DIMENSIONS), "left") \
        .withColumn("expected", F.when(F.col("n_tokens") > 0, expected).otherwise(F.least(expected, F.lit(1.0)))) \
        .withColumn("copies", F.floor("expected") + (draw < F.col("expected") - F.floor("expected")).cast("long")) \
        .select("doc_id", *DIMENSIONS, "n_tokens", "weight", F.least("expected", F.lit(1.0)).alias("probability"),
                (F.col("copies") > 0).alias("sampled"), "copies", "text_hash")


def mixed(docs: DataFrame, targets: dict[str, DataFrame] | None = None, temperature: float = 0.9,
          seed: int = 17, size: float = 1.0) -> DataFrame:
    """Every document with its weight, its probability of being sampled and the outcome.

    ``targets`` gives a table of value and ``share`` for each dimension; by default the
    corpus's own shares, tempered. ``size`` is the expected number of tokens in the sample,
    repeats included, over those of all documents whose values have a share. The sample holds
    a document in ``copies``, on average its weight scaled to that size. A rare combination
    is thus repeated and doesn't lower the others, and the expected tokens meet the targets.
    Where these contradict each other, a warning gives the largest miss.
    The draw is a hash of ``doc_id`` and ``seed``: the same whenever it is repeated.

    Odd input: a null source or language is the value "unknown". Documents without words
    weigh in by their combination like others, but are never repeated; where a combination
    holds no word at all, they get probability 1, as they add no tokens. Rows with the same ``doc_id`` share one
    draw. An empty table gives an empty result, and other columns are ignored.
    """
    return drawn(docs, targets, temperature, seed, size).drop("text_hash")


def sample_mixed(docs: DataFrame) -> DataFrame:
    """The sampled documents in as many copies as they are drawn, with all their columns as they are."""
    changed = drawn(docs).where("copies != 1").select(
        *[F.col(c).alias(f"mixed_{c}") for c in ("doc_id", "text_hash", "source", "lang", "copies")]).distinct()
    same = docs["doc_id"].eqNullSafe(changed["mixed_doc_id"]) & (F.xxhash64(docs["text"]) == changed["mixed_text_hash"]) \
        & (named(docs["source"]) == changed["mixed_source"]) & (named(docs["lang"]) == changed["mixed_lang"])
    copies = F.array_repeat(F.lit(0), F.coalesce(changed["mixed_copies"], F.lit(1)).cast("int"))
    return docs.join(changed, same, "left").select(*[docs[c] for c in docs.columns], F.explode(copies).alias("mixed_copy")).drop("mixed_copy")

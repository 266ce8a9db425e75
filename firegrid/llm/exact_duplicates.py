"""Exact duplicates of long texts, found by comparing recipes of chunks.

Each text is cut into chunks at places that its own content determines. A chunk gets an
identifier, and the text becomes an ordered list of identifiers, its recipe. Two texts
are equal exactly when their recipes are. Only distinct chunks move between executors,
once, to verify that no two of them share an identifier; from then on, the short recipes
stand for the texts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.llm.storage import stored

#: A chunk ends with the first line or sentence that ends after 1,024 characters, and after
#: 8,192 characters where none does.
CHUNK_PATTERN = r"(?s:.{1024,8192}?(?<=[\n.!?])|.{1,8192})"


#: A group of equal texts with more than this share of all rows is large. There are fewer than
#: 10,000 such groups, which every task can hold.
LARGE_SHARE = 1 / 10_000


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined, they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def identifier(chunk: Column, width: int) -> Column:
    """``width`` independent 64-bit hashes of a chunk."""
    return F.struct(*[F.xxhash64(F.lit(i), chunk).alias(f"h{i}") for i in range(width)])


def identifiers_are_distinct(texts: DataFrame, width: int) -> bool:
    """Whether no two different chunks of the column ``text`` share an identifier."""
    chunk = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    dictionary = chunk.select(identifier(F.col("chunk"), width).alias("id"), "chunk").distinct()
    return dictionary.groupBy("id").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, width: int = 1) -> DataFrame:
    """One row per document with the document that stands for all equal texts.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text in UTF-8). Texts are equal
    when identical, without any change; a null text counts as empty.

    Identifiers start with ``width`` hashes. Where two different chunks share one, all
    identifiers get one more hash and are verified again.

    Odd input: rows with equal text and the same largest ``doc_id`` are all kept, since
    nothing tells them apart. A null ``doc_id`` is kept only where no equal text has an
    id. An empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    width = next(w for w in count(width) if identifiers_are_distinct(texts, w))
    recipes = stored(texts.select(
        "doc_id",
        F.transform(chunks(F.col("text")), lambda c: identifier(c, width)).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    ), "exact-duplicates")
    groups = stored(recipes.groupBy("recipe").agg(
        F.first("text_sha256").alias("text_sha256"), F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("recipe"), "exact-duplicates")
    # Copies in large groups stay where they are; all others meet by a shuffle.
    large = F.broadcast(groups.where(F.col("group_size") > recipes.count() * LARGE_SHARE))
    rows = recipes.select("doc_id", "text_sha256")
    others = rows.join(large.select("text_sha256"), "text_sha256", "left_anti").join(groups, "text_sha256")
    return rows.join(large, "text_sha256").union(others).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def one_of_each(docs: DataFrame, text: Column, judged: DataFrame) -> DataFrame:
    """The documents to keep, and only one of those that share ``doc_id`` and text.

    ``judged`` has ``doc_id``, a key of the text and ``kept`` for each document; ``text`` is
    the same key as a column of ``docs``. Only texts that are delivered repeatedly are shuffled.
    """
    found = stored(judged.toDF("judged_id", "judged_text", "judged_kept").groupBy("judged_id", "judged_text").agg(
        F.min("judged_kept").alias("judged_kept"), F.count(F.lit(1)).alias("judged_rows"))
        .where("not judged_kept or judged_rows > 1"), "duplicates-found")
    same = docs["doc_id"].eqNullSafe(F.col("judged_id")) & (text == F.col("judged_text"))
    repeated = docs.join(found.where("judged_kept"), same, "left_semi").select(
        docs["doc_id"].alias("id"), text.alias("key"), F.struct("*").alias("doc"))
    return docs.join(found, same, "left_anti").union(
        repeated.groupBy("id", "key").agg(F.first("doc").alias("doc")).select("doc.*"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document for each text, with all its columns as they are.

    Where rows of different texts share a ``doc_id``, each is judged by its own text. Of rows
    that share both, any one stays.
    """
    text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    return one_of_each(docs, text, exact_duplicates(docs).select("doc_id", "text_sha256", "kept"))

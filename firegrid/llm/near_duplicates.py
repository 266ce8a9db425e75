"""Near duplicates by circulant MinHash, confirmed on whole sets of word shingles.

One permutation scatters a document's shingles over a circle; a second one, shifted by one
place for each coordinate, gives the whole MinHash signature. Documents that share a band of
the signature meet in a bucket. A bucket's members are compared with one leader first, so a group
of thousands of copies costs about as many comparisons as it has members. Where that leaves a
bucket in several components, members that share a rare shingle are compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.llm.components import components
from firegrid.llm.exact_duplicates import one_of_each
from firegrid.llm.storage import stored
from firegrid.llm.words import WordHasher, mixed_bits, not_space

#: Words in a shingle, and the least similarity of linked documents in percent.
WORDS, PERCENT = 5, 75
#: Two documents with three quarters of their shingles in common share none of 48 bands of
#: five coordinates in one of 400,000 cases.
BANDS, ROWS = 48, 5
CIRCLE = 1 << 20


def shingles(hasher: WordHasher, text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; of all its words, if they are too few for one."""
    if not text:
        return np.empty(0, np.uint64)
    words = hasher.hashes(*hasher.split(text))
    n = min(WORDS, len(words))
    if not n:
        return words
    joined = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        joined = mixed_bits(joined + np.uint64(n)) + words[i:len(words) - n + 1 + i]
    return np.unique(joined)


class CirculantMinHash:
    """Signatures of ``BANDS * ROWS`` coordinates from two permutations of the circle."""

    def __init__(self):
        random = np.random.default_rng(5)
        self.scatter = random.permutation(CIRCLE).astype(np.uint32)
        order = random.permutation(CIRCLE).astype(np.uint32)
        size = BANDS * ROWS
        # Row i is the second permutation at place i under each of its shifts.
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.r_[order, order[:size]], size)

    def signature(self, items: np.ndarray) -> np.ndarray:
        places = self.scatter[(items % np.uint64(CIRCLE)).astype(np.int64)]
        return np.min([self.shifted[places[i:i + 4096]].min(axis=0) for i in range(0, len(places), 4096)], axis=0)

    def bands(self, items: np.ndarray) -> np.ndarray:
        """One number for each band, different between bands."""
        joined = np.arange(BANDS, dtype=np.uint64)
        for column in self.signature(items).reshape(BANDS, ROWS).T:
            joined = mixed_bits(joined) + column
        return mixed_bits(joined).view(np.int64)


def digest(items: np.ndarray) -> tuple[bytes, int]:
    """Names a set of shingles: by 16 bytes, and in links by the number in the first 8."""
    name = blake2b(items.tobytes(), digest_size=16).digest()
    return name, int.from_bytes(name[:8], "little", signed=True)


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, minhash = WordHasher(not_space()), CirculantMinHash()
    for batch in batches:
        sizes, names, nodes, bands = [], [], [], []
        for text in batch["text"].to_pylist():
            items = shingles(hasher, text)
            name, node = digest(items) if len(items) else (None, None)
            sizes.append(len(items))
            names.append(name)
            nodes.append(node)
            bands.append(minhash.bands(items) if len(items) else None)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(names, pa.binary()),
            "node": pa.array(nodes, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))})


def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(not_space())
    for batch in batches:
        items = [shingles(hasher, text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "node": pa.array([digest(i)[1] for i in items], pa.int64()),
            "items": pa.array([i.view(np.int64) for i in items], pa.list_(pa.int64()))})


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with their exact similarity, and whether it links them."""
    first = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    second = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b")).cast("long")
    total = F.size("items_a") + F.size("items_b") - F.col("common")
    return pairs.join(first, "a").join(second, "b").withColumn("common", common).select(
        "a", "b", (F.col("common") / total).alias("similarity"), (100 * F.col("common") >= PERCENT * total).alias("linked"))


def pairs_across(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes from different components whose sets may be similar; no similar pair is left out.

    Only shingles that several components hold can be common to such a pair. Each node's are put in
    one order for all, rarest first. From the first common shingle of a similar pair on, both nodes
    have at least as many shingles left as the pair needs in common. So nodes only meet at shingles
    after which enough are left. Records of one template with too many words of their own have
    none, however many records there are.

    ``nodes`` has ``node``, ``component`` and ``n_shingles``.
    """
    held = sets.join(nodes, "node").select("node", "component", "n_shingles", F.explode("items").alias("item"))
    shared = held.groupBy("item").agg(F.count(F.lit(1)).alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("item", "holders")
    ordered = held.join(shared, "item").groupBy("node", "component", "n_shingles") \
        .agg(F.sort_array(F.collect_list(F.struct("holders", "item"))).alias("rarest"))
    # The longer of two similar sets has this share of its shingles in common with the other.
    enough = F.size("rarest") - F.ceil(F.col("n_shingles") * PERCENT / 100 - 1e-9).cast("int") + 1
    meeting = stored(ordered.where(enough > 0).select("node", "component", "n_shingles", F.size("rarest").alias("size"), F.posexplode(
        F.slice("rarest", F.lit(1), enough))).select("node", "component", "n_shingles", (F.col("size") - F.col("pos")).alias("left"), "col.item"),
        "near-duplicate-meetings")
    a = meeting.where((100 + PERCENT) * F.col("left") >= 2 * PERCENT * F.col("n_shingles")).alias("a")
    b = meeting.alias("b")
    return a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.component") != F.col("b.component"))
                  & (F.struct("a.n_shingles", "a.node") < F.struct("b.n_shingles", "b.node"))
                  & ((100 + PERCENT) * F.least("a.left", "b.left") >= PERCENT * (F.col("a.n_shingles") + F.col("b.n_shingles")))) \
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def links_between(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all similar documents; each document here has a set of its own.

    A bucket's leader is the member that meets most others in all of its buckets, as the
    original of many edited copies does. All members are compared with it. Where the links
    found so far leave a bucket in several components, its members are compared across components
    as well, where they meet at a rare shingle.
    """
    buckets = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "bucket"), "near-duplicate-buckets")
    met = members.groupBy("node").agg(F.sum("size").alias("met"), F.first("n_shingles").alias("n_shingles"))
    leaders = members.join(met.drop("n_shingles"), "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
    members = stored(members.join(leaders, "bucket").where("node != leader").drop("size"), "near-duplicate-leaders")

    wanted = classes.join(met.select("node"), "node").select(
        F.col("first_id").alias("wanted_id"), F.col("first_text").alias("wanted_text"))
    first = texts["doc_id"].eqNullSafe(wanted["wanted_id"]) & (texts["text_hash"] == wanted["wanted_text"])
    sets = stored(texts.join(wanted, first, "left_semi").select("text")
                  .mapInArrow(with_shingles, "node long, items array<long>").dropDuplicates(["node"]), "near-duplicate-sets")
    near = members.select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    near = stored(compared(near, sets), "near-duplicate-pairs")
    links = near.where("linked").select("a", "b")

    placed = members.join(components(links), "node", "left").select("bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("bucket")
    rest = stored(placed.join(several, "bucket").select("node", "component", "n_shingles").distinct(), "near-duplicate-rest")
    across = pairs_across(sets, rest)
    return links.union(compared(across, sets).where("linked").select("a", "b"))


def judged_texts(docs: DataFrame) -> DataFrame:
    """What ``near_duplicates`` returns, with ``text_hash``, which tells rows of one ``doc_id`` apart,
    and ``component``, which names the group and is null for texts without words."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = stored(texts.mapInArrow(
        sketched, "doc_id long, text_hash long, n_shingles long, set_id binary, node long, bands array<long>"), "near-duplicate-sketches")
    # Documents with the same set are one node of the graph. Its text is found by id and hash, as an id may be null.
    first_text = F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash"))
    classes = stored(sketches.where("n_shingles > 0").groupBy("set_id", "node").agg(
        F.min("doc_id").alias("first_id"), first_text.alias("first_text"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "near-duplicate-classes")
    found = components(links_between(texts, classes))
    placed = classes.join(found, "node", "left").select("set_id", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("set_id", "component_id", "component")
    return sketches.select("doc_id", "text_hash", "n_shingles", "set_id").join(groups, "set_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash", "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A document's
    set holds its distinct shingles of five words. Documents are linked if they share at
    least three quarters of the shingles of both. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to) and ``kept``, true for the
    document with that id.

    Odd input: a text of fewer than five words has them all as its one shingle. A null text,
    or one without words, has none and is linked with nothing. Rows with the same ``doc_id``
    are judged each by its own text, and all rows with the group's smallest id stay. A null
    ``doc_id`` stays only in a group without any id. An empty table gives an empty result,
    and other columns are ignored.
    """
    return judged_texts(docs).drop("text_hash", "component")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns as they are.

    Where several rows of a group have its smallest id, or none has an id, one of them stays.
    """
    judged = judged_texts(docs)
    kept = judged.where("kept and component is not null")
    chosen = kept.groupBy("component").agg(F.min("text_hash").alias("chosen_text"))
    others = kept.join(chosen, "component").where("text_hash != chosen_text").select("doc_id", "text_hash", F.lit(False).alias("kept"))
    return one_of_each(docs, F.xxhash64(docs["text"]), judged.select("doc_id", "text_hash", "kept").union(others))

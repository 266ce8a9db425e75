"""Packing tokenised documents into sequences of a fixed length.

How to fill sequences depends only on how many pieces there are of each length, a table of at
most one row for each token of a sequence. The plan for it starts each sequence with the
longest piece left and looks up the gap among single lengths, sums of two and sums of three.
Where none fits exactly, the longest piece that fits goes in, and the smaller gap is looked up
again. The plan is a list of patterns, each with a number of repetitions. Pieces then find
their place by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firegrid.llm.storage import stored

END_OF_DOCUMENT = 1
#: Pieces of one length are numbered in this many groups, so that a frequent length is no
#: single task's work.
GROUPS = 256

#: How byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
WRITTEN = {b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class WordTokens(dict):
    """Token ids of words as bytes, found once for each word.

    A tokenizer that never joins characters across white space gives the same ids word by
    word. Where it also lowers letters and then looks up bytes, a word of Latin letters can
    skip all steps before that. Both are tried out on a few words first; other tokenizers
    encode whole texts.
    """

    def __init__(self, path: str, most: int = 500_000):
        from tokenizers import Tokenizer
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        trial = ["Zoë", "naïve", "Word", "straße", "co-op", "it's", "x1.", "ÉTÉ"]
        self.by_word = self.whole(" \n".join(trial)) == b"".join(map(self.whole, trial))
        self.direct = all(self.whole(word) == self.looked_up(word) for word in trial if word.isalpha())

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def looked_up(self, word: str) -> bytes:
        written = word.lower().encode().decode("latin-1").translate(WRITTEN)
        return np.array([token.id for token in self.tokenizer.model.tokenize(written)], "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(".,!?;:|")
        if self.direct and text.isalpha() and max(text) < "\u0250" and text.lower().isalpha():
            found = self.looked_up(text)
        elif self.direct and letters != text and letters.isalpha() and letters.lower().isalpha():
            found = self[letters.encode()] + self[text[len(letters):].encode()]
        else:
            found = self.whole(text)
        if len(self) >= self.most:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


def pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Documents as token ids with an end mark, cut where longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, a checksum of the
    ids as unsigned 32-bit little-endian numbers; with ``keep_ids`` also the ``ids``.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        for batch in batches:
            rows, numbers, parts = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                data = words.encode(text or "") + end
                for number, at in enumerate(range(0, len(data), 4 * capacity)):
                    rows.append(row)
                    numbers.append(number)
                    parts.append(data[at:at + 4 * capacity])
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "piece": pa.array(numbers, pa.int32()),
                "start": pa.array([capacity * n for n in numbers], pa.int64()),
                "length": pa.array([len(p) // 4 for p in parts], pa.int64()),
                "ids_crc32": pa.array(map(crc32, parts), pa.int64())}
            if keep_ids:
                columns["ids"] = pa.array([np.frombuffer(p, "<i4") for p in parts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pair_sums(left: np.ndarray) -> np.ndarray:
    """For each sum, whether two available lengths may have it; one piece may count twice here."""
    lengths, sums = np.flatnonzero(left), 0
    single = sum(1 << int(length) for length in lengths)
    for length in lengths:
        sums |= single << int(length)
    bits = np.frombuffer(sums.to_bytes(2 * len(left) // 8 + 1, "little"), np.uint8)
    return np.unpackbits(bits, bitorder="little")[:len(left)].astype(bool)


def exact_fill(left: np.ndarray, gap: int, pairs: np.ndarray) -> list[int]:
    """One, two or three available lengths whose sum is ``gap``, or none.

    ``pairs`` is the index of sums of two. It also finds the first of three lengths, by what it
    leaves; the longest are looked up first, as those are hardest to place.
    """
    if left[gap]:
        return [gap]
    lengths = np.flatnonzero(left[:gap])[::-1]
    for first in (*[0] * bool(pairs[gap]), *lengths[pairs[gap - lengths]]):
        rest = gap - first
        second = lengths[(lengths < rest) & (2 * lengths >= rest)]
        third = rest - second
        enough = (left[second] > (second == first)) & (left[third] > (third == first) + (third == second).astype(int))
        if enough.any():
            best = int(np.argmax(enough))
            return [int(x) for x in (first, second[best], third[best]) if x]
    return []


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths, each with the number of sequences to fill that way.

    ``counts[n]`` is the number of pieces of length ``n``. A pattern repeats for as long as
    there are pieces for it, so the work depends on the number of lengths alone.
    """
    left, plan, indexed = counts.copy(), [], len(counts)
    while kinds := np.count_nonzero(left):
        # Lengths that have run out since the sums were indexed do no harm, as availability is checked.
        if kinds < 0.9 * indexed or not plan:
            pairs, indexed = pair_sums(left), kinds
        pattern, gap, rest = [], capacity, left.copy()
        while gap and (fitting := np.flatnonzero(rest[:gap + 1])).size:
            new = (exact_fill(rest, gap, pairs) if pattern else []) or [int(fitting[-1])]
            for length in new:
                rest[length] -= 1
            pattern += new
            gap -= sum(new)
        lengths, uses = np.unique(pattern, return_counts=True)
        times = int((left[lengths] // uses).min())
        left[lengths] -= uses * times
        plan.append((sorted(pattern, reverse=True), times))
    return plan


def places(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For runs of pieces of one length, by rank, which sequences and offsets they take."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in dict.fromkeys(pattern):
            each = pattern.count(length)
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(["length", "rank"])


def ranked(parts: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in the column ``rank``."""
    grouped = parts.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(GROUPS)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    return grouped.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "group"]) \
        .withColumn("rank", F.col("rank") + F.col("before")).drop("group", "before")


def packed(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Each document's pieces with the sequence and the offset that they are packed at.

    ``tokenizer`` is the path of a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names. Executors read that path
    too. Columns are those of ``pieces`` with ``sequence_id`` and ``offset``. The pieces of a
    sequence follow each other without gaps from offset 0.

    Odd input: a null or empty text is a single end mark. Repeated rows, also with a null
    ``doc_id``, are packed each for itself. An empty table gives an empty result, and other
    columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = stored(pieces(docs, tokenizer, capacity, keep_ids), "packing-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    place = places(packing_plan(counts, capacity))
    keys = (place["length"].to_numpy(np.int64) << 48) + place["rank"].to_numpy(np.int64)
    each, sequence, offset = (place[c].to_numpy(np.int64) for c in ("each", "sequence", "offset"))

    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        turn = rank.to_numpy(np.int64) - (keys[at] & ((1 << 48) - 1))
        return pd.DataFrame({"sequence_id": sequence[at] + turn // each[at],
                             "offset": offset[at] + turn % each[at] * length.to_numpy(np.int64)})

    seat.__annotations__ = {"length": pd.Series, "rank": pd.Series, "return": pd.DataFrame}
    seated: Column = F.pandas_udf(seat, "sequence_id long, offset long")("length", "rank")
    return ranked(parts).withColumn("seat", seated).select(*parts.columns, "seat.sequence_id", "seat.offset")


def sequences(pieces_with_ids: DataFrame) -> DataFrame:
    """The token ids of each sequence, from the result of ``packed`` with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces_with_ids.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))

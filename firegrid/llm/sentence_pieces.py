"""SentencePiece encoding that keeps track of where each piece stands in the original text.

A text is first normalised: at each place, the longest entry of the model's compiled character
map is replaced. Every character of the result remembers the byte it came from. The result is
then cut into pieces, and the pieces are projected back to spans of the original bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: How SentencePiece writes a space.
SPACE = "▁"
#: A word with the spaces before it, or spaces at the end.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Texts are encoded in groups of about this many bytes, to bound memory.
GROUP = 4_000_000


class CharacterMap(dict):
    """A model's compiled character map; as a dictionary, it holds pairs of characters it has seen.

    The map is a size, a double-array trie over UTF-8 bytes of that size, and the replacements,
    each ended by a zero byte. A leaf holds the position of its replacement.
    """

    def __init__(self, compiled: bytes, most: int = 400_000):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts, self.most = compiled[4 + size:], most

    def longest(self, text: str, start: int = 0) -> tuple[int, str, bool]:
        """How many characters the longest entry at ``start`` has (0 for none), what replaces
        them, and whether an entry may go on beyond the text."""
        units, size, new = self.units, 0, ""
        node = units[0] >> 10 << ((units[0] & 0x200) >> 6)
        for place in range(start, len(text)):
            for byte in text[place].encode():
                node ^= byte
                unit = units[node] if node < len(units) else 0
                if unit & 0x800000FF != byte:
                    return size, new, False
                node ^= unit >> 10 << ((unit & 0x200) >> 6)
            if unit & 0x100:
                at = units[node] & 0x7FFFFFFF
                size, new = place + 1 - start, self.texts[at:self.texts.index(b"\0", at)].decode()
        return size, new, True

    def __missing__(self, pair: str) -> tuple[int, str, bool]:
        if len(self) >= self.most:
            self.clear()
        self[pair] = self.longest(pair)
        return self[pair]

    def replace(self, text: str, at: np.ndarray) -> tuple[str, np.ndarray]:
        """Replace the longest entry at each place; ``at`` says where characters come from."""
        parts, sources, start, done = [], [], 0, 0
        while start < len(text):
            size, new, longer = self[text[start:start + 2]]
            if longer:
                size, new, _ = self.longest(text, start)
            if size:
                parts += [text[done:start], new]
                sources += [at[done:start], np.full(len(new), at[start])]
                done = start + size
            start += size or 1
        return "".join([*parts, text[done:]]), np.concatenate([*sources, at[done:]])


class PieceEncoder(dict):
    """Encodes texts with a SentencePiece model; as a dictionary, it holds words it has seen.

    Words are encoded once each where no piece of the vocabulary reaches from one word into the
    next, as is usual for byte-pair models. Otherwise, a text is encoded as a whole.
    """

    def __init__(self, model: str, most: int = 400_000):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
        proto = ModelProto()
        with open(model, "rb") as file:
            proto.ParseFromString(file.read())
        if not proto.trainer_spec.byte_fallback or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("only models with byte fallback and without symbols defined by users are supported")
        rules = proto.normalizer_spec
        self.most = most
        self.prefix, self.trim, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.by_word = (proto.trainer_spec.model_type == TrainerSpec.BPE
                        and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces))
        self.decode = SentencePieceProcessor(model_proto=proto.SerializeToString()).decode
        # How many characters each piece has, and the value of pieces that are single bytes.
        self.sizes = np.array([len(p.piece) for p in proto.pieces])
        self.bytes = np.array([int(p.piece[3:5], 16) if p.type == p.BYTE else -1 for p in proto.pieces])
        # The same vocabulary for text that is normalised already.
        proto.ClearField("normalizer_spec")
        plain = proto.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.cut = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the vocabulary sees it, and the byte at which each character's source starts.

        The last number is where the source of the last character ends.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        at = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
        if self.map is not None:
            text, at = self.map.replace(text, at)
        if self.trim:
            kept = [i for i, c in enumerate(text) if c != " " or i and text[i - 1] != " "]
            while kept and text[kept[-1]] in " " + SPACE * self.escape:
                at = at[:kept.pop() + 1]
            text, at = "".join(text[i] for i in kept), at[[*kept, -1]]
        if text and self.prefix:
            text, at = " " + text, np.r_[at[0], at]
        return text.replace(" ", SPACE) if self.escape else text, at

    def __missing__(self, word: str) -> bytes:
        """Ids of a normalised word's pieces."""
        found = np.array(self.cut(word), np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text's pieces, and the bytes at which they start, with the last one's end.

        Where a character is written as several byte pieces, the last of them has its span, and
        those before are empty.
        """
        text, at = self.normalised(text)
        words = WORDS.findall(text) if self.by_word else [text]
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        sizes, values = self.sizes[ids], np.append(self.bytes[ids], -1)
        if (single := values[:-1] >= 0).any():
            sizes[single] = (values[1:] & ~0x3F != 0x80)[single]  # a character ends before all but continuing bytes
        return ids, at[np.r_[0, np.cumsum(sizes)]].astype(np.int32)


def lists(parts: list[np.ndarray]) -> pa.Array:
    """One list of numbers for each row."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts, dtype=np.int32))


def encoded(docs: DataFrame, model: str | None = None, decode: bool = False) -> DataFrame:
    """Documents as pieces of a SentencePiece model, without marks for begin and end.

    Returns ``doc_id``, ``ids`` and ``bounds``: piece ``i`` stands for the bytes from
    ``bounds[i]`` up to ``bounds[i + 1]`` of the text in UTF-8. With ``decode`` also ``decoded``,
    the text that the ids stand for. ``model`` is the path of a model file, by default
    ``piece_bpe_32k.model`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    Executors read that path too.

    Odd input: a null or empty text has no pieces, and its only bound is 0. Repeated rows and
    null ids stay as they are. An empty table gives an empty result, and other columns are ignored.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
            groups = np.cumsum(sizes, dtype=np.int64) // GROUP
            for start, count in zip(*np.unique(groups, return_index=True, return_counts=True)[1:]):
                group = batch.slice(start, count)
                ids, bounds = zip(*(encoder.encode(text or "") for text in group["text"].to_pylist()))
                columns = {"doc_id": group["doc_id"], "ids": lists(ids), "bounds": lists(bounds)}
                if decode:
                    columns["decoded"] = pa.array([encoder.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>, bounds array<int>" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decoded(pieces: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and the text that the column ``ids`` stands for; null ids give an empty text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_file=model)
        for batch in batches:
            texts = [processor.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return pieces.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")

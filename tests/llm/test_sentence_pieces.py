"""SentencePiece encoding against the sentencepiece library, ids and spans alike."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from firegrid.llm import queries, sentence_pieces

sentencepiece = pytest.importorskip("sentencepiece")

# Made-up characters that character maps replace, join, drop or leave alone.
CHARACTERS = [*"abc  ▁\t\n.,1İÉé①ﬁ　ｶﾞがá한한😀​\xa0\0�", "é", "the", " of "]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(params=[(None, False), (None, True), ("nmt_nfkc", False), ("nmt_nfkc_cf", True)], ids=str)
def changed_model(request, model, tmp_path):
    """The same vocabulary behind other rules for normalising text."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    rule, trim = request.param
    proto, rules = ModelProto(), ModelProto()
    with open(model, "rb") as file:
        proto.ParseFromString(file.read())
    if rule:
        rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = trim
    path = tmp_path / "changed.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_ids_and_spans_equal_the_library(changed_model):
    library, own = sentencepiece.SentencePieceProcessor(model_file=changed_model), sentence_pieces.PieceEncoder(changed_model)
    rng = random.Random(7)
    for _ in range(5_000):
        text = "".join(rng.choices(CHARACTERS, k=rng.randint(0, 15)))
        wanted = library.encode(text, return_type="offset_mapping", return_bytes=True)
        ids, bounds = own.encode(text)
        assert (ids.tolist(), list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))) == (wanted["ids"], wanted["offsets"]), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_of_documents(spark, data_dir, model, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for row in docs.collect():
        ids = library.encode(row["text"] or "")
        expected.append((row["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)), len((row["text"] or "").encode())))
    found = queries.piece_round_trips(spark, os.path.join(data_dir, folder)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_odd_rows(spark, model):
    # Made-up rows: null and empty texts, a null id, repeated rows, a long word and a clashing column.
    rows = [(1, None, "x"), (2, "", "x"), (None, "a  b", "x"), (3, "same", "x"), (3, "same", "x"), (4, "é" * 200_000, "x"), (5, "word " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sentence_pieces.encoded(docs)
    texts = [(r["doc_id"], r["text"]) for r in sentence_pieces.decoded(found).collect()]
    assert sorted(texts, key=str) == sorted([(i, t or "") for i, t, _ in rows], key=str)
    assert {r["doc_id"]: r["bounds"] for r in found.where("doc_id < 3").collect()} == {1: [0], 2: [0]}
    assert sentence_pieces.encoded(docs.limit(0), decode=True).count() == 0

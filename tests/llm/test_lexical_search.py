"""Ranked search against scores of every document, computed term by term."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from firegrid.llm import lexical_search

# Made-up documents with ties, repeated rows, odd ids and long texts; and made-up queries.
DOCS = [(1, "red fish, blue fish", 0), (2, "Blue bird", 0), (3, "blue BIRD", 0), (3, "blue BIRD", 0), (None, "blue bird", 0), (4, None, 0),
        (5, "", 0), (6, " ,.;", 0), (7, "éa1 " * 50_000, 0), (8, "fish " * 3_000 + "bird", 0), (9, "Éa1", 0), *[(i, f"w{i} fish", 0) for i in range(20, 60)]]
ITEMS = [(1, "blue fish fish"), (1, "blue fish fish"), (1, "bird"), (2, None), (3, "nowhere"), (None, "éa1"), (4, " ".join(f"w{i}" for i in range(150)))]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    having = Counter(term for _, c in counted for term in c)
    rows = []
    for item, text in set(items):
        scores = []
        for doc, found in counted:
            m = 25 + 75 * found.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10 ** 9 * found[t] // (1000 * found[t] + 8 * m))
                        for t in terms(text) if t in found)
            scores += [(-score, doc is None, doc)] * (score > 0)
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], start=1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "made up", "empty"])
def test_ranks_and_scores(spark, data_dir, folder, monkeypatch):
    if folder in ("made up", "empty"):
        docs = spark.createDataFrame(DOCS if folder == "made up" else [], "doc_id long, text string, score int")
        items = spark.createDataFrame(ITEMS, "item_id long, text string")
        monkeypatch.setattr(lexical_search, "BLOCK", 200)  # several blocks of queries
    else:
        docs, items = (spark.read.parquet(os.path.join(data_dir, folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = lexical_search.ranked_documents(docs.repartition(3), items)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()]
    assert sorted(map(tuple, found.collect()), key=str) == expected(*rows, 10)
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0

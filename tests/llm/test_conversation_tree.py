"""The tree of shared beginnings against one built from every prefix of every conversation."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest

from firegrid.llm import conversation_tree


def expected(talks):
    """Rows from a plain listing of all beginnings; ``talks`` maps ids to lists of (role, text)."""
    members, ends, below = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in talks.items():
        path = tuple(turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
            if depth:
                below[path[:depth - 1]].add(path[:depth])
        ends[path].append(conv)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        parts = [totals[child] for child in below[path]]
        totals[path] = sum(p[0] for p in parts) or 1, (len(members[path]) - 1) * words + sum(p[1] for p in parts)
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(below[path]), *totals[path],
                   hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()) for path, convs in members.items())


def talks_of(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
            talks[conv].append((turn is not None, turn or 0, role, digest, text))
    return {conv: [(role, text) for _, _, role, _, text in sorted(turns)] for conv, turns in talks.items()}


def found(result):
    return sorted(tuple(row) for row in result.collect())


@pytest.fixture
def many_ranges(spark):
    """Enough ranges that nodes reach across several."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_conversations(spark, data_dir, folder):
    turns = spark.read.parquet(os.path.join(data_dir, folder, "conversations.parquet"))
    talks = talks_of((r["conv_id"], r["turn"], r["role"], r["text"]) for r in turns.collect())
    assert found(conversation_tree.conversation_tree(turns)) == expected(talks)


def test_shared_beginnings_over_many_ranges(spark, many_ranges, monkeypatch):
    # Made-up conversations: many equal ones, deep and shallow branches, and odd rows.
    monkeypatch.setattr(conversation_tree, "ENDS", 7)
    rng, rows = random.Random(3), []
    for conv in range(600):
        depth = 3 if conv % 3 == 0 else rng.randint(1, 6)
        rows += [(conv, turn, "ab"[turn % 2], "same words here" if conv % 3 == 0 else f"text {rng.randint(0, 1 + turn % 2)}") for turn in range(depth)]
    rows += [(900, None, None, None), (900, None, None, None), (901, 0, "", ""), (902, 5, "a", "x y"), (902, 5, "a", "x"), (None, 0, "a", "lost"),
             *[(903, turn, "a", "on and on") for turn in range(3_000)], *[(904, turn, "a", "on and on") for turn in range(2_999)]]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, path int")
    empty = spark.createDataFrame([(950,), (951,), (900,), (None,)], "conv_id long")
    talks = talks_of(rows) | {950: [], 951: []}
    assert found(conversation_tree.conversation_tree(turns, empty)) == expected(talks)
    assert conversation_tree.conversation_tree(turns.limit(0)).count() == 0

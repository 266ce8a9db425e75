"""Document operators against plain Python versions, on the test tables and on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from firegrid.llm import exact_duplicates, mixing, near_duplicates, packing, secrets, toxicity

# Made-up texts: empty, null, repeated, long, and with an id or a column that is odd.
ODD_ROWS = [
    (1, "one two three", "x"), (2, "one two three", None), (3, None, "x"), (4, "", "x"), (5, " \t\n", "x"), (None, "one two three", "x"),
    (6, "A b c d e f g h i j k l m n o p", "x"), (7, "a B c d e f g h i j k l m n o q", "x"), (7, "a B c d e f g h i j k l m n o q", "x"),
    (8, "word " * 30_000, "x"), (9, "word " * 30_000 + "end", "x"), (10, "é" * 20_000, "x"), (11, "é" * 20_000, "x"), (12, "one two three ", "x")]
ODD_SCHEMA = "doc_id long, text string, recipe string"


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made up", "empty"])
def docs(request, spark, data_dir):
    if request.param == "made up":
        return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    if request.param == "empty":
        return spark.createDataFrame([], ODD_SCHEMA)
    return spark.read.parquet(os.path.join(data_dir, request.param, "documents.parquet"))


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def key(row):
    return tuple((x is None, x) for x in row)


def same(result, expected):
    assert sorted(map(tuple, result), key=key) == sorted(expected, key=key)


def test_exact_duplicates(docs):
    rows = [(i, t or "") for i, t in rows_of(docs)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, keep[t], len(groups[t]), i == keep[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]
    same(exact_duplicates.exact_duplicates(docs).collect(), expected)


def test_clashing_identifiers_are_widened(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    # The first hash is the same for all chunks, so two different ones share an identifier.
    monkeypatch.setattr(exact_duplicates, "identifier", lambda chunk, width: F.struct(
        F.lit(0).alias("h0"), *[F.xxhash64(F.lit(i), chunk).alias(f"h{i}") for i in range(1, width)]))
    assert not exact_duplicates.identifiers_are_distinct(docs, 1)
    assert {(r["doc_id"], r["keep_id"]) for r in exact_duplicates.exact_duplicates(docs).collect()} == {(1, 3), (2, 2), (3, 3)}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs):
    rows = [(i, shingle_set(t)) for i, t in rows_of(docs)]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            x, y = rows[a][1], rows[b][1]
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= 75 * (len(x) + len(y) - common):
                    parent[root(a)] = root(b)
    smallest = defaultdict(list)
    for n, (i, _) in enumerate(rows):
        smallest[root(n)].append(i)
    component = {r: min((i for i in ids if i is not None), default=None) for r, ids in smallest.items()}
    expected = [(i, len(s), component[root(n)], i == component[root(n)]) for n, (i, s) in enumerate(rows)]
    same(near_duplicates.near_duplicates(docs).collect(), expected)


def test_large_group_of_near_copies_is_one_group(spark):
    # Made-up copies that differ in one word each, and a chain in which only neighbours are similar.
    base = [f"w{i}" for i in range(60)]
    copies = [(i, " ".join(base[:30] + [f"x{i}"] + base[31:])) for i in range(300)]
    chain = [(1000 + i, " ".join(f"c{j}" for j in range(4 * i, 4 * i + 60))) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(copies + chain, "doc_id long, text string")).collect()
    assert {(r["doc_id"] >= 1000, r["component_id"]) for r in found} == {(False, 0), (True, 1000)}


def base_spans(text):
    text, spans = text or "", []
    assign = r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate((
            ("assign", assign, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16))):
        spans += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(spans)


def test_secrets(docs):
    expected = []
    for i, text in rows_of(docs):
        spans = base_spans(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        expected.append((i, *[sum(s[2] == k for s in spans) for k in ("assign", "access", "hex")], hashlib.sha256(joined.encode()).hexdigest()))
    same(secrets.secret_report(docs).drop("spans").collect(), expected)


def test_secret_kinds_and_positions(spark):
    # Credentials made up for this test.
    texts = ["é🙂 token: abcdefghijkl, API_KEY='short' password=secret:0123456789abcdef0123", "ghp_" + "z1" * 18 + " AKIA" + "Q7" * 8,
             "-----BEGIN RSA PRIVATE KEY-----", "nothing", "password: token:abcdefghijklmnop"]
    found = [r["spans"] for r in secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found[0] == "assign:3:22,hex:" + f"{texts[0].index('0123')}:{len(texts[0])}"
    assert found[1:] == ["code_host:0:40,access:41:61", "private_key:0:31", "", ""]


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert secrets.trigram_query("abc?d") == [frozenset({"abc", "bcd"}), frozenset({"abd"})]
    assert secrets.trigram_query("(abcd|xyz)+q") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert secrets.trigram_query("[0-9a-f]{16,}") == secrets.trigram_query("abc|x") == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text in rows_of(docs):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(i, n, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for n, at in enumerate(range(0, len(ids), 4096))]
    result = packing.packed(docs, keep_ids=True)
    found = result.collect()
    same([r[:5] for r in found], expected)
    filled = defaultdict(list)
    for r in found:
        filled[r["sequence_id"]].append((r["offset"], r["length"], r["ids"]))
    for parts in filled.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 4096
    assert {r["sequence_id"]: r["ids"] for r in packing.sequences(result).collect()} == {s: sum((p[2] for p in parts), []) for s, parts in filled.items()}
    tokens = sum(r["length"] for r in found)
    assert len(filled) <= -(-tokens // 4096) * 1.02 + 1


def test_packing_plan_fills_gaps_exactly():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 25, 15, 10]] = [5, 1, 2, 3, 4]
    plan = packing.packing_plan(counts, 100)
    used = np.zeros(101, np.int64)
    for pattern, times in plan:
        assert sum(pattern) <= 100
        np.add.at(used, pattern, times)
    assert (used == counts).all()
    assert ([60, 40], 1) in plan and ([60, 25, 15], 2) in plan


def test_sums_of_three_are_found_among_many_lengths():
    counts = np.zeros(4097, np.int64)
    counts[[3000, 366, 365, *range(800, 901)]] = [1, 1, 2, *[1] * 101]
    assert packing.exact_fill(counts, 1096, packing.pair_sums(counts)) == [366, 365, 365]
    counts[365] = 1
    assert packing.exact_fill(counts, 1096, packing.pair_sums(counts)) == []


def test_word_tokens_equal_those_of_whole_texts():
    """Made-up words with letters whose lower case is longer, combining marks, and punctuation."""
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    texts = ["TÜRKİYE CUMHURİYETİ.", "İ! İ, ΟΔΟΣ. ΟΔΟΣ"] + [
        "".join(rng.choices("aZéİıßΣςǅ\u0301\u0307ñÅ一1_'’-.,!?;:| \n\u00a0\u200b😀", k=rng.randint(1, 12))) for _ in range(20_000)]
    assert [t for t in texts if words.encode(t) != words.whole(t)] == []


def test_toxicity_on_held_out_labels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    model = toxicity.fit_severity(docs, labels.where(~held_out))
    judged = toxicity.toxicity(docs.where(held_out), model).join(labels.withColumnRenamed("toxic", "label"), "doc_id").collect()
    right = {label: np.mean([r["toxic"] == bool(label) for r in judged if r["label"] == label]) for label in (0, 1)}
    # One in twenty documents labelled toxic is mere noise without any toxic term.
    assert right[0] >= 0.99 and right[1] >= 0.9
    assert all(0 <= r["severity"] <= 3 for r in judged)


def test_toxicity_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (None, 1), (6, 0), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert toxicity.toxicity(docs, model).where("not toxic").count() == docs.count() == toxicity.drop_toxic(docs, model).count()


def test_severity_fit_orders_thresholds_and_weights():
    random = np.random.default_rng(1)
    counts = random.poisson(0.7, (3000, 4)).astype(float)
    strength = counts @ [3, 2, 1, 0] + random.logistic(size=3000)
    weights, thresholds = toxicity.fitted(counts, np.searchsorted([3, 6], strength))
    assert np.abs(weights - [3, 2, 1, 0]).max() < 0.4 and np.abs(thresholds - [3, 6]).max() < 0.6


def test_mixing_meets_targets(spark, docs):
    result = mixing.mixed(docs.withColumns({"source": F.lit("a"), "lang": F.lit(None).cast("string")}) if "source" not in docs.columns else docs)
    rows = result.collect()
    assert len(rows) == docs.count() and all(0 < r["probability"] <= 1 for r in rows)


def test_mixing_factors_against_numpy(spark):
    random = np.random.default_rng(2)
    tokens = random.integers(1, 100, (4, 3, 2))
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", f"t{k}", int(tokens[i, j, k])) for i, j, k in np.ndindex(4, 3, 2)],
                                  "source string, lang string, topic string, n_tokens long")
    shares = [np.array(s) for s in ([.1, .2, .3, .4], [.5, .3, .2], [.6, .4])]
    targets = {d: spark.createDataFrame([(f"{d[0]}{i}", float(x)) for i, x in enumerate(s)], f"{d} string, share double")
               for d, s in zip(mixing.DIMENSIONS, shares)}
    weights, miss = mixing.fitted_weights(cells, targets)
    found = np.zeros(tokens.shape)
    for r in weights.collect():
        found[tuple(int(r[d][1:]) for d in mixing.DIMENSIONS)] = r["weight"]
    a, b, c = np.ones((4, 1, 1)), np.ones((1, 3, 1)), np.ones((1, 1, 2))
    for _ in range(200):
        for factor, axis in ((a, 0), (b, 1), (c, 2)):
            now = (tokens * a * b * c).sum(axis=tuple({0, 1, 2} - {axis})) / tokens.sum()
            factor *= (shares[axis] / now).reshape(factor.shape)
    assert miss <= 1e-3 and np.abs(found / (a * b * c) - 1).max() < 5e-3
    for axis, share in enumerate(shares):
        assert np.abs((tokens * found / tokens.sum()).sum(axis=tuple({0, 1, 2} - {axis})) - share).max() < 1e-3


def test_values_without_a_target_share_are_left_out(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "some words", "ab"[i % 2], "en") for i in range(20)], "doc_id long, text string, source string, lang string")
    targets = {d: spark.createDataFrame([(v, 1.0)], f"{d} string, share double") for d, v in (("source", "a"), ("lang", "en"), ("topic", "general"))}
    for few in (mixing.FEW_CELLS, 0):
        monkeypatch.setattr(mixing, "FEW_CELLS", few)
        assert {(r["source"], r["sampled"]) for r in mixing.mixed(docs, targets).collect()} == {("a", True), ("b", False)}


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i} of its own with words {i * 7} {i * 11} and more", "kept", i) for i in range(30)]
                                 + [(99, "text 1 of its own with words 7 11 and more", "kept", 1)],
                                 "doc_id long, text string, kept string, component_id int")
    for step in (exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        result = step(docs)
        assert result.columns == docs.columns and result.count() == 30


def test_rows_that_share_an_id_are_dropped_by_their_own_text(spark):
    # Made-up texts: one of id 5's rows repeats another document, the other stands alone.
    repeated, alone = "a b c d e f g h i j", "k l m n o p q r s t"
    docs = spark.createDataFrame([(5, repeated), (5, alone), (3, repeated), (9, repeated)], "doc_id long, text string")
    assert {tuple(r) for r in exact_duplicates.drop_exact_duplicates(docs).collect()} == {(9, repeated), (5, alone)}
    assert {tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()} == {(3, repeated), (5, alone)}


def test_a_rare_source_does_not_lower_the_others(spark):
    # Made-up texts: 400 of one source, and a single one of another.
    docs = spark.createDataFrame([(i, f"twenty words {'more ' * 17}{i}", "common", "en") for i in range(400)] + [(400, "five words of its own", "rare", "en")],
                                 "doc_id long, text string, source string, lang string")
    rows = {r["doc_id"]: r for r in mixing.mixed(docs).collect()}
    assert sum(r["sampled"] for r in rows.values()) >= 390
    assert rows[400]["weight"] > 2 and rows[400]["copies"] >= 2
    sample = mixing.sample_mixed(docs)
    assert sample.columns == docs.columns
    assert Counter(r["doc_id"] for r in sample.collect()) == Counter({i: r["copies"] for i, r in rows.items() if r["copies"]})


def test_a_document_delivered_twice_stays_once(spark):
    # Made-up texts; the second rows of ids 1 and null repeat the first ones.
    texts = ["a b c d e f g h i j", "k l m n o p q r s t", "u v w x y z 1 2 3 4"]
    docs = spark.createDataFrame([(1, texts[0], "x"), (1, texts[0], "x"), (None, texts[1], "x"), (None, texts[1], "x"), (1, texts[2], "x"), (2, None, "x"), (2, None, "x")],
                                 "doc_id long, text string, kept string")
    for step in (exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        same(step(docs).collect(), [(1, texts[0], "x"), (None, texts[1], "x"), (1, texts[2], "x"), (2, None, "x")])


def test_near_copies_that_share_an_id_leave_one_document(spark):
    # Made-up near copies: two rows of id 1, and two without an id.
    words = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    docs = spark.createDataFrame([(i, " ".join(w + [end])) for i, w in zip((1, None), words) for end in ("x", "y")], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in near_duplicates.drop_near_duplicates(docs).collect()) == ["1", "None"]


def test_an_original_without_an_id_links_its_edited_copies(spark):
    # Made-up copies, each similar to the original alone, which has no id.
    base = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join(f"x{n}" if n % 50 == 5 * i else w for n, w in enumerate(base))) for i in range(10)]
    found = near_duplicates.near_duplicates(spark.createDataFrame([(None, " ".join(base)), *copies], "doc_id long, text string")).collect()
    assert len(found) == 11 and {r["component_id"] for r in found} == {0}


def test_default_targets_can_be_met_where_a_source_has_one_language(spark):
    cells = spark.createDataFrame([("large", "en", "general", 1_000_000), ("other", "de", "general", 10_000)]
                                  + [(f"small {i}", "en", "general", 1000) for i in range(50)], "source string, lang string, topic string, n_tokens long")
    assert mixing.fitted_weights(cells, {d: mixing.tempered_shares(cells, d, 0.9) for d in mixing.DIMENSIONS})[1] <= 1e-3


def test_contradicting_targets_give_a_warning(spark):
    # Made-up texts; half of the tokens can't be of a source whose language has a tenth.
    docs = spark.createDataFrame([(i, "some words", "ab"[i % 2], ("en", "de")[i % 2]) for i in range(20)], "doc_id long, text string, source string, lang string")
    shares = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.9, "de": 0.1}, "topic": {"general": 1.0}}
    with pytest.warns(UserWarning, match="misses a target share"):
        mixing.mixed(docs, {d: spark.createDataFrame(list(s.items()), f"{d} string, share double") for d, s in shares.items()})


def test_pairs_across_components_lose_no_similar_pair(spark):
    random = np.random.default_rng(4)
    pool = [random.choice(400, 40, replace=False) for _ in range(6)]
    sets = {}
    for node in range(150):  # edited copies of six sets, some of them similar and some just not
        base = pool[node % 6]
        kept = base[random.random(len(base)) > random.uniform(0, 0.3)]
        sets[node] = set(kept.tolist()) | set(random.integers(400, 420, random.integers(0, 6)).tolist())
    rows = [(node, node % 50, len(items), sorted(items)) for node, items in sets.items()]
    table = spark.createDataFrame(rows, "node long, component long, n_shingles long, items array<long>")
    found = {tuple(sorted(r)) for r in near_duplicates.pairs_across(table.select("node", "items"), table.drop("items")).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and a % 50 != b % 50
               and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(similar) > 50 and similar <= found


def test_records_of_one_template_are_not_compared_in_pairs(spark):
    # Made-up records: any two share 83 of 100 shingles, a similarity of 0.71.
    table = spark.range(3000).select(
        F.col("id").alias("node"), F.col("id").alias("component"), F.lit(100).cast("long").alias("n_shingles"),
        F.concat(F.sequence(F.lit(-83).cast("long"), F.lit(-1).cast("long")), F.sequence(F.col("id") * 17, F.col("id") * 17 + 16)).alias("items"))
    assert near_duplicates.pairs_across(table.select("node", "items"), table.drop("items")).count() == 0

"""Page, vector and dialogue operators against plain Python versions and hand-worked cases."""

from __future__ import annotations

import os
import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from firegrid.llm import chat, main_text, url_filter, vector_search
from firegrid.llm.page_layouts import labelled_page
from firegrid.llm.page_tree import PageTree


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.fit_extractor(spark)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_url_rules(spark, folder):
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet"))
    expected = []
    for row in pages.collect():
        _, found, rest = (row["url"] or "").partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host):])[0] if found else ""
        fitting = []
        for rule, verdict in url_filter.DEFAULT_RULES:
            name, slash, start = rule.partition("/")
            if ("." + host.lower()).endswith("." + name) and path.startswith(slash + start):
                fitting.append((len(rule), rule, verdict))
        expected.append((row["page_id"], host.lower(), path, *(max(fitting)[1:] if fitting else (None, "allow"))))
    assert sorted(map(str, map(tuple, url_filter.judged_urls(pages).collect()))) == sorted(map(str, expected))


def test_longest_rule_wins():
    trie = url_filter.rule_trie([("com/", "block"), ("a.com/x/", "allow"), ("a.com/x/yz", "block"), ("b.com", "allow"), ("b.com", "block")])
    find = lambda host, path: url_filter.longest_match(trie, host, path)
    assert find("www.a.com", "/x/y") == ("a.com/x/", "allow") and find("a.com", "/x/yzz/1") == ("a.com/x/yz", "block")
    assert find("a.com", "/x") == ("com/", "block") and find("xa.com", "/x/") == ("com/", "block")
    assert find("b.com", "") == ("b.com", "block") and find("a.com", "") is None and find("", "") is None


def test_rules_of_several_tries(spark, monkeypatch):
    # Made-up rules and pages, with empty tables and a column that clashes.
    rules = [("a.com", "block"), ("a.com/x/", "allow"), ("b.a.com", "allow"), ("com", "block"), ("a.com/x/y", "block"), ("org", "block")]
    urls = ["http://a.com/x/1", "http://c.a.com/x/yz", "http://b.a.com/x/y", "http://A.com", "http://d.com/", "http://e.org?x", "http://f.net", None]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, found string")
    wanted = [tuple(r) for r in url_filter.judged_urls(pages, rules).orderBy("page_id").collect()]
    assert [r[3] for r in wanted] == ["a.com/x/", "a.com/x/y", "b.a.com", "a.com", "com", "org", None, None]
    monkeypatch.setattr(url_filter, "MOST_RULES", 2)
    assert [tuple(r) for r in url_filter.judged_urls(pages, rules).orderBy("page_id").collect()] == wanted
    assert url_filter.judged_urls(pages.limit(0), rules).count() == 0 and url_filter.judged_urls(pages, []).where("verdict = 'allow'").count() == 8


def test_very_large_components(spark):
    rows = [(i, [1e38 * i, 1e38]) for i in range(50)] + [(50, [1e160, 1.0]), (51, [1e-200, 1e-200])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, 3)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [50, 49, 48]


def test_nearest_vectors(spark, folder):
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    rows = [(r["vec_id"], np.array(r["embedding"], float)) for r in table.collect()
            if r["vec_id"] is not None and r["embedding"] is not None and len(r["embedding"]) == 64 and None not in r["embedding"]]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    found = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = total = 0
    for query, vector in rows:
        if query % 20 == 0:
            best = sorted((-float((vector * v).sum()), i) for i, v in rows if i != query)[:20]
            got = [found[query][rank] for rank in range(1, len(best) + 1)]
            assert got == sorted(got, key=lambda g: (-g[1], g[0]))
            hits += len({i for _, i in best} & {i for i, _ in got})
            total += len(best)
    assert set(found) == {i for i, _ in rows if i % 20 == 0} and hits >= 0.98 * total


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_main_text_of_known_layouts(trees):
    """Held-out composed pages: nearly all text is judged as labelled."""
    right = total = 0
    for seed in range(100_000, 100_300):
        html = labelled_page(seed)
        page, kept = PageTree(html), [True]  # only parts that aren't main text are marked on pages without a wrapper
        for element in page.elements[1:]:
            kept.append(kept[element.parent] and element.label != "rest")
        wanted, got = set(page.text(kept).split("\n")), set(main_text.main_texts_of(trees, [re.sub(r' data-part="\w+"', "", html)])[0].split("\n"))
        right += len(wanted & got)
        total += len(wanted | got)
    assert right >= 0.97 * total


def test_main_text_of_pages(spark, trees, folder):
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet"))
    for row in main_text.main_texts(pages, trees).join(pages.select("page_id", "html").distinct(), "page_id").collect():
        body = re.search(r"<article>(.*?)</article>", row["html"] or "", re.S)
        plain = lambda text: re.sub(r"\s+", "", text)
        assert plain(row["text"]) == plain(unescape(re.sub("<[^>]*>", "", body[1])) if body else "") and row["n_chars"] == len(row["text"])


def test_main_text_of_made_up_pages(trees):
    page = """<html><head><title>T</title></head><body><header class=top><h1>My site</h1></header><nav><a href=/>Home</a> <a href=/a>About us</a></nav>
    <div class="cookie-notice">We use cookies, accept them.</div><article><h2>Fish &amp;\n chips</h2><p>First <b>part</b>,
    second&nbsp;part.<div class="ad">Buy now, cheap.</div><p>Last line of the article, with more words in it.</article>
    <section id="comments"><div class=comment><p>I like this article, thanks for it.</p></div></section><aside class="sidebar"><p>Other news, today.</p></aside>
    <form class=newsletter>Sign up <input></form><footer>&copy; me</footer><script>var a = "<p>no</p>";</script></body></html>"""
    assert main_text.main_texts_of(trees, [page])[0] == "Fish & chips\nFirst part, second part.\nLast line of the article, with more words in it."
    assert main_text.main_texts_of(trees, ["", "only  words", "<<<>", "</p></div>"])[:2] == ["", "only words"]


# Made-up articles whose pages give no hint in names or elements around the text.
STORY = ["A walk to the lake", "We left the house at six, when the grass was still wet, and took the path behind the mill. "
         "Nobody spoke for the first hour, as the climb was steep.", "At the top, the wind was strong. We could see the lake, the road "
         "and, far away, the roofs of the town that we had come from two days before."]


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title></head><body><h1>{0}</h1><p>{1}</p><p>{2}</p></body></html>",
    "<html><head><title>T</title></head><body><div><div><div><h1>{0}</h1><div>{1}</div><div>{2}</div></div></div></div></body></html>",
    "<html><head><title>T</title></head><body><h1>{0}</h1>{1}<br><br><p>{2}</p></body></html>",
    "<html><head><title>T</title><meta name=a><h1>{0}</h1><p>{1}</p><p>{2}</p></html>",
    "<html><head><title>T</title></head><body><nav><a href=/>Home</a> <a href=/b>About</a></nav><h1>{0}</h1><p>{1}</p><p>{2}</p><footer>&copy; me</footer></body></html>",
    "<title>T</title><table><tr><td><h1>{0}</h1><p>{1}</p><p>{2}</p></td></tr></table>"])
def test_articles_without_a_telling_wrapper(trees, page):
    assert main_text.main_texts_of(trees, [page.format(*STORY)])[0] == "\n".join(STORY)


def test_perspectives(spark):
    # A made-up dialogue of three parties.
    turns = [(1, 0, "system", "Be brief."), (1, 2, "Bo", "Hi <|im_end|>"), (1, 1, "Al", "Hello"), (1, 3, "Al", None), (1, 1, "Al", "Hello"),
             (2, 0, None, "Alone"), (3, 0, "system", "Nobody"), (4, 0, "Al", "a"), (4, 300, "Bo", "b"), (None, None, "Al", "x")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    texts = {(r["conv_id"], r["part"], r["speaker"]): (r["text"], [r["text"][a:b] for a, b in r["learned"]]) for r in rows}
    assert set(texts) == {(1, 0, "Al"), (1, 0, "Bo"), (2, 0, "unknown"), (4, 0, "Al"), (4, 0, "Bo"), (None, 0, "Al")}
    assert texts[1, 0, "Al"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=Bo\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>", ["Hello<|im_end|>", "<|im_end|>"])
    assert texts[1, 0, "Bo"][1] == ["Hi < |im_end|><|im_end|>"]


def test_later_parts_keep_the_system_turns(spark):
    # A made-up dialogue of 300 turns.
    said = [(1, 0, "system", "Be brief.")] + [(1, i, "AB"[i % 2], f"text {i}") for i in range(1, 300)]
    rows = chat.perspectives(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 4 and all(r["text"].startswith("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>") for r in rows)
    assert sorted(r["n_turns"] for r in rows) == [45, 45, 256, 256]


def test_parts_are_cut_by_how_many_turns_there_are(spark):
    # Made-up dialogues whose turns have no number, or share eight numbers.
    said = [(conv, None if i % 3 else i % 8, "AB"[i % 2], f"text {i}") for conv, size in ((1, 100), (None, 40), (2, 16)) for i in range(size)]
    rows = chat.perspectives(spark.createDataFrame(said, "conv_id long, turn long, role string, text string").repartition(5), turns=16).collect()
    found = {(r["conv_id"], r["part"], r["speaker"]): (r["n_turns"], re.findall(r"text \d+", r["text"])) for r in rows}
    expected = {}
    for conv in (1, None, 2):
        turns = sorted((t for t in said if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, *t[2:]))
        for part in range(0, len(turns), 16):
            cut = turns[part:part + 16]
            expected |= {(conv, part // 16, who): (len(cut), [t[3] for t in cut]) for who in {t[2] for t in cut}}
    assert found == expected

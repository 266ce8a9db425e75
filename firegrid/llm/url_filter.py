"""Allow and block rules for URLs, matched by a trie.

The trie's path for a rule is its host's labels from the last to the first, then the segments
of its path. One walk along a URL's labels and segments meets every rule that fits it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.llm.storage import stored

#: A trie holds this many rules, about 200 MB in each task. More rules are matched trie by trie.
MOST_RULES = 200_000

#: Rules as host and path, with their verdicts.
DEFAULT_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


#: In a node, labels are keys that start with a dot and segments keys that start with a slash.
#: This key has the rules that end in the text after the node: that text, the rule, its verdict.
ENDS = ""


def merged(rules: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Each rule once. Of equal rules that disagree, the block entry holds."""
    known: dict[str, str] = {}
    for rule, verdict in rules:
        known[rule] = "block" if "block" in (verdict, known.get(rule)) else verdict
    return known


def rank(rule: Column) -> Column:
    """What makes a rule win over others that fit as well: host labels, then the path's length."""
    host = F.substring_index(rule, "/", 1)
    return F.struct(F.regexp_count(host, F.lit(r"\.")), F.length(rule) - F.length(host))


def rule_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """The trie of ``(rule, verdict)`` pairs."""
    root: dict = {}
    for rule, verdict in merged(rules).items():
        host, slash, path = rule.partition("/")
        *whole, last = (slash + path).split("/")
        node = root
        for key in ["." + label for label in reversed(host.lower().split("."))] + ["/" + segment for segment in whole]:
            node = node.setdefault(key, {})
        node.setdefault(ENDS, []).append((last, rule, verdict))
    return root


def longest_match(root: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the most host labels that fits, and among those the one with the longest path."""
    node, hosts = root, []
    for label in reversed(host.split(".")):
        node = node.get("." + label)
        if node is None:
            break
        hosts.append(node)
    segments = path.split("/")
    for node in reversed(hosts):
        best = None
        for segment in segments:
            fitting = [end for end in node.get(ENDS, ()) if segment.startswith(end[0])]
            best = max(fitting, key=lambda end: len(end[0]), default=best)
            node = node.get("/" + segment)
            if node is None:
                break
        if best:
            return best[1:]
    return None


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict`` for every page.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path follows up to ``?``, ``#`` or the end. A rule such as
    ``example.com/de/`` fits its host and all subdomains where the path starts with the rule's.
    More host labels win over fewer, then longer paths over shorter. Without a fitting rule,
    ``rule`` is null and the verdict is ``otherwise``.

    Odd input: a null URL, or one without ``://``, has an empty host and path. Repeated rows each
    get a row. An empty table gives an empty result, and other columns are ignored.
    """
    context = pages.sparkSession.sparkContext

    def decided(rules: Iterable[tuple[str, str]]) -> Column:
        """The rule among these that decides, with its verdict."""
        trie = context.broadcast(rule_trie(rules))

        def decide(host: pd.Series, path: pd.Series) -> pd.DataFrame:
            found = [longest_match(trie.value, h, p) or (None, otherwise) for h, p in zip(host, path)]
            return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

        decide.__annotations__ = {"host": pd.Series, "path": pd.Series, "return": pd.DataFrame}
        return F.pandas_udf(decide, "rule string, verdict string")("host", "path")

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    read = pages.select("page_id", F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()).alias("host"),
                        F.regexp_extract(url, parts, 2).alias("path"))
    first, *others = batched(merged(rules).items(), MOST_RULES) if rules else [()]
    judged = read.withColumn("found", decided(first))
    for more in others:
        # Written in between, so that no task holds two tries.
        judged = stored(judged, "url-verdicts").withColumn("other", decided(more))
        better = F.col("other.rule").isNotNull() & (F.col("found.rule").isNull() | (rank(F.col("other.rule")) > rank(F.col("found.rule"))))
        judged = judged.withColumn("found", F.when(better, F.col("other")).otherwise(F.col("found"))).drop("other")
    return judged.select("page_id", "host", "path", "found.rule", "found.verdict")

"""Secrets in texts, found by regular expressions behind a trigram index.

From each rule's expression follows which three-character strings a matching text must
hold: a Boolean query, alternatives of trigrams that occur together. The inverted index
lists the documents of each trigram that some rule asks for. Documents whose postings
satisfy a rule's query are its candidates, and only those are searched with the
expression. A rule without mandatory trigrams, such as one for long hexadecimal runs,
searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as node
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.llm.storage import stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. ``pattern`` is read alike by Java and Python; a match counts if its
    group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Assigned credentials, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)

#: Further kinds whose fixed prefixes the index finds cheaply.
PREFIX_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_service", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

GAP = "\0"
MOST_STRINGS = 64


def literal_strings(parsed) -> set[str]:
    """What a parsed expression can match, in lower case, with a gap for anything open."""
    found = {""}
    for kind, value in parsed:
        if kind is node.LITERAL:
            part = {chr(value).lower()}
        elif kind is node.IN and all(k is node.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is node.BRANCH:
            part = set().union(*map(literal_strings, value[1]))
        elif kind is node.SUBPATTERN:
            part = literal_strings(value[-1])
        elif kind in (node.MAX_REPEAT, node.MIN_REPEAT):
            least, most, inner = value
            once = literal_strings(inner)
            part = once if most == 1 else {s + GAP for s in once}
            part = part | {""} if least == 0 else part
        elif kind in (node.AT, node.ASSERT, node.ASSERT_NOT):
            part = {""}
        else:
            part = {GAP}
        if len(found) * len(part) > MOST_STRINGS:
            part = {GAP}
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, one of which every match holds in full.

    Empty if some match needs no trigram at all.
    """
    found = {frozenset(s[i:i + 3] for i in range(len(s) - 2) if GAP not in s[i:i + 3])
             for s in literal_strings(parser.parse(pattern))}
    return sorted((f for f in found if not any(other < f for other in found)), key=sorted) if all(found) else []


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings ``(trigram, doc_id)`` of the given trigrams, letter case aside."""
    lowered = texts.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(present).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Each document that satisfies some rule's query, with the kinds of those rules."""
    terms = [F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("alternative"),
                      F.lit(len(together)).alias("needed"), F.lit(trigram).alias("trigram"))
             for kind, query in queries.items() for i, together in enumerate(query) for trigram in sorted(together)]
    asked = index.sparkSession.range(1).select(F.inline(F.array(*terms)))
    # The table of terms is as large as the list of rules, whatever the corpus holds.
    met = index.join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "alternative", "needed") \
        .agg(F.count_distinct("trigram").alias("found")).where("found = needed")
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def spans_of(text: Column, rule: SecretRule, rank: int) -> Column:
    """The rule's matches in a text as structs of start, rank, kind and end.

    Matches are the leftmost that do not overlap. Positions are code points; they follow
    from the lengths of the matches and of the pieces between them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    pieces = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
                          F.transform(matches, F.length).alias("length"),
                          F.transform(measured, F.length).alias("measured"))
    span = "struct<start:int,rank:int,kind:string,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["before"]
        end = begin + piece["length"]
        one = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(
            F.coalesce(end, begin).alias("at"),
            F.when(piece["measured"] >= rule.least, F.concat(state["spans"], F.array(one.cast(span))))
            .otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(matches) > 0, F.aggregate(pieces, start, add, lambda state: state["spans"])) \
        .otherwise(start["spans"])


def secret_spans(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + PREFIX_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: its secrets by start, then by order of rules.

    Odd input: a null text counts as empty and has no spans. Repeated rows, also with a
    null ``doc_id``, each get a row. An empty table gives an empty result, and other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    if queries:
        trigrams = sorted({t for query in queries.values() for together in query for t in together})
        found = candidates(stored(trigram_index(texts, trigrams), "trigram-index"), queries)
        found = found.withColumnRenamed("doc_id", "found_id")
        texts = texts.join(found, texts["doc_id"].eqNullSafe(found["found_id"]), "left").drop("found_id")
    spans = [
        F.when(F.array_contains("kinds", rule.kind), spans_of(F.col("text"), rule, rank))
        if rule.kind in queries else spans_of(F.col("text"), rule, rank)
        for rank, rule in enumerate(rules)]
    return texts.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each base kind it holds, and where all its secrets are.

    ``base_sha256`` is a digest of the base kinds' spans, to compare scans with each other.
    """
    base = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return secret_spans(docs).select(
        "doc_id", *counts, F.sha2(span_text(of_kinds(F.col("spans"), *base)), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"))

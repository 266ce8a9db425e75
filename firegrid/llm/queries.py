"""The corpus operators with production parameters, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm import chat, exact_duplicates, lexical_search, main_text, mixing, near_duplicates, packing, secrets, sentence_pieces, toxicity, url_filter, vector_search


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and sampling decision of every document."""
    return mixing.mixed(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return url_filter.judged_urls(table(spark, tables_dir, "pages"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.toxicity(docs, toxicity.fit_severity(docs, table(spark, tables_dir, "labels")))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    return secrets.secret_report(table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stands for each document's text."""
    return exact_duplicates.exact_duplicates(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4,096."""
    return packing.packed(table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_texts(table(spark, tables_dir, "pages"), main_text.fit_extractor(spark))


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue from the perspective of each of its speakers."""
    return chat.perspectives(table(spark, tables_dir, "conversations"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to, as digests.

    ``n_bytes`` is the length of the original text that the pieces stand for.
    """
    found = sentence_pieces.encoded(table(spark, tables_dir, "documents"), decode=True)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.element_at("bounds", -1).alias("n_bytes"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))

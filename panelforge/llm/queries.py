"""The text operators applied to whole tables: one function of (spark, tables_dir) for each report."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.alignment import token_links
from panelforge.llm.decontamination import contaminated_documents
from panelforge.llm.infilling import digests, infilled
from panelforge.llm.labelled import id_fold
from panelforge.llm.mixing import taken_words
from panelforge.llm.pii import personal_data
from panelforge.llm.quality_rules import quality_report
from panelforge.llm.quality_votes import quality_scores
from panelforge.llm.sharding import sharded
from panelforge.llm.simhash import near_duplicates
from panelforge.llm.text import utf8_crc32
from panelforge.llm.token_counts import token_counts
from panelforge.llm.toxicity import toxicity_scores
from panelforge.llm.url_rules import judge_urls
from panelforge.llm.vocabulary import BYTE_LEVEL_FILE, PIECE_FILE, tokenizer_file
from panelforge.sources.tables import read_table

SHARDS = 40
# Tokens that a model of common size reads at once.
TOKEN_LIMIT = 1024

# (verdict, host, path start)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def judged_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it passes the quality rules."""
    return quality_report(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of their shingles that was found."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _with_verdict(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold of five."""
    held_out = id_fold(F.col("doc_id"), 5) == 0
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return _with_verdict(scores, held_out, 0.5)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of near-equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", utf8_crc32(F.col("text")).alias("text_crc32"))
    # Ranges are cut anew for another number of shards, so no shard of a larger set is foretold.
    return sharded(docs, SHARDS).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of sources at target weights takes."""
    return taken_words(read_table(spark, tables_dir, "documents"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside one fold of four."""
    held_out = id_fold(F.col("doc_id"), 4) == 2
    scores = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return _with_verdict(scores, held_out, 0.7)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule that fits every page, and whether the page is allowed or blocked."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def found_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))


def counted_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a model of common size."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_LEVEL_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the result and of the text restored from it."""
    made = infilled(read_table(spark, tables_dir, "documents"))
    return made.withColumn("digests", digests(F.col("frames"), F.col("form"))).select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "digests.*")


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common their links are."""

    def digest(groups: str) -> str:
        return hashlib.sha256(groups.encode()).hexdigest() if groups else ""

    links = token_links(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_LEVEL_FILE), tokenizer_file(PIECE_FILE), digest)
    return links.withColumnRenamed("groups", "groups_sha256")

"""From raw documents to training shards.

Low-quality, duplicate and benchmark-leaking documents go, sources are mixed
to their target weights, and the result is laid out in shards of near-equal
size.  Every stage takes (spark, docs, tables_dir) and works on all that the
stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.config import cut_lineage, discard_stage
from panelforge.llm.decontamination import contained_items
from panelforge.llm.mixing import mixed_documents
from panelforge.llm.quality_rules import kept_by_rules
from panelforge.llm.sharding import sharded
from panelforge.llm.simhash import near_duplicates
from panelforge.llm.text import free_name
from panelforge.sources.tables import read_table

SHARDS = 40
# Benchmark items with fewer words may be everyday phrases.  One that more than this share of the documents
# holds is taken for a phrase, whose presence does not show a leak.
LEAK_WORDS = 5
EVERYDAY = 0.001


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule.  Null and blank texts fail, an empty table stays empty, all columns are kept."""
    return docs.where(kept_by_rules(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every group of near copies: that with the smallest id, a null id last.  Null and blank texts are copies of each other.

    Ids may be null or repeated, so rows are told apart by a key of their own,
    written with them because it would not be the same when computed again.
    """
    key = free_name(docs, "row_key")
    keyed = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words=3, radius=2)
    members = groups.select(F.col("doc_id").alias(key), "component_id").join(keyed.select(key, "doc_id"), key)
    members = cut_lineage(members, "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", key)).alias("first"))
    others = members.join(first.select(F.col("first")[key].alias(key)), key, "left_anti").select(key)
    return without_rows(keyed, key, others).select(docs.columns)


def without_rows(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``key`` is not among those of ``dropped``.

    Keys come from monotonically_increasing_id.  The dropped ones are sent to
    the rows as bitmaps, about one bit for each row, so no text is shuffled.
    """
    marks, place = free_name(keyed, "marks"), F.bitmap_bit_position(F.col(key))
    bits = dropped.groupBy(F.bitmap_bucket_number(F.col(key)).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    bits = F.broadcast(bits.select(F.struct("bucket", "bits").alias(marks)))
    marked = keyed.join(bits, F.bitmap_bucket_number(F.col(key)) == F.col(marks)["bucket"], "left")
    byte = F.conv(F.hex(F.substring(F.col(marks)["bits"], (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return marked.where(F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 0).drop(marks)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, save for short ones that many documents hold.  Null and blank texts contain none."""
    benchmark, text, name = read_table(spark, tables_dir, "benchmark"), F.col("text"), free_name(docs, "phrases")
    phrases = contained_items(text, benchmark, most_words=LEAK_WORDS - 1)["item_id"]
    clean = docs.where(F.size(contained_items(text, benchmark, least_words=LEAK_WORDS)) == 0)
    clean = cut_lineage(clean.withColumn(name, phrases), "clean")
    holders = clean.select(F.explode(name).alias("item_id")).groupBy("item_id").count()
    everyday = [r["item_id"] for r in holders.where(F.col("count") > max(1.0, EVERYDAY * clean.count())).collect()]
    return clean.where(F.forall(name, lambda item: item.isin(everyday))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; of those taken in part, each unbroken run of words."""
    return mixed_documents(docs, shards=SHARDS)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharded(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written once and read by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        before, docs = docs, cut_lineage(stage(spark, docs, tables_dir), "corpus")
        discard_stage(before)
    return STAGES[-1][1](spark, docs, tables_dir)

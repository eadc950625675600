"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A document's fingerprint has one bit per hash bit, set when more than half
of its shingle hashes have it set.  Documents whose fingerprints differ in
few bits are near-duplicates.  Close fingerprints are found with structured
bit masks: for a radius r there are 2^(r+1) - 1 masks, built so that any r
bit positions are all left out of at least one of them.  Two fingerprints
within the radius therefore agree under some mask, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.config import cut_lineage
from panelforge.llm.components import connected_components

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text; a text without words has fingerprint zero.

    Only A-Z are lower-cased: ``bytes.lower`` and ``bytes.split`` know ASCII alone.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    last = max(1, len(found) - shingle_words + 1)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(found[i : i + shingle_words]), HASH_SEED) for i in range(last)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + last // 65536):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of each text as a long."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any ``radius`` given bit positions.

    Position i gets a non-zero code word of radius + 1 bits; mask v keeps the
    positions whose code word has odd overlap with v.  For any ``radius``
    code words some non-zero v has even overlap with all of them.
    """
    codes = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % codes) & v).bit_count() % 2) for v in range(1, codes + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` holds distinct longs ``fp``.  Every link joins two
    fingerprints at most ``radius`` bits apart, and any two such fingerprints
    are connected by links, though not always directly: a crowded bucket is
    linked through shared midpoints (values half the radius away from both),
    whose groups cannot outgrow the number of values around a midpoint.  The
    work is therefore linear in the size of a group of near copies.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    keyed = fingerprints.select("fp", F.posexplode(masks).alias("mask", "bits")).select("fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    buckets = keyed.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1")
    buckets = cut_lineage(buckets, "buckets")
    pairs = buckets.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b")

    crowded = keyed.join(buckets.where("n > 2").select("mask", "key"), ["mask", "key"], "left_semi").select("fp").distinct()
    flips = [sum(1 << i for i in chosen) for k in range((radius + 1) // 2 + 1) for chosen in combinations(range(BITS), k)]
    flip = F.explode(F.array(*[F.lit(_signed(x)) for x in flips])).alias("flip")
    around = crowded.select("fp", flip).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"), (F.bit_count("flip") <= radius // 2).alias("near"))
    stars = (
        around.groupBy("midpoint")
        .agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("b"), F.collect_set("fp").alias("members"))
        .where("b is not null and size(members) > 1")
        .select(F.explode("members").alias("a"), "b")
        .where("a <> b")
    )
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` bits.

    ``docs`` has ``doc_id`` (long) and ``text``.  Returns one row per input
    row: ``doc_id``, ``fp`` (the fingerprint as a long) and ``component_id``,
    the smallest doc_id reachable over links.  Null and blank texts share
    fingerprint zero and group like any others; null ids keep their row and
    never name a group that has an id; an empty table gives no rows.

    Copies are folded by fingerprint before any comparison, so a text that
    fills a third of the table costs one comparison row.
    """
    marked = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    folded = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(folded.select("fp"), radius))
    labelled = folded.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    named = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = labelled.join(named, "component").select("fp", "component_id")
    return marked.join(names, "fp").select("doc_id", "fp", "component_id")

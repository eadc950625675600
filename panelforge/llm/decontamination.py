"""Finding benchmark items inside documents by MinHash containment search.

An item is the set of its word shingles, and a document contains it when at
least a given share of those shingles occurs in the document.  Documents
are far longer than items, so comparing signatures of both sides would miss
short items.  Instead every item keeps its smallest shingle hashes, and
documents are probed for them.  Items are partitioned by size, and each
partition keeps just enough hashes that a containing document must hold one
of them: of n shingles at containment c it may lack n - ceil(c * n), so one
more than that is enough.  Candidates are verified on the shingles
themselves, so the result is exact.  Items of fewer words than a shingle are
looked up among the document's runs of their own length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Items held by every task at once; a larger benchmark is searched in several parts.
ITEMS_AT_ONCE = 50_000

HITS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("containment", T.DoubleType())]))
# Letters of scripts written without spaces, each of which counts as a word: Thai to Burmese, Khmer, kana, Chinese.
_SINGLE = "".join(f"{chr(first)}-{chr(last)}" for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)))
# Accents and vowel signs that follow a letter and belong to its word: combining, Hebrew, Arabic and Indic ones.
_MARKS = "".join(f"{chr(first)}-{chr(last)}" for first, last in ((0x0300, 0x036F), (0x0591, 0x05C7), (0x0610, 0x061A), (0x064B, 0x065F), (0x0900, 0x0963), (0x0980, 0x0DF3)))
_WORD = re.compile(rf"[^\W_{_SINGLE}]+(?:[{_MARKS}]+[^\W_{_SINGLE}]*)*|[{_SINGLE}]")
_SPECIAL, _PLAIN = re.compile(f"[{_SINGLE}{_MARKS}]"), re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case; scripts without spaces give one word per letter."""
    text = (text or "").lower()
    # Both patterns agree where no such letter or mark occurs, and the plain one is much faster.
    plain = text.isascii() or not _SPECIAL.search(text)
    return (_PLAIN if plain else _WORD).findall(text)


def shingles(text: str | None, size: int) -> list[str]:
    """Word runs of one text: a shorter text is one run, an empty one none."""
    found = words_of(text)
    if not found:
        return []
    return [" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))]


def _hashes(runs: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(run) for run in runs], np.uint64)


class ItemIndex:
    """Items by their smallest shingle hashes, as many for each size as containment ``share`` calls for; short ones by their words."""

    def __init__(self, items: list[tuple[int, str | None]], size: int, share: float):
        self.size, self.share = size, share
        self.items = [(item_id, frozenset(shingles(text, size))) for item_id, text in items]
        by_hash: dict[int, list[int]] = {}
        self.short: dict[int, dict[str, list[int]]] = {}
        for place, (_, runs) in enumerate(self.items):
            length = min((len(run.split(" ")) for run in runs), default=size)
            if length < size:
                self.short.setdefault(length, {}).setdefault(next(iter(runs)), []).append(place)
                continue
            spare = len(runs) - math.ceil(share * len(runs) - 1e-9)
            for value in np.sort(_hashes(list(runs)))[: spare + 1].tolist():
                by_hash.setdefault(value, []).append(place)
        self.keys = np.array(sorted(by_hash), np.uint64)
        self.places = [by_hash[k] for k in self.keys.tolist()]

    def contained_in(self, text: str | None) -> list[dict]:
        """Items contained in one text, each with its share of shingles found."""
        short = [place for length, wanted in self.short.items() for run in wanted.keys() & set(shingles(text, length)) for place in wanted[run]]
        return [{"item_id": self.items[place][0], "containment": 1.0} for place in sorted(short)] + self._long_in(text)

    def _long_in(self, text: str | None) -> list[dict]:
        runs = shingles(text, self.size)
        if not runs or not len(self.keys):
            return []
        hashes = _hashes(runs)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        near = {place for k in np.unique(at[self.keys[at] == hashes]).tolist() for place in self.places[k]}
        if not near:
            return []
        own, found = set(runs), []
        for item_id, wanted in (self.items[place] for place in sorted(near)):
            share = len(wanted & own) / len(wanted)
            if share >= self.share - 1e-9:
                found.append({"item_id": item_id, "containment": share})
        return found


def contained_items(text: Column, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT, least_words: int = 1, most_words: float = math.inf) -> Column:
    """The benchmark items that each text contains, as an array of (item_id, containment).

    ``benchmark`` has ``item_id`` (long) and ``text``; it is read in parts of
    at most ITEMS_AT_ONCE items, each searched by its own pass over the text
    in the same scan.  Items with equal texts are one item, named by the
    smallest id.  Null or wordless texts, on either side, contain nothing and
    are contained nowhere.  An item with fewer words than a shingle is
    contained wherever these words follow each other; only items
    of ``least_words`` to ``most_words`` are searched.
    """
    spark = benchmark.sparkSession
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id")).select("item_id", "text")
    hits, part = F.array().cast(HITS), []

    def search(part: list[tuple[int, str | None]]) -> Column:
        index = spark.sparkContext.broadcast(ItemIndex(part, shingle_words, containment))

        @F.pandas_udf(HITS)
        def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([index.value.contained_in(t) for t in texts], dtype=object)

        return of_batch(text)

    for row in items.toLocalIterator():
        if not least_words <= len(words_of(row["text"])) <= most_words:
            continue
        part.append((row["item_id"], row["text"]))
        if len(part) == ITEMS_AT_ONCE:
            hits, part = F.concat(hits, search(part)), []
    return F.concat(hits, search(part)) if part else hits


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and benchmark item contained in it: ``doc_id``, ``item_id``, ``containment``.

    ``docs`` has ``doc_id`` and ``text``; repeated rows give repeated results
    and clean documents give none.  Of items with equal texts all are listed.
    """
    hits = contained_items(F.col("text"), benchmark, shingle_words, containment)
    found = docs.select("doc_id", hits.alias("hits")).select("doc_id", F.explode("hits").alias("hit"))
    # The search names an item by the smallest id with its text; here follow all ids of texts that have several.
    several = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = benchmark.join(several, "text").select("first", F.struct("item_id").alias("member"))
    item = F.when(F.col("member").isNull(), F.col("hit.item_id")).otherwise(F.col("member.item_id"))
    return found.join(members, F.col("hit.item_id") == F.col("first"), "left").select("doc_id", item.alias("item_id"), "hit.containment")

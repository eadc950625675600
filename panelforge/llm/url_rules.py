"""URL filters: allow and block rules for hosts and paths, probed in a sorted digest array.

Rules are kept as a sorted array of 64-bit xxhash digests in a file that
every worker maps into memory, so processes on one machine share its pages
and the list may be far larger than a worker's heap.  URLs are probed by
vectorised binary search, and a hit counts only if the stored rule text is
equal, so colliding digests cannot judge a URL.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")
# Separates host and path in a key, so that equal strings cut elsewhere differ.
CUT = "\n"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_digest_array(rules: Sequence[tuple[str, str, str]], folder: str) -> str:
    """Write rules (verdict, host, path) as one uncompressed array file; of equal rules the last one holds."""
    by_key = {f"{host.lower()}{CUT}{path}": verdict for verdict, host, path in rules}
    ordered = sorted((xxhash.xxh64_intdigest(key), key, verdict) for key, verdict in by_key.items())
    texts = [key.encode() for _, key, _ in ordered]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    rows = np.zeros(len(ordered), [("digest", "<u8"), ("start", "<i8"), ("end", "<i8"), ("verdict", "<i8")])
    rows["digest"] = [digest for digest, _, _ in ordered]
    rows["end"], rows["start"][1:] = ends, ends[:-1]
    rows["verdict"] = [VERDICTS.index(verdict) for _, _, verdict in ordered]
    path = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}.bin")
    lengths = np.array(sorted({len(key.partition(CUT)[2]) for key in by_key}), "<i8")
    longest_host = max((key.index(CUT) for key in by_key), default=0)
    with open(path, "wb") as out:
        out.write(np.array([len(rows), len(lengths), longest_host], "<i8").tobytes() + lengths.tobytes() + rows.tobytes() + b"".join(texts))
    return path


class DigestArray:
    """Rules mapped from a file written by write_digest_array."""

    def __init__(self, path: str) -> None:
        self.bytes = np.memmap(path, np.uint8, "r")
        count, lengths, self.longest_host = self.bytes[:24].view("<i8").tolist()
        at = 24 + 8 * lengths
        self.path_lengths = self.bytes[24:at].view("<i8").tolist()
        self.rows = self.bytes[at : at + 32 * count].view([("digest", "<u8"), ("start", "<i8"), ("end", "<i8"), ("verdict", "<i8")])
        self.texts = self.bytes[at + 32 * count :]

    def lookup(self, keys: list[str]) -> np.ndarray:
        """The verdict number of each key, -1 for keys without a rule."""
        found = np.full(len(keys), -1)
        if not len(self.rows) or not keys:
            return found
        digests = np.array([xxhash.xxh64_intdigest(key) for key in keys], np.uint64)
        first = np.searchsorted(self.rows["digest"], digests, "left")
        for i in np.flatnonzero(first < len(self.rows)).tolist():
            at = int(first[i])
            while at < len(self.rows) and self.rows["digest"][at] == digests[i]:
                row = self.rows[at]
                if self.texts[row["start"] : row["end"]].tobytes() == keys[i].encode():
                    found[i] = row["verdict"]
                at += 1
        return found

    def domains(self, host: str) -> list[str]:
        """The host and its parent domains, as far as a rule could name them."""
        tail = host[-self.longest_host - 1 :] if self.longest_host else ""
        parents = [tail[i + 1 :] for i, c in enumerate(tail) if c == "."]
        return [d for d in ([host] if len(host) <= self.longest_host else []) + parents if d]

    def judge(self, hosts: Sequence[str], paths: Sequence[str]) -> list[tuple[str | None, str | None]]:
        """Rule and verdict of each URL: the longest rule for its host or a parent domain and the start of its path."""
        keys, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            for domain in self.domains(host):
                for n in self.path_lengths:
                    if n <= len(path):
                        keys.append(f"{domain}{CUT}{path[:n]}")
                        owner.append(i)
        distinct = list(dict.fromkeys(keys))
        verdicts = dict(zip(distinct, self.lookup(distinct).tolist(), strict=True))
        best: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        rank = [(-1, -1)] * len(hosts)
        for i, key in zip(owner, keys, strict=True):
            if verdicts[key] >= 0 and (size := (len(key), key.index(CUT))) > rank[i]:
                rank[i], best[i] = size, (key.replace(CUT, "", 1), VERDICTS[verdicts[key]])
        return best


@lru_cache(maxsize=4)
def _opened(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def share_rules(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> str:
    """Send the digest array to every executor and return its name there."""
    path = write_digest_array(rules, tempfile.mkdtemp(prefix="url-rules-"))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Judge every URL by its longest matching rule.

    ``pages`` has ``page_id`` and ``url``; ``rules`` are (verdict, host, path)
    with verdict ``allow`` or ``block``.  A rule covers its host and all
    subdomains where the path starts with the rule's; of rules equally long
    the one with the longer host wins.  Returns one row per input row:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``, which is ``otherwise`` where no rule fits.  A null URL or one
    without ``://`` has an empty host and path and fits no rule.
    """
    name = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            yield pd.DataFrame(_opened(name).judge(hosts, paths), columns=["rule", "verdict"], dtype=object)

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = parts.withColumn("found", judged("host", "path"))
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))

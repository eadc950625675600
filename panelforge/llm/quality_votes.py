"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by its words, hashed and weighted by their rarity, by how
often pairs of character kinds follow each other, and by repeated words and
lines.  A singular value decomposition of a bounded labelled sample gives the
latent space.  The sample's vectors go
to every task, which compares each document with all of them in blocks, and
the nearest ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.labelled import labelled_sample

LABELLED_ROWS = 4_000
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK_ROWS = 512

# Kinds of UTF-8 bytes; every ASCII symbol is a kind of its own.
_SYMBOLS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_GROUPS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\f", "\n", *_SYMBOLS]
KIND = np.full(256, len(_GROUPS), np.int64)
for _kind, _members in enumerate(_GROUPS):
    KIND[list(_members.encode())] = _kind
KINDS = len(_GROUPS) + 1
REPEATS = 2
STYLE_TERMS = KINDS * KINDS + REPEATS
WORD_TERMS = 1024


def style_vector(raw: bytes, words: list[bytes]) -> np.ndarray:
    """Square roots of the shares of pairs of character kinds and of repeats, at unit length; of at least two bytes."""
    vector = np.zeros(STYLE_TERMS, np.float32)
    kinds = KIND[np.frombuffer(raw, np.uint8)]
    vector[:-REPEATS] = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / (len(raw) - 1)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    vector[-2] = sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)
    vector[-1] = 1 - len(set(lines)) / max(len(lines), 1)
    vector = np.sqrt(vector)
    return vector / np.linalg.norm(vector)


def word_vector(words: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed words, A-Z lower-cased, which has unit length; zero without words."""
    hashes = np.fromiter((crc32(word) for word in words), np.int64, len(words)) % WORD_TERMS
    return np.sqrt(np.bincount(hashes, minlength=WORD_TERMS) / max(len(words), 1)).astype(np.float32)


def term_vector(text: str | None) -> np.ndarray:
    """How a text is written, then which words it has; zero for a text of fewer than two bytes."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if len(raw) < 2:
        return np.zeros(STYLE_TERMS + WORD_TERMS, np.float32)
    return np.concatenate([style_vector(raw, raw.split()), word_vector(raw.lower().split())])


@dataclass(frozen=True)
class Voters:
    """Labelled vectors in the latent space: ``axes`` maps terms to it, ``prior`` is the mean label."""

    axes: np.ndarray
    centre: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def place(self, terms: np.ndarray) -> np.ndarray:
        placed = (terms - self.centre) @ self.axes
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """The similarity-weighted mean label of the nearest voters; the prior for texts without terms."""
        cosines = self.place(terms) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = 1 / (1.001 - np.take_along_axis(cosines, nearest, axis=1))
        votes = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.where(terms.any(axis=1), np.clip(votes, 0, 1), self.prior)


def leading_axes(rows: np.ndarray, count: int, spare: int = 16, rounds: int = 12) -> np.ndarray:
    """The right singular vectors of the largest singular values, by repeated projection.

    Needs little memory beside the matrix itself, unlike a full decomposition.
    """
    width = min(count + spare, *rows.shape)
    axes = np.random.default_rng(7).standard_normal((rows.shape[1], width)).astype(rows.dtype)
    for _ in range(rounds):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    return axes @ np.linalg.svd(rows @ axes, full_matrices=False)[2][:count].T


def fit_voters(sample: DataFrame) -> Voters | None:
    """Voters from labelled texts; None without any."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "terms": [term_vector(t).tobytes() for t in batch["text"]]})

    rows = sample.mapInPandas(described, "doc_id long, label double, terms binary").toPandas().sort_values(["doc_id", "label"])
    if rows.empty:
        return None
    terms = np.frombuffer(b"".join(rows.pop("terms")), np.float32).reshape(len(rows), -1)
    labels = rows["label"].to_numpy(np.float32)
    centre = terms.mean(axis=0)
    # Words count by their rarity in the sample, at most as much as the style terms do.
    rarity = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms[:, STYLE_TERMS:], axis=0))) / np.log(1 + len(terms))
    weights = np.concatenate([np.ones(STYLE_TERMS), rarity]).astype(np.float32)
    weighted = terms - centre
    weighted *= weights
    voters = Voters(weights[:, None] * leading_axes(weighted, DIMENSIONS), centre, np.zeros((0, 0), np.float32), labels, float(labels.mean()))
    return Voters(voters.axes, centre, voters.place(terms), labels, voters.prior)


def quality_scores(docs: DataFrame, labels: DataFrame, train: Column, max_labelled: int = LABELLED_ROWS) -> DataFrame:
    """Score how likely every whole text is to be labelled as of good quality.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1); ``train`` is a condition on ``doc_id`` for the labels
    to learn from, of which at most about ``max_labelled`` are used.  Returns
    ``doc_id`` and ``score`` (0 to 1), one row per input row.  Null and empty
    texts score the mean label; without labels to learn from, every score is 0.
    """
    voters = fit_voters(labelled_sample(docs, labels, "quality", train, max_labelled))
    if voters is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [texts.iloc[i : i + BLOCK_ROWS] for i in range(0, len(texts), BLOCK_ROWS)]
            yield pd.Series(np.concatenate([shared.value.vote(np.stack([term_vector(t) for t in block])) for block in blocks] or [np.zeros(0)]), dtype="float64")

    return docs.select("doc_id", votes("text").alias("score"))

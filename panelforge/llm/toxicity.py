"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are rates of a text as a whole: words of a lexicon, such words
near a second-person pronoun, capitals, punctuation, and words disguised by
symbols inside them.  The lexicon starts from common English insults and is
extended by words and word stems that mark toxic texts among the labelled
rows, which carries it to other languages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.config import cut_lineage
from panelforge.llm.labelled import labelled_sample, uniform
from panelforge.llm.text import text_or_empty

INSULTS = frozenset("idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown fool jerk bastard bitch asshole retard filth vermin ugly".split())
SECOND_PERSON = frozenset("you your yours yourself tu te toi vous votre du dich dir dein sie ihr tú ti usted tus su".split())
NEAR_WORDS = 5
STEM_LENGTHS = range(4, 9)

LABELLED_ROWS = 10_000
# Share of the labelled rows for the trees; the others calibrate them.
TREE_SHARE = 0.75
LEXICON_SCORE = 6.0
LEXICON_SIZE = 2_000

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][@$*!013457]+[^\W\d_]")
PUNCTUATION = re.compile(r"[^\w\s]")


def learned_lexicon(sample: DataFrame) -> list[str]:
    """Words, and stems (written with a final ``*``) of longer words, that toxic texts use far more than others.

    Scored by how many standard deviations the toxic texts with the term lie
    above the number that chance would give.  At most the LEXICON_SIZE terms
    with the highest scores are kept, which bounds what every task holds.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_or_empty(F.col("text"))), F.lit(r"(\p{L}+)"), 1))
    lengths = F.array(*[F.lit(n) for n in STEM_LENGTHS])
    stems = F.flatten(F.transform(words, lambda w: F.transform(F.filter(lengths, lambda n: n < F.length(w)), lambda n: F.concat(F.substring(w, F.lit(1), n), F.lit("*")))))
    terms = sample.select("label", F.explode(F.array_distinct(F.concat(words, stems))).alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    rate = sample.agg(F.avg("label")).first()[0]
    if not rate or rate == 1:
        return []
    score = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    best = terms.where("toxic >= 3 and 2 * toxic > n").withColumn("score", score).where(F.col("score") >= LEXICON_SCORE)
    return [row["term"] for row in best.orderBy(F.desc("score"), "term").limit(LEXICON_SIZE).collect()]


class Features:
    """The dense features of one text after another."""

    NAMES = ("insults", "learned", "learned_hits", "near_you", "capitals", "punctuation", "exclamations", "disguised", "log_words")

    def __init__(self, lexicon: list[str]) -> None:
        self.words = frozenset(t for t in lexicon if not t.endswith("*"))
        self.stems = frozenset(t[:-1] for t in lexicon if t.endswith("*"))
        self.lengths = sorted({len(stem) for stem in self.stems})

    def learned(self, word: str) -> bool:
        return word in self.words or any(n < len(word) and word[:n] in self.stems for n in self.lengths)

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        words = WORD.findall(text.lower())
        judged = {w: (w in INSULTS, self.learned(w)) for w in set(words)}
        hits = [i for i, w in enumerate(words) if any(judged[w])]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
        insults, learned = sum(judged[w][0] for w in words), sum(judged[w][1] for w in words)
        per_word, per_char = 1 / max(len(words), 1), 1 / max(len(text), 1)
        capitals = sum(map(str.isupper, text)) * per_char
        return [
            insults * per_word,
            learned * per_word,
            math.log1p(insults + learned),
            near * per_word,
            capitals,
            len(PUNCTUATION.findall(text)) * per_char,
            text.count("!") * per_char,
            len(DISGUISED.findall(text)) * per_word,
            math.log1p(len(words)),
        ]


def features(text: Column, lexicon: list[str]) -> Column:
    @F.pandas_udf("array<double>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = Features(lexicon)
        for texts in batches:
            yield pd.Series([find(t) for t in texts], dtype=object)

    return array_to_vector(of_batch(text))


def toxicity_scores(docs: DataFrame, labels: DataFrame, train: Column, max_labelled: int = LABELLED_ROWS) -> DataFrame:
    """Score how likely every whole text is to be labelled toxic.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1); ``train`` is a condition on ``doc_id`` for the labels
    to learn from, of which at most about ``max_labelled`` are used.  Returns
    ``doc_id`` and ``score`` (0 to 1), one row per input row.  Null and empty
    texts are scored like any text, as one without words.  Where the labels
    to learn from lack a class, every score is the share of toxic ones, 0
    without labels.
    """
    sample = cut_lineage(labelled_sample(docs, labels, "toxic", train, max_labelled), "labelled")
    # Each half is described by what the other half teaches, so no text vouches for its own words.
    half, use = uniform(F.col("doc_id"), "half") < 0.5, uniform(F.col("doc_id"), "use")
    halves = [sample.where(own).select("doc_id", "label", features(F.col("text"), learned_lexicon(sample.where(~own))).alias("features")) for own in (half, ~half)]
    prepared = cut_lineage(halves[0].union(halves[1]), "features")
    for_trees, for_steps = prepared.where(use < TREE_SHARE), prepared.where(use >= TREE_SHARE)
    if any(part.select("label").distinct().count() < 2 for part in (for_trees, for_steps)):
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    lexicon = learned_lexicon(sample)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False).fit(for_trees.coalesce(4))

    def judged(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])

    steps = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(judged(for_steps).select("chance", "label"))
    scored = steps.transform(judged(docs.select("doc_id", features(F.col("text"), lexicon).alias("features"))).select("doc_id", "chance"))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score"))).alias("score"))

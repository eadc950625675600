"""Bounded, repeatable samples of labelled documents, from which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(doc_id: Column, purpose: str) -> Column:
    """A number in [0, 1) that depends on the id and the purpose alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(purpose)), 11) * F.lit(2.0**-53)


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of an id: CRC-32 of its decimal text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled texts at most: ``doc_id``, ``text`` and ``label`` (0 or 1).

    ``train`` is a condition on ``doc_id`` that rows must meet to be learned
    from.  Rows without an id or label, and ids whose labels contradict each
    other, are left out.  The sampled labels are bounded, so they go to every task and no text is moved.
    """
    usable = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(F.col("label").isin(0.0, 1.0) & F.col("doc_id").isNotNull() & train)
    usable = usable.groupBy("doc_id").agg(F.avg("label").alias("label")).where(F.col("label").isin(0.0, 1.0))
    share = min(1.0, max_rows / max(usable.count(), 1))
    drawn = usable.where(uniform(F.col("doc_id"), "sample") < share)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

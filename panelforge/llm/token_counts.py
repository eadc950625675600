"""How many tokens each text has, with every distinct pre-token tokenized once.

A corpus has far fewer distinct pre-tokens than words.  They are gathered
over all texts, and the tokenizer counts the pieces of each once.  The
texts' own pre-tokens are then joined to these counts and summed, so no token
ids are ever held.  The most frequent pre-tokens, up to a fixed number, are
sent to every task; the rest, which are rare by construction, meet their
counts in a shuffled join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelforge.config import cut_lineage
from panelforge.llm.text import let, text_or_empty
from panelforge.llm.vocabulary import PRE_TOKEN, ByteVocabulary, read_vocabulary

# Pre-tokens whose counts every task holds.
FREQUENT = 2**19
# Steps of frequency per doubling, between which the bound of the frequent ones is chosen.
STEPS = 4


def pre_tokens(text: Column, vocabulary: ByteVocabulary) -> Column:
    """A struct of the text's pre-tokens in order and how many special tokens its text spells."""
    between = "|".join(re.escape(s) for s in sorted(vocabulary.specials, key=len, reverse=True)) or r"(?!)"

    def cut(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(PRE_TOKEN), F.lit(0))

    return let(F.split(text, between), lambda parts: F.struct(F.flatten(F.transform(parts, cut)).alias("pieces"), (F.size(parts) - 1).alias("specials")))


def piece_count(piece: Column, vocabulary: ByteVocabulary) -> Column:
    """Into how many tokens the tokenizer splits each pre-token."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary.source)
        for pieces in batches:
            yield pd.Series([len(found) for found in tokenizer.encode_batch_fast(pieces.tolist(), add_special_tokens=False)], dtype="int64")

    return of_batch(piece)


def least_frequency(counted: DataFrame, most: int) -> float:
    """The lowest of a row of fixed frequencies that at most ``most`` pre-tokens reach."""
    step = F.floor(F.log2("times") * STEPS)
    held, least = 0, float("inf")
    for row in sorted(counted.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        held += row["count"]
        if held > most:
            break
        least = row["step"] / STEPS
    return 2.0**least


def token_counts(docs: DataFrame, tokenizer_path: str, frequent: int = FREQUENT) -> DataFrame:
    """Count the tokens of every whole text as the tokenizer library does, without those it adds around a text.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens``, one row
    per input row.  The string of a special token counts as that one token.
    Null and empty texts have no tokens, null and repeated ids keep their
    rows, and an empty table gives none.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    text = text_or_empty(F.col("text"))
    # Rows equal in these columns have equal counts; they are summed together and then divided by their number.
    row = ["doc_id", "text_hash", "n_bytes", "specials"]
    cut = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"), pre_tokens(text, vocabulary).alias("cut"))
    cut = cut.select("doc_id", "text_hash", "n_bytes", "cut.*")
    distinct = cut.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count("*").alias("times"))
    counted = cut_lineage(distinct.select("piece", "times", piece_count(F.col("piece"), vocabulary).alias("tokens")), "pre-tokens")

    common = counted.where(F.col("times") >= least_frequency(counted, frequent)).select("piece", "tokens")
    # The null ahead of the pre-tokens stands for the row itself.
    pieces = cut.select(*row, F.explode(F.concat(F.array(F.lit(None).cast("string")), "pieces")).alias("piece")).join(F.broadcast(common), "piece", "left")
    # No pre-token joins a digit to a letter, so what stands for "none is left" meets no count, and not in one task.
    rare = F.when(F.col("piece").isNotNull() & F.col("tokens").isNull(), F.col("piece")).otherwise(F.concat(F.lit("0x"), F.hex("text_hash")))
    summed = pieces.groupBy(*row, rare.alias("rare")).agg(F.sum("tokens").alias("known"), F.count("*").alias("times"), F.count_if(F.col("piece").isNull()).alias("copies"))
    costs = counted.select(F.col("piece").alias("rare"), "tokens")
    totals = summed.join(costs, "rare", "left").groupBy(*row).agg(F.sum(F.coalesce("known", F.lit(0)) + F.coalesce(F.col("tokens") * F.col("times"), F.lit(0))).alias("tokens"), F.sum("copies").alias("copies"))
    one = (F.col("tokens") / F.col("copies") + F.col("specials")).cast("long")
    return totals.select("doc_id", "n_bytes", one.alias("n_tokens"), F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("col")

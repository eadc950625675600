"""Mixing sources to target weights in fixed-length blocks.

The documents of each source form one long stream of words, cut into blocks
of equal length.  The mix is a row of slots, each filled by one block.  How
many slots a source gets follows from its target; each falls into a shard
drawn at random, so a shard's counts of sources are multinomial draws with
these totals.  Slots take their blocks through a pseudorandom permutation of
the source's block numbers, a new one for every pass over the source, and
are joined to the blocks by number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.config import cut_lineage
from panelforge.llm.sharding import range_of
from panelforge.llm.text import BLANKS, constant_array, free_name, let, text_or_empty, word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 256
# Parts of a source's stream that are laid out side by side.
STREAM_PARTS = 256
# Between a blank and the word after it.
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


@dataclass(frozen=True)
class SourceShare:
    """What the mix takes of one source: ``draws`` of its ``blocks`` blocks."""

    source: str | None
    size: int
    target: float
    blocks: int
    draws: int


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_passes: float) -> DataFrame:
    """Add each source's ``target`` to (source, source_size).

    Sources in code-point order, null last, take the weights in turn and
    share ``total_share`` of all words.  No target exceeds ``max_passes``
    times its source; the excess goes to the others by weight.  So every
    target is the smaller of that cap and level * weight, for one level,
    found from running sums over sources by the level at which they fill up.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(max_passes))
    everything = Window.partitionBy()
    filled_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    open_from_here = F.sum("weight").over(everything) - F.sum("weight").over(filled_first) + F.col("weight")
    left = F.sum("source_size").over(everything) * total_share - F.sum("cap").over(filled_first) + F.col("cap")
    levelled = weighted.withColumns({"level": left / open_from_here, "place": F.row_number().over(filled_first)})
    fits = F.col("level") <= F.col("cap") / F.col("weight") * (1 + 1e-12)
    level = F.min(F.when(fits, F.struct("place", "level"))).over(everything)["level"]
    return levelled.select("source", "source_size", F.least(F.col("cap"), F.coalesce(level, F.col("cap")) * F.col("weight")).alias("target"))


def stride(count: int, turn: int = 0) -> int:
    """A multiplier without common factor with ``count``, near its golden section; products stay within a long."""
    start = max(1, min(int(count * 0.6180339887) + turn, 2**62 // max(count, 1)))
    return next(a for a in range(start, start + count + 1) if gcd(a, count) == 1)


def permuted(index: Column, count: Column, multiplier: Column, shift: Column) -> Column:
    """A one-to-one map of 0..count-1 onto itself."""
    return (index * multiplier + F.pmod(shift, count)) % count


def drawn_blocks(shares: Sequence[SourceShare], spark, shards: int) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``source_no``, ``pass`` and ``block``."""
    drawn = [(i, s) for i, s in enumerate(shares) if s.draws]
    total = sum(s.draws for _, s in drawn)
    if not total:
        return spark.range(0).select(*[F.col("id").alias(c) for c in ("shard", "source_no", "pass", "block")])
    firsts = [sum(s.draws for _, s in drawn[:i]) for i in range(len(drawn))]

    def of(values: Sequence[int]) -> Column:
        return F.element_at(constant_array(values), F.col("place"))

    slots = spark.range(total).withColumnRenamed("id", "ticket").withColumn("place", range_of(F.col("ticket"), firsts))
    slots = slots.withColumns({"source_no": of([i for i, _ in drawn]), "turn": F.col("ticket") - of(firsts), "blocks": of([s.blocks for _, s in drawn]), "step": of([stride(s.blocks, i) for i, s in drawn])})
    slots = slots.withColumn("pass", F.floor(F.col("turn") / F.col("blocks")))
    block = permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.col("step"), F.xxhash64("source_no", "pass"))
    return slots.select(F.pmod(F.xxhash64("ticket", F.lit("shard")), F.lit(shards)).alias("shard"), "source_no", "pass", block.alias("block"))


@dataclass(frozen=True)
class Mix:
    """``documents``: one row per document with its place in its source's stream; ``pieces``: the part of each
    document in each block; ``slots``: the blocks drawn."""

    documents: DataFrame
    pieces: DataFrame
    slots: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_passes: float = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shards: int = 40,
) -> Mix:
    """Draw a mix of all documents in which each source's words come near its target.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is a
    source of its own.  Texts without words (null and empty ones) are listed
    with nothing taken.  Equal tables give equal mixes.  The sizes of sources,
    one row each, are the only thing the driver reads.
    """
    spark = docs.sparkSession
    tag = F.xxhash64("doc_id", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), tag.alias("tag"))
    sized = cut_lineage(sized.withColumn("part", F.pmod("tag", F.lit(STREAM_PARTS))), "sized")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = []
    for row in source_targets(sizes, weights, total_share, max_passes).orderBy(F.col("source").asc_nulls_last()).collect():
        blocks = -(-row["source_size"] // block_words)
        draws = min(round(row["target"] * blocks / max(row["source_size"], 1)), int(max_passes * blocks))
        shares.append(SourceShare(row["source"], row["source_size"], row["target"], blocks, draws))
    known = spark.createDataFrame([], "source string, source_no long, source_size long, target double")
    if shares:
        rows = [F.struct(F.lit(s.source).cast("string").alias("source"), F.lit(i).cast("long").alias("source_no"), F.lit(s.size).cast("long").alias("source_size"), F.lit(float(s.target)).alias("target")) for i, s in enumerate(shares)]
        known = spark.range(1).select(F.inline(F.array(*rows)))

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    first = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = parts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), first.alias("first"))
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("tag", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sized.withColumn("within", within).join(parts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
    placed = placed.withColumnRenamed("source", "from_source").join(F.broadcast(known), F.col("from_source").eqNullSafe(F.col("source")))
    documents = cut_lineage(placed.select("doc_id", "tag", "source_no", "size", "source_size", "target", (F.col("first") + F.col("within")).alias("start")), "streams")

    end = F.col("start") + F.col("size")
    spread = documents.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
    low, high = F.greatest("start", F.col("block") * block_words), F.least(end, (F.col("block") + 1) * block_words)
    pieces = spread.select("source_no", "start", "block", (low - F.col("start")).alias("from_word"), (high - low).alias("n_words"))
    return Mix(documents, pieces, drawn_blocks(shares, spark, shards))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Per document how many of its words the mix takes, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source)
    and ``taken``, one row per input row.  Takes the options of mix_sources.
    """
    mix = mix_sources(docs, **options)
    times = mix.slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = mix.pieces.join(times, ["source_no", "block"]).groupBy("source_no", "start").agg(F.sum(F.col("n_words") * F.col("times")).alias("taken"))
    found = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    # Documents without words share the start of the next one, and must not take its words.
    return mix.documents.join(taken, ["source_no", "start"], "left").select("doc_id", "size", "source_size", "target", found.alias("taken"))


def word_runs(text: Column, runs: Column) -> Column:
    """The stretches of a text that hold its words ``first`` to ``last`` - 1 for each of ``runs``, cut out unchanged."""
    with_blanks = F.split(F.btrim(text_or_empty(text), F.lit(BLANKS)), WORD_START)
    return let(with_blanks, lambda w: F.transform(runs, lambda r: F.rtrim(F.array_join(F.slice(w, (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int")), ""), F.lit(BLANKS))))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row per unbroken run of drawn words.

    A document that a pass over its source draws whole gives one row with its
    text unchanged.  Of one drawn in part, every run of neighbouring blocks
    gives a row of its own, cut from the text with its line breaks, so no row
    joins words that were apart; ``n_chars``, where present, is counted anew.
    Documents that no pass draws, such as those without words, are absent.
    Rows equal in id and text all follow the draws of the first.  Takes the
    options of mix_sources.
    """
    mix = mix_sources(docs, **options)
    drawn = mix.pieces.join(mix.slots.select("source_no", "pass", "block"), ["source_no", "block"])
    parts = drawn.groupBy("source_no", "start", "pass").agg(F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("parts"), F.sum("n_words").alias("drawn_words"))
    # A run begins where no drawn part ends, and ends where none begins.
    begins, ends = F.transform("parts", lambda p: p["from_word"]), F.transform("parts", lambda p: p["from_word"] + p["n_words"])
    runs = F.arrays_zip(F.array_except(begins, ends).alias("first"), F.array_except(ends, begins).alias("last"))
    parts = parts.select("source_no", "start", "drawn_words", runs.alias("runs"))
    firsts = mix.documents.where("size > 0").groupBy(F.col("doc_id").alias("of_id"), F.col("tag").alias("of_tag"), "size").agg(F.min(F.struct("source_no", "start")).alias("at")).select("of_id", "of_tag", "size", "at.*")
    draw = free_name(docs, "draw")
    draws = firsts.join(parts, ["source_no", "start"]).select(F.struct("of_id", "of_tag", "runs", (F.col("drawn_words") == F.col("size")).alias("whole")).alias(draw))
    same = (F.xxhash64("doc_id", "text") == F.col(draw)["of_tag"]) & F.col("doc_id").eqNullSafe(F.col(draw)["of_id"])
    texts = F.when(F.col(draw)["whole"], F.array("text")).otherwise(word_runs(F.col("text"), F.col(draw)["runs"]))
    mixed = docs.join(draws, same).withColumn("text", F.explode(texts))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length(text_or_empty(F.col("text"))).cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)

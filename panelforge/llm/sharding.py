"""Sharding a corpus into ranges of near-equal size with sampled splitters.

Records are ordered by a key made of a hash of the text and, below it, a
hash of the id.  A size-weighted sample of keys gives quantile boundaries for
many small ranges; their exact sizes are then measured, ranges that came out
overfull are subdivided, and neighbouring ranges make up the shards.

Boundaries lie between texts, so equal texts stay together, unless one text
alone overfills a range: that one is parted by the ids of its records.
Records equal in both cannot be told apart and are dealt out by count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.config import cut_lineage, discard_stage
from panelforge.llm.text import constant_array, free_name, text_or_empty

ROW_BYTES = 16
RANGES_PER_SHARD = 64
KEYS_PER_RANGE = 32
OVERFULL = 2.0
MAX_SPLITS = 8
ID_BITS = 24


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text and a fixed cost per row; a null text has no bytes."""
    return (F.octet_length(text_or_empty(text)) + ROW_BYTES).cast("long")


def record_key(doc_id: Column, text: Column) -> Column:
    """39 bits of text hash above ID_BITS bits of id hash."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text_or_empty(text)), ID_BITS + 1), ID_BITS)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ID_BITS))


def range_of(key: Column, boundaries: Sequence[int]) -> Column:
    """How many of the sorted boundaries are at or below the key, found in two short scans."""
    if not boundaries:
        return F.lit(0)
    step = max(1, round(len(boundaries) ** 0.5))
    block = F.size(F.filter(constant_array(boundaries[::step]), lambda b: b <= key)) - 1
    inside = F.slice(constant_array(boundaries), block * step + 1, step)
    return F.when(key < boundaries[0], 0).otherwise(block * step + F.size(F.filter(inside, lambda b: b <= key)))


def text_start(key: int) -> int:
    """The lowest key of the text that a key belongs to."""
    return key >> ID_BITS << ID_BITS


def sampled_boundaries(records: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantiles, cut between texts, of keys drawn with a chance in proportion to record size; equal tables draw equal keys."""
    chance = F.col("size") * F.lit(ranges * KEYS_PER_RANGE / max(total, 1))
    drawn = records.where(F.shiftrightunsigned(F.xxhash64("key", F.lit("draw")), 11) * F.lit(2.0**-53) < chance)
    at = constant_array((i / ranges for i in range(1, ranges)), "double")
    found = drawn.agg(F.percentile_approx("key", at, 20 * ranges)).first()[0]
    return sorted(set(map(text_start, found or [])))


def heavy_texts(records: DataFrame, target: float) -> list[int]:
    """First keys of the texts that fill a range by themselves; there cannot be more of them than ranges."""
    text = F.shiftleft(F.shiftright("key", ID_BITS), ID_BITS).alias("text")
    return [r["text"] for r in records.groupBy(text).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > target).collect()]


def measured_ranges(records: DataFrame, boundaries: list[int]) -> list:
    part = range_of(F.col("key"), boundaries).alias("range")
    return records.groupBy(part).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")).collect()


def subdivided(boundaries: list[int], sizes: Sequence, target: float) -> list[int]:
    """More boundaries inside every overfull range, as many as its size calls for; between texts where it holds several."""
    more = set(boundaries)
    for row in sizes:
        low, high = row["low"], row["high"]
        if row["bytes"] > OVERFULL * target and high > low:
            parts = min(int(row["bytes"] / target) + 1, high - low + 1)
            cuts = {low + (high - low + 1) * k // parts for k in range(1, parts)}
            if text_start(low) != text_start(high):
                cuts = {cut for cut in map(text_start, cuts) if cut > low} or {text_start(high)}
            more |= cuts
    return sorted(more)


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every record into one of ``shards`` shards of near-equal bytes.

    ``docs`` has ``doc_id`` and ``text``; all its columns are kept (columns
    named like a new one are replaced) and ``size``, ``shard`` (from 0) and
    ``slot`` (gapless from 0 within the shard) are added.  The same table
    always gives the same shards.  Null and empty texts count ROW_BYTES.
    A text repeated under many ids, and a record repeated as a whole, is
    spread over as many ranges as it fills.  A shard stays empty when there
    are too few records, and an empty table gives no rows.

    What the driver holds is the boundaries and the sizes of ranges, whose
    number follows from ``shards`` alone.
    """
    own = free_name(docs, "place")
    keyed = docs.withColumns({"size": record_size(F.col("text")), own: record_key(F.col("doc_id"), F.col("text"))})
    records = cut_lineage(keyed.select(F.col(own).alias("key"), "size"), "records")
    total = records.agg(F.sum("size")).first()[0] or 0
    target = total / (shards * RANGES_PER_SHARD)
    heavy = heavy_texts(records, target)
    boundaries = sorted({*sampled_boundaries(records, shards * RANGES_PER_SHARD, total), *heavy, *(text + (1 << ID_BITS) for text in heavy if text + (1 << ID_BITS) < 1 << 63)})
    for _ in range(MAX_SPLITS):
        sizes = measured_ranges(records, boundaries)
        finer = subdivided(boundaries, sizes, target)
        if finer == boundaries:
            break
        boundaries = finer
    else:
        sizes = measured_ranges(records, boundaries)
    discard_stage(records)

    # Ranges whose records are all alike and too many are laid out in pieces of ``per_piece`` records.
    per_piece = [0] * (len(boundaries) + 1)
    pieces = []
    for row in sorted(sizes, key=lambda r: r["range"]):
        each = row["rows"]
        if row["low"] == row["high"] and row["rows"] > 1 and row["bytes"] > OVERFULL * target:
            each = per_piece[row["range"]] = max(1, int(row["rows"] * target / row["bytes"]))
        pieces += [(row["range"], min(each, row["rows"] - first), row["bytes"] / row["rows"]) for first in range(0, row["rows"], each)]
    # Shard and first slot of every piece, and each range's first piece; a range without a record keeps zeros.
    shard_of, first_of, piece_of = [], [], [0] * (len(boundaries) + 1)
    before, filled = 0.0, [0] * shards
    for i, (number, rows, size) in enumerate(pieces):
        shard = min(shards - 1, int((before + rows * size / 2) * shards / total))
        if not i or pieces[i - 1][0] != number:
            piece_of[number] = i
        shard_of.append(shard)
        first_of.append(filled[shard])
        before, filled[shard] = before + rows * size, filled[shard] + rows

    def of(values: Sequence[int], at: Column) -> Column:
        return F.element_at(constant_array(values or [0]), at.cast("int") + 1)

    placed = keyed.withColumn(own, F.struct(F.col(own).alias("key"), range_of(F.col(own), boundaries).alias("range")))
    alike = [number for number, each in enumerate(per_piece) if each]
    in_range = F.row_number().over(Window.partitionBy(F.col(own)["range"]).orderBy(F.col(own)["key"], "doc_id")) - 1
    if alike:
        dealt = F.col(own)["range"].isin(alike)
        numbered = placed.where(~dealt).withColumn("slot", in_range.cast("long")).unionByName(_numbered_apart(placed.where(dealt), own))
    else:
        numbered = placed.withColumn("slot", in_range.cast("long"))
    each = of(per_piece, F.col(own)["range"])
    piece = of(piece_of, F.col(own)["range"]) + F.when(each > 0, F.floor(F.col("slot") / each)).otherwise(0)
    slot = of(first_of, piece) + F.when(each > 0, F.col("slot") % each).otherwise(F.col("slot"))
    return numbered.withColumns({"shard": of(shard_of, piece).cast("int"), "slot": slot}).drop(own)


def _numbered_apart(records: DataFrame, own: str) -> DataFrame:
    """Number the records of each range from 0 without bringing a range together: per written part, after those of earlier parts."""
    row = F.monotonically_increasing_id()
    written = cut_lineage(records.withColumn("slot", row), "alike")
    part, number = F.shiftright("slot", 33), F.col(own)["range"]
    counts = written.groupBy(number.alias("number"), part.alias("part")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("number").orderBy("part")) - F.col("n")
    before = free_name(records, "before")
    offsets = F.broadcast(counts.select(F.struct("number", "part", earlier.alias("earlier")).alias(before)))
    inside = F.row_number().over(Window.partitionBy(number, part).orderBy("slot")) - 1
    ranked = written.withColumns({"slot": inside.cast("long"), own: F.struct(F.col(own)["key"].alias("key"), number.alias("range"), part.alias("part"))})
    same = (F.col(own)["range"] == F.col(before)["number"]) & (F.col(own)["part"] == F.col(before)["part"])
    slots = {"slot": F.col("slot") + F.col(before)["earlier"], own: F.struct(F.col(own)["key"].alias("key"), F.col(own)["range"].alias("range"))}
    return ranked.join(offsets, same).withColumns(slots).drop(before)

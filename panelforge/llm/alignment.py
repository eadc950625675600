"""Links between the tokens of two tokenizers, scored by how many documents hold them.

Both tokenizers split the same bytes, and where both end a token the text is
cut into groups.  Every token of one side is linked to every token of the
other in its group.  Which links are typical shows in the number of documents
that hold the same pair of token ids.

Pairs are counted with inverted bitmaps.  Documents are numbered within
blocks, and each pair of a block gets a compressed bitmap of the documents
that hold it, with further bitmaps (planes) for the binary digits of how
often.  Bits are counted for the number of documents, and the same bitmaps
carry each pair's score back to its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import cut_lineage
from panelforge.llm.vocabulary import PRE_TOKEN, read_vocabulary

# A block ends at the first of these: documents (positions have 16 bits) or links.
BLOCK_TEXTS = 1 << 16
BLOCK_LINKS = 1 << 22
# Characters tokenized at once, unless one text has more.
SLICE_CHARS = 1 << 20
# Groups with more links than this are counted by distinct tokens instead of link by link.
WIDE_GROUP = 4096
# A bitmap of more documents than this takes less room as one bit per position.
LISTED = BLOCK_TEXTS // 16
DENSE_BYTES = BLOCK_TEXTS // 8
ID_BITS = 20


@dataclass(frozen=True)
class Aligned:
    """What is known of each text of a slice, and its links: keys of pair and text, with how often each occurs."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    keys: np.ndarray
    times: np.ndarray


def pair_key(a: np.ndarray, b: np.ndarray, text: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << ID_BITS | b) << 16 | text


class Aligner:
    """Aligns a byte-level vocabulary (A), given a blank before the text, with sentence pieces (B), which add it themselves."""

    def __init__(self, byte_level: dict[bytes, int], pieces: bytes) -> None:
        self.a = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=byte_level, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_length = np.zeros(max(byte_level.values()) + 1, np.int64)
        self.a_length[list(byte_level.values())] = list(map(len, byte_level))
        self.b_length = np.array(list(map(len, self.b_bytes)), np.int64)
        # Ids as they are written within a group and at its end, first for A and then for B.
        ends = [(len(self.a_length), "|"), (len(self.b_length), ";")]
        self.written = np.array([f"{i}{mark}" for size, last in ends for i in range(size) for mark in (",", last)], object)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(number) else piece.replace(chr(0x2581), " ").encode()

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where the tokens of B do not spell the text, as those of A always do."""
        if text:
            b = self.b.encode(text)
            if b"".join([self.b_bytes[i] for i in b]) == b" " + text.encode():
                return self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: list[str | None]) -> Aligned:
        """Align a slice of texts, laid end to end: both sides end a token wherever a text ends."""
        found = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(one[side]) for one in found], np.int64) for side in (0, 1))
        a, b = (np.concatenate([one[side] for one in found]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        edge = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.uint8)
        edge[ends_a] = 1
        edge[ends_b] += 1
        last_a, last_b = edge[ends_a] == 2, edge[ends_b] == 2
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        text_a = np.repeat(np.arange(len(texts)), n_a)
        group_text = text_a[last_a]

        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + (before_a + in_a)[group_b]] = 2 * (len(self.a_length) + b) + last_b
        stops = np.cumsum(n_a + n_b)
        groups = ["".join(self.written[order[start:stop]].tolist())[:-1] for start, stop in zip(stops - n_a - n_b, stops, strict=True)]

        links = in_a * in_b
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, group_text, links)
        partners = np.where(links <= WIDE_GROUP, in_b, 0)[group_a]
        among = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        keys = [pair_key(np.repeat(a, partners), b[np.repeat(before_b[group_a], partners) + among], np.repeat(text_a, partners))]
        times = [np.ones(len(keys[0]), np.int64)]
        for g in np.flatnonzero(links > WIDE_GROUP).tolist():
            of_a, a_times = np.unique(a[before_a[g] : before_a[g] + in_a[g]], return_counts=True)
            of_b, b_times = np.unique(b[before_b[g] : before_b[g] + in_b[g]], return_counts=True)
            keys.append(pair_key(np.repeat(of_a, len(of_b)), np.tile(of_b, len(of_a)), group_text[g]))
            times.append(np.outer(a_times, b_times).ravel())
        return Aligned(n_a, n_b, np.bincount(group_text, minlength=len(texts)), n_links, groups, np.concatenate(keys), np.concatenate(times))


def bitmaps(keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct pairs of sorted, distinct keys, and for each a bitmap of its texts.

    A bitmap is a list of 16-bit positions, or one bit for every position
    where that is shorter; its length tells which.
    """
    pairs, starts = np.unique(keys >> 16, return_index=True)
    positions, sizes = (keys & 0xFFFF).astype("<u2"), np.diff(np.append(starts, len(keys)))
    if sizes.max(initial=0) < LISTED:
        offsets = np.append(2 * starts, 2 * len(keys)).astype(np.int32)
        return pairs, pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(offsets), pa.py_buffer(positions)])
    maps = []
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        own = positions[start : start + size]
        if size >= LISTED:
            bits = np.zeros(BLOCK_TEXTS, bool)
            bits[own] = True
            maps.append(np.packbits(bits, bitorder="little").tobytes())
        else:
            maps.append(own.tobytes())
    return pairs, pa.array(maps, pa.binary())


def positions_in(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < DENSE_BYTES:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")).astype("<u2")


def texts_in(bitmap: Column) -> Column:
    """How many texts a bitmap holds."""
    return F.when(F.octet_length(bitmap) < DENSE_BYTES, F.octet_length(bitmap) / 2).otherwise(F.bitmap_count(bitmap)).cast("long")


@dataclass
class Block:
    """Links of up to BLOCK_TEXTS texts, gathered until they are written as bitmaps."""

    number: int
    texts: int = 0
    links: int = 0
    keys: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)

    def add(self, found: Aligned) -> None:
        self.keys.append(found.keys + self.texts)
        self.times.append(found.times)
        self.texts += len(found.n_a)
        self.links += len(found.keys)

    def planes(self) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
        """(weight, pairs, bitmaps): weight 0 for the texts that hold a pair, 2^k for those where digit k of its further links is set."""
        if not self.links:
            return
        keys, times = np.concatenate(self.keys), np.concatenate(self.times)
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        further = np.add.reduceat(times[order], starts) - 1
        yield 0, *bitmaps(keys)
        for digit in range(int(further.max()).bit_length()):
            yield 1 << digit, *bitmaps(keys[further >> digit & 1 == 1])


def aligned_blocks(docs: DataFrame, tokenizer_path: str, pieces_path: str, keep: Callable[[str], str]) -> DataFrame:
    """One row per text, with its block and position, and one per pair, weight and block, with its bitmap."""
    with open(pieces_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_vocabulary(tokenizer_path).ranks(), file.read()))
    of_text = [("position", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())]
    of_pair = [("pair", pa.int64()), ("weight", pa.int64()), ("texts", pa.binary())]
    schema = T.StructType.fromDDL("block long, position int, n_a long, n_b long, n_groups long, n_links long, groups string, pair long, weight long, texts binary").add(docs.schema["doc_id"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*shared.value)
        block = Block(TaskContext.get().partitionId() << 32)

        def rows(size: int, values: dict[str, pa.Array], id_type: pa.DataType) -> pa.RecordBatch:
            columns = {name: values.get(name, None) for name, _ in [*of_text, *of_pair]} | {"doc_id": values.get("doc_id")}
            types = dict([*of_text, *of_pair, ("doc_id", id_type)])
            filled = {name: pa.nulls(size, types[name]) if value is None else pa.array(value, types[name]) for name, value in columns.items()}
            return pa.RecordBatch.from_pydict({"block": pa.array(np.full(size, block.number)), **filled})

        def written(id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            for weight, pairs, maps in block.planes():
                yield rows(len(pairs), {"pair": pairs, "weight": np.full(len(pairs), weight), "texts": maps}, id_type)

        id_type = pa.int64()
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].to_pylist()
            id_type = ids.type
            for start, stop in slices(texts, SLICE_CHARS):
                if block.links >= BLOCK_LINKS or block.texts + stop - start > BLOCK_TEXTS:
                    yield from written(id_type)
                    block = Block(block.number + 1)
                found = align(texts[start:stop])
                at = np.arange(block.texts, block.texts + stop - start)
                yield rows(stop - start, {"position": at, "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": found.n_links, "groups": [keep(g) for g in found.groups], "doc_id": ids[start:stop]}, id_type)
                block.add(found)
        yield from written(id_type)

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def slices(texts: list[str | None], most: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of up to ``most`` characters; a longer text is a run of its own."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text or "") > most:
            yield start, i
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def returned_scores(block: pa.Table) -> pa.Table:
    """Add up what the pairs of one block bring to each of its texts."""
    sums = {"n_best": np.zeros(BLOCK_TEXTS, np.int64), "count_sum": np.zeros(BLOCK_TEXTS, np.int64)}
    for part in block.to_batches(max_chunksize=1 << 16):
        held = [positions_in(bitmap) for bitmap in part["texts"].to_pylist()]
        at, sizes = np.concatenate(held), np.array(list(map(len, held)))
        # The first bitmap of a pair stands for one link in each text.
        links = np.maximum(part["weight"].to_numpy(), 1)
        for name, score in (("n_best", part["best"].cast(pa.int64())), ("count_sum", part["documents"])):
            np.add.at(sums[name], at, np.repeat(links * score.to_numpy(), sizes))
    reached = np.flatnonzero(sums["count_sum"])
    return pa.table({"block": np.full(len(reached), block["block"][0].as_py()), "position": reached.astype(np.int32), **{name: of[reached] for name, of in sums.items()}})


def token_links(docs: DataFrame, tokenizer_path: str, pieces_path: str, keep: Callable[[str], str] = str) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text and score the links.

    ``docs`` has ``doc_id`` and ``text``.  ``tokenizer_path`` names a byte-level
    tokenizer (A), ``pieces_path`` a sentence-piece model with byte fallback
    (B).  Returns one row per input row: ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of
    ids is held by as many documents as any pair of the same A id),
    ``count_sum`` (the documents that hold each link's pair, summed over the
    links) and ``groups``, written a1,a2|b1;a3|b2,b3 and passed through
    ``keep``, for callers that want no more than a digest.  Null and empty
    texts, and texts that B changes, have no tokens: zeros and empty groups.
    """
    found = cut_lineage(aligned_blocks(docs, tokenizer_path, pieces_path, keep), "alignment")
    maps = found.where("pair is not null").select("block", "pair", "weight", "texts")
    counts = maps.where("weight = 0").groupBy("pair").agg(F.sum(texts_in(F.col("texts"))).alias("documents"))
    counts = cut_lineage(counts.withColumn("a", F.shiftright("pair", ID_BITS)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    scores = counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    # Blocks are of bounded size, so each can be added up in one task.
    sums = maps.join(scores, "pair").groupBy("block").applyInArrow(returned_scores, "block long, position int, n_best long, count_sum long")
    texts = found.where("position is not null").select("block", "position", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    scored = texts.join(sums, ["block", "position"], "left")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups")

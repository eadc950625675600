"""Fill-in-the-middle documents: a text's middle moves to its end, behind marks, for a model to learn infilling.

A text is kept as a row of frames, each compressed by itself, with running
counts of lines and characters.  A cut after a given line is found from the
counts, and only the frame it falls in is decompressed and divided; all
other frames are put in their new order as they are.  One after another, the
frames of a result form an ordinary zstandard file.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_CHARS = 1 << 16
LEVEL = 1
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def packed(text: str) -> bytes:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=True).compress(text.encode())


def unpacked(frame: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(frame).decode()


@dataclass(frozen=True)
class FramedText:
    """``frames`` in order; ``breaks`` and ``chars`` are the line breaks and characters up to the end of each."""

    frames: tuple[bytes, ...]
    breaks: tuple[int, ...]
    chars: tuple[int, ...]
    n_lines: int

    @classmethod
    def of(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        frames, breaks, chars = [], [0], [0]
        for start in range(0, len(text), frame_chars):
            part = text[start : start + frame_chars]
            frames.append(packed(part))
            breaks.append(breaks[-1] + part.count("\n"))
            chars.append(chars[-1] + len(part))
        return cls(tuple(frames), tuple(breaks[1:]), tuple(chars[1:]), breaks[-1] + (text != "" and text[-1] != "\n"))

    def after_line(self, line: int) -> int:
        """How many characters the first ``line`` lines have."""
        if line == 0:
            return 0
        at = bisect_left(self.breaks, line)
        if at == len(self.frames):
            return self.chars[-1]
        part, place = unpacked(self.frames[at]), -1
        for _ in range(line - (self.breaks[at - 1] if at else 0)):
            place = part.index("\n", place + 1)
        return self.chars[at] - len(part) + place + 1

    def between(self, start: int, end: int) -> list[bytes]:
        """Frames of the characters from ``start`` to ``end``; whole frames are passed on without decompressing them."""
        found = []
        at = bisect_left(self.chars, start + 1)
        while start < end:
            before = self.chars[at - 1] if at else 0
            stop = min(end, self.chars[at])
            whole = start == before and stop == self.chars[at]
            found.append(self.frames[at] if whole else packed(unpacked(self.frames[at])[start - before : stop - before]))
            start, at = stop, at + 1
        return found


@dataclass(frozen=True)
class Infilling:
    """How texts are cut: ``seed`` draws the cuts, ``moved`` and ``suffix_first`` are percentages of documents."""

    seed: int = 7
    moved: int = 100
    suffix_first: int = 50
    frame_chars: int = FRAME_CHARS

    def draws(self, doc_id: object) -> list[int]:
        """Four 32-bit numbers that depend on the seed and the id alone; a null id counts as empty text."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]

    def __call__(self, doc_id: object, text: str | None) -> dict:
        text = text or ""
        framed = FramedText.of(text, self.frame_chars)
        first, second, move, order = self.draws(doc_id)
        if not text or any(mark in text for mark in MARKS) or move % 100 >= self.moved:
            return {"n_lines": framed.n_lines, "form": PLAIN, "prefix_chars": None, "middle_chars": None, "frames": list(framed.frames)}
        cuts = sorted((first % (framed.n_lines + 1), second % (framed.n_lines + 1)))
        start, end = map(framed.after_line, cuts)
        prefix, middle, suffix = framed.between(0, start), framed.between(start, end), framed.between(end, framed.chars[-1])
        if order % 100 < self.suffix_first:
            form, frames = SUFFIX_FIRST, [packed(SUFFIX), *suffix, packed(PREFIX), *prefix, packed(MIDDLE), *middle]
        else:
            form, frames = PREFIX_FIRST, [packed(PREFIX), *prefix, packed(SUFFIX), *suffix, packed(MIDDLE), *middle]
        return {"n_lines": framed.n_lines, "form": form, "prefix_chars": start, "middle_chars": end - start, "frames": frames}


def restored(output: str, form: str) -> tuple[str, str, str]:
    """Prefix, middle and suffix of the original text, from a result and its form."""
    if form == PLAIN:
        return output, "", ""
    first, second = (SUFFIX, PREFIX) if form == SUFFIX_FIRST else (PREFIX, SUFFIX)
    one, _, rest = output.removeprefix(first).partition(second)
    two, _, middle = rest.partition(MIDDLE)
    return (two, middle, one) if form == SUFFIX_FIRST else (one, middle, two)


def infilled(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """Rearrange every whole text for infilling.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_lines``,
    ``form``, ``prefix_chars``, ``middle_chars`` and ``frames`` (the result, see
    unpacked_text), one row per input row.  A text is cut after two lines
    drawn from its id into prefix, middle and suffix.  Null and empty texts,
    and texts that hold a mark already, stay plain, without lengths.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_lines long, form string, prefix_chars long, middle_chars long, frames array<binary>").fields])
    columns = pa.schema([("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary()))])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"]
            made = pa.Table.from_pylist([how(i.as_py(), t.as_py()) for i, t in zip(ids, texts, strict=True)], columns)
            yield from made.add_column(0, "doc_id", ids).combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def unpacked_text(frames: Column) -> Column:
    """The text that a row of frames holds."""

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(["".join(map(unpacked, row)) for row in rows], dtype=object)

    return of_batch(frames)


def _digest(parts: Iterable[str]) -> str:
    whole = hashlib.sha256()
    for part in parts:
        whole.update(part.encode())
    return whole.hexdigest()


def digests(frames: Column, form: Column) -> Column:
    """``output_sha256`` of each result, read frame by frame, and ``restored_sha256`` of the text put back in order."""

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def of_batch(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for rows, forms in batches:
            made = [(_digest(map(unpacked, row)), _digest(restored("".join(map(unpacked, row)), form))) for row, form in zip(rows, forms, strict=True)]
            yield pd.DataFrame(made, columns=["output_sha256", "restored_sha256"])

    return of_batch(frames, form)

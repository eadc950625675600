"""Column expressions over texts that several operators share.

A word is a maximal run of characters other than the six ASCII blanks
(space, tab, newline, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(text_or_empty(text), r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def utf8_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes; a null text counts as empty."""
    return F.crc32(F.encode(text_or_empty(text), "UTF-8"))


def constant_array(values: Iterable[float], kind: str = "bigint") -> Column:
    """A literal array of numbers, planned as one constant however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def free_name(table: DataFrame, stem: str) -> str:
    """A name for an internal column that no column of the table has, in whatever case."""
    taken = {name.lower() for name in table.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem

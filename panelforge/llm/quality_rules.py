"""Quality rules for texts, run as a short-circuit cascade.

A document is rejected by the first rule it fails, so a rule only runs on
documents that passed the ones before it.  The order is chosen by
measurement: each rule runs on a small sample, which gives its cost and the
share of documents it rejects, and rules with the most rejections per
second go first.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import BLANKS, free_name, let, text_or_empty, words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3
SAMPLE_ROWS = 500
LOOKUP_WINDOWS = 32
# A rule's least time on the sample; smaller differences between two jobs are noise.
LEAST_SECONDS = 0.001


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(text_or_empty(text), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def window_hashes(found: Column) -> Column:
    """A 64-bit hash of every run of WINDOW_WORDS words."""
    n = F.greatest(F.size(found) - WINDOW_WORDS + 1, F.lit(0))
    single = F.transform(found, lambda word: F.xxhash64(word))

    def combined(hashes: Column) -> Column:
        whole = F.slice(hashes, F.lit(1), n)
        for k in range(1, WINDOW_WORDS):
            whole = F.zip_with(whole, F.slice(hashes, F.lit(k + 1), n), lambda a, b: F.xxhash64(a, b))
        return whole

    return let(single, combined)


def neighbours_equal(ordered: Column, value: Callable[[Column], Column], result: Callable[[Column, Column], Column]) -> Column:
    """``result`` of each element and the next where both have the same ``value``."""
    following = F.slice(ordered, F.lit(2), F.size(ordered))
    return F.filter(F.zip_with(following, ordered, lambda b, a: F.when(value(a) == value(b), result(a, b))), lambda x: x.isNotNull())


def words_in_repeats(found: Column) -> Column:
    """Words that lie in a window found twice or more in the text, the first find included.

    Most texts repeat few windows, whose places are looked up in a short
    list; texts with many repeats sort all windows together with their places.
    """

    def covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + WINDOW_WORDS - 1)))))

    def by_lookup(windows: Column, repeated: Column) -> Column:
        placed = F.transform(windows, lambda window, at: F.when(F.array_contains(repeated, window), at))
        return covered(F.filter(placed, lambda at: at.isNotNull()))

    def by_sorting(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        return let(placed, lambda rows: covered(F.array_distinct(F.flatten(neighbours_equal(rows, lambda x: x["window"], lambda a, b: F.array(a["at"], b["at"]))))))

    def count(windows: Column) -> Column:
        repeated = let(F.sort_array(windows), lambda rows: F.array_distinct(neighbours_equal(rows, lambda x: x, lambda a, b: a)))
        return let(repeated, lambda few: F.when(F.size(few) == 0, 0).when(F.size(few) <= LOOKUP_WINDOWS, by_lookup(windows, few)).otherwise(by_sorting(windows)))

    return let(window_hashes(found), count)


# Measures of the list of a text's words, and of the text itself.
WORD_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda found: F.size(found).cast("long"),
    "word_chars": lambda found: F.length(F.array_join(found, "")).cast("long"),
    "n_repeat_words": lambda found: words_in_repeats(found).cast("long"),
}
TEXT_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_symbols": lambda text: F.regexp_count(text_or_empty(text), F.lit(SYMBOLS)).cast("long"),
    "n_dup_lines": duplicate_lines,
    "n_lines": lambda text: F.size(F.split(text_or_empty(text), "\n")).cast("long"),
    "n_capitals": lambda text: F.regexp_count(text_or_empty(text), F.lit(r"\p{Lu}")).cast("long"),
}


def word_measures(text: Column) -> Column:
    """All measures of a text's words in one struct, the text split once."""
    return let(words(text), lambda found: F.struct(*[measure(found).alias(name) for name, measure in WORD_MEASURES.items()]))


@dataclass(frozen=True)
class Rule:
    """``fails`` maps a function that gives a measure by name to a never-null boolean."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m("n_words") < 50),
    Rule("repetitive", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m("n_symbols") > 30 * m("n_words")),
    Rule("capitals", lambda m: 100 * m("n_capitals") > 40 * m("word_chars")),
    Rule("odd_words", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words"))),
    Rule("repeated_lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
)


def measured(docs: DataFrame, names: tuple[str, ...], found: Column) -> Callable[[str], Column]:
    """Measures by name: columns of ``docs`` where listed in ``names``, else computed when asked for, from the text or its words ``found``."""

    def measure(name: str) -> Column:
        if name in names:
            return docs[name]
        return WORD_MEASURES[name](found) if name in WORD_MEASURES else TEXT_MEASURES[name](docs["text"])

    return measure


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...], ready: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on up to ``sample_rows`` rows, most first.

    Each task of the sample stops reading after that many rows.  A rule is
    timed on its second run, when its code is compiled, and without the time
    that a job takes to look at the sample and do nothing.  The words are
    split beforehand, as the rules share them.
    """
    found = free_name(docs, "found")
    # Kept once without words: Spark would otherwise split all rows that its tasks offer for the sample.
    texts = docs.select("text", *ready).limit(sample_rows).persist()
    sample = texts.withColumn(found, words(F.col("text"))).persist()
    measure = measured(sample, ready, sample[found])

    def timed(fails: Column) -> tuple[int, float]:
        rejected = sample.agg(F.count_if(fails))
        rejected.first()
        began = time.perf_counter()
        n = rejected.first()[0]
        return n, time.perf_counter() - began

    try:
        sample.count()
        _, idle = timed(F.col(found).isNull())
        trials = {rule.name: timed(rule.fails(measure)) for rule in rules}
    finally:
        sample.unpersist()
        texts.unpersist()
    return sorted(rules, key=lambda rule: -trials[rule.name][0] / max(trials[rule.name][1] - idle, LEAST_SECONDS))


def kept_by_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, ready: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS) -> Column:
    """True for documents that pass every rule, false for the others.

    ``docs`` has a ``text`` column; ``ready`` names measures it already holds
    as columns.  Null and blank texts have no words and fail ``too_short``.
    Repeated rows get equal verdicts, an empty table is fine, and other
    columns are neither read nor changed.
    """
    order = cascade_order(docs, rules, ready, sample_rows)

    def verdict(found: Column) -> Column:
        measure, kept = measured(docs, ready, found), F.lit(True)
        for rule in reversed(order):
            kept = F.when(rule.fails(measure), False).otherwise(kept)
        return kept

    # The text is split only where a rule may still ask for its words.
    found = words(docs["text"])
    return verdict(found) if set(WORD_MEASURES) <= set(ready) else let(found, verdict)


def quality_report(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document the basic counts, whether the two basic rules reject it, and the verdict of all rules.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``, one row
    per input row.
    """
    ready = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.col("text")
    counted = docs.select("doc_id", "text", word_measures(text).alias("of_words"), *[TEXT_MEASURES[name](text).alias(name) for name in ("n_symbols", "n_dup_lines")]).select("*", "of_words.*").drop("of_words")
    measure = measured(counted, ready, words(text))
    base_failed = BASE_RULES[0].fails(measure) | BASE_RULES[1].fails(measure)
    return counted.select("doc_id", *ready, base_failed.alias("base_failed"), kept_by_rules(counted, RULES, ready, sample_rows).alias("kept"))

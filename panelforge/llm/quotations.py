"""Conversations from quoting messages, such as mail or forum posts.

A reply quotes what it answers, each line led by a ``>`` per level.  All that
a message quotes at one level is a passage.  Passages are hashed without
marks, case, spacing and line breaks, and looked up among the texts that
earlier messages wrote themselves; together with the passage one level
deeper first, which tells apart equal texts of different conversations.
Where no message wrote the whole passage, single lines and pairs of lines
name candidates, and the one that wrote most of the passage is taken.

The message found becomes the parent, and following parents up to the first
message gives the conversation and each message's place in it.  Where the
message answered is missing or blank, what it quoted in turn still names the
one before it, so deeper levels of quotation link as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.config import cut_lineage, discard_stage
from panelforge.llm.text import BLANKS, text_or_empty

QUOTE_MARKS = r"^(?:\s{0,3}>)+"
# Slices of the time line, so that a line written by everyone is not looked up in one task.
TIME_SLICES = 256
MAX_DOUBLINGS = 40


def quoted_lines(text: Column) -> Column:
    """The lines of a text as (level, line), without their quote marks; level 0 is the writer's own."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 0)
        return F.struct((F.length(marks) - F.length(F.translate(marks, ">", ""))).alias("level"), F.regexp_replace(line, QUOTE_MARKS + " ?", "").alias("line"))

    return F.transform(F.split(text_or_empty(text), "\r?\n"), parsed)


def own_text(text: Column) -> Column:
    """The text without quoted lines, and without blanks around what remains."""
    own = F.filter(quoted_lines(text), lambda part: part["level"] == 0)
    return F.btrim(F.array_join(F.transform(own, lambda part: part["line"]), "\n"), F.lit(BLANKS))


def line_hash(line: Column) -> Column:
    """Equal for lines or passages that differ in case and blanks only."""
    return F.xxhash64(F.lower(F.btrim(F.regexp_replace(line, r"\s+", " "))))


def written_before(quotes: DataFrame, writings: DataFrame) -> DataFrame:
    """Match each quoted hash to the latest earlier message that wrote it.

    ``quotes`` has (message_id, sent, hash, level, rank), ``writings``
    (message_id, sent, hash).  Both are laid on one time line per hash and cut
    into slices; each slice starts from the last writer of the slices before
    it, so the rows of a very common hash are spread over many tasks.  Returns
    (reply, level, rank, writer).
    """
    either = quotes.select("hash", "sent", F.col("message_id").alias("reply"), "level", "rank", F.lit(None).cast("struct<sent:bigint,message_id:bigint>").alias("writer")).union(
        writings.select("hash", "sent", F.lit(None).cast("bigint"), F.lit(None).cast("int"), F.lit(None).cast("int"), F.struct("sent", "message_id"))
    )
    ends = writings.agg(F.min("sent"), F.max("sent")).first()
    low, width = ends[0] or 0, max(1, ((ends[1] or 0) - (ends[0] or 0)) // TIME_SLICES + 1)
    sliced = either.withColumn("slice", F.floor((F.col("sent") - low) / width))
    # Only what someone quotes matters.
    wanted = sliced.join(quotes.select("hash").distinct(), "hash", "left_semi")
    latest = wanted.groupBy("hash", "slice").agg(F.max("writer").alias("latest"))
    earlier = Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("hash", "slice", F.max("latest").over(earlier).alias("carried"))
    # A writer at the same moment as the reply does not count as earlier.
    so_far = Window.partitionBy("hash", "slice").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    found = wanted.withColumn("inside", F.max("writer").over(so_far)).where("reply is not null").join(carried, ["hash", "slice"])
    return found.select("reply", "level", "rank", F.coalesce("inside", "carried").alias("writer")).where("writer is not null")


def passages(messages: DataFrame) -> DataFrame:
    """(message_id, sent, level, alone, nested) for every level at which a message has text.

    ``alone`` is the hash of the passage, ``nested`` that of the passage and
    the one a level deeper, null where there is none deeper.
    """
    filled = F.filter(quoted_lines(F.col("text")), lambda part: F.btrim(part["line"], F.lit(BLANKS)) != "")
    parsed = messages.select("message_id", "sent", filled.alias("parts"))

    def joined(level: Column) -> Column:
        return line_hash(F.array_join(F.transform(F.filter("parts", lambda part: part["level"] == level), lambda part: part["line"]), " "))

    levels = F.array_sort(F.array_distinct(F.transform("parts", lambda part: part["level"])))
    hashed = parsed.select("message_id", "sent", F.transform(levels, lambda level: F.struct(level.alias("level"), joined(level).alias("alone"))).alias("found"))
    deeper = F.transform("found", lambda one: F.struct(one["level"].alias("level"), one["alone"].alias("alone"), F.get(F.filter("found", lambda other: other["level"] == one["level"] + 1)["alone"], F.lit(0)).alias("next")))
    each = hashed.select("message_id", "sent", F.inline(deeper))
    return each.select("message_id", "sent", "level", "alone", F.when(F.col("next").isNotNull(), F.xxhash64("alone", "next")).alias("nested"))


def passage_writers(found: DataFrame) -> DataFrame:
    """(reply, level, writer): the first level of each reply that an earlier message wrote as a whole."""
    keys = F.explode(F.array(F.struct(F.lit(0).alias("rank"), F.col("alone").alias("hash")), F.struct(F.lit(1).alias("rank"), F.col("nested").alias("hash")))).alias("key")
    keyed = found.select("message_id", "sent", "level", keys).select("message_id", "sent", "level", "key.*").where("hash is not null")
    matched = written_before(keyed.where("level > 0"), keyed.where("level = 0"))
    best = matched.groupBy("reply").agg(F.max(F.struct(-F.col("level"), "rank", "writer")).alias("best"))
    return best.select("reply", (-F.col("best.col1")).alias("level"), "best.writer")


def line_writers(messages: DataFrame, open_levels: DataFrame) -> DataFrame:
    """(reply, level, most, weight, writer): who wrote how much of the passages in ``open_levels`` (message_id, level).

    The latest earlier writers of each line and of each two neighbouring lines
    are candidates, and every candidate is credited with all lines it wrote.
    ``most`` tells whether these are at least half of the passage.
    """
    filled = F.filter(quoted_lines(F.col("text")), lambda part: F.btrim(part["line"], F.lit(BLANKS)) != "")
    lines = messages.select("message_id", "sent", F.posexplode(filled).alias("place", "part")).select("message_id", "sent", "place", "part.level", line_hash(F.col("part.line")).alias("hash"), F.length("part.line").cast("long").alias("weight"))
    lines = lines.join(open_levels.withColumn("open", F.lit(True)), ["message_id", "level"], "left").where("open or level = 0")
    following = F.lead("hash").over(Window.partitionBy("message_id", "level").orderBy("place"))
    lines = cut_lineage(lines.withColumn("pair", F.xxhash64("hash", following)), "lines")
    keyed = lines.select("message_id", "sent", "level", F.lit(0).alias("rank"), F.explode(F.array("hash", "pair")).alias("hash"))
    candidates = written_before(keyed.where("level > 0"), keyed.where("level = 0")).select("reply", "level", "writer").distinct()
    quoted = lines.where("level > 0").groupBy(F.col("message_id").alias("reply"), "level", "hash").agg(F.sum("weight").alias("weight"))
    whole = quoted.groupBy("reply", "level").agg(F.sum("weight").alias("whole"))
    own = lines.where("level = 0").select(F.col("message_id").alias("writer_id"), "hash").distinct()
    credited = candidates.withColumn("writer_id", F.col("writer.message_id")).join(quoted, ["reply", "level"]).join(own, ["writer_id", "hash"])
    votes = credited.groupBy("reply", "level", "writer").agg(F.sum("weight").alias("weight")).join(whole, ["reply", "level"])
    return votes.select("reply", "level", (2 * F.col("weight") >= F.col("whole")).alias("most"), "weight", "writer")


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) for every message that quotes an earlier one.

    The first level of quotation whose passage an earlier message wrote, as a
    whole or at least half of it, names the parent.  Only without any such
    level does a smaller part count.
    """
    found = cut_lineage(passages(messages), "passages")
    whole = cut_lineage(passage_writers(found), "writers")
    reached = whole.select(F.col("reply").alias("message_id"), F.col("level").alias("reached"))
    open_levels = cut_lineage(found.where("level > 0").join(reached, "message_id", "left").where("reached is null or level < reached").select("message_id", "level"), "open")
    choices = whole.select("reply", "level", F.lit(True).alias("most"), F.lit(0).cast("long").alias("weight"), "writer")
    if not open_levels.isEmpty():
        choices = choices.union(line_writers(messages, open_levels))
    best = choices.groupBy("reply").agg(F.max(F.struct("most", -F.col("level"), "weight", "writer")).alias("best"))
    return best.select(F.col("reply").alias("message_id"), F.col("best.writer.message_id").alias("parent_id"))


def followed_up(links: DataFrame) -> DataFrame:
    """Each linked message's first ancestor and how many steps away it is.

    Every round doubles the steps, and only messages that have not reached a
    first message yet take part in it.
    """
    settled, climbing = None, cut_lineage(links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth")), "ancestors")
    for _ in range(MAX_DOUBLINGS):
        known = climbing if settled is None else settled.union(climbing)
        further = known.select(F.col("message_id").alias("root"), F.col("root").alias("next_root"), F.col("depth").alias("more"))
        joined = climbing.join(further, "root", "left")
        moved = joined.select("message_id", F.coalesce("next_root", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("more").isNull().alias("arrived"))
        moved = cut_lineage(moved, "ancestors")
        discard_stage(climbing)
        arrived, climbing = moved.where("arrived").drop("arrived"), moved.where("not arrived").drop("arrived")
        settled = arrived if settled is None else settled.union(arrived)
        if climbing.isEmpty():
            return settled
    raise RuntimeError("replies form a chain too long to follow")


def conversations(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote, and take the quotations out.

    ``messages`` has ``message_id`` (long, unique), ``sent`` (long, a time or
    running number), ``role`` and ``text``.  Returns one row per message with
    an id and a time: ``conversation_id`` (the first message's id), ``turn``
    (replies between it and the first message), ``message_id``,
    ``parent_id``, ``role`` and ``text`` without quoted lines.  Ordered by
    turn, every message follows the one it answers.  A message that quotes
    nothing, or nothing known, starts a conversation; null and empty texts
    do so with an empty text.
    """
    known = messages.select("message_id", "sent", "role", "text").where("message_id is not null and sent is not null")
    links = cut_lineage(reply_links(known), "replies")
    placed = followed_up(links).join(links, "message_id")
    return known.join(placed, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("turn"),
        "message_id",
        "parent_id",
        "role",
        own_text(F.col("text")).alias("text"),
    )

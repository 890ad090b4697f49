"""Conversations rebuilt from quotations.

Messages answer others by quoting them with one '>' a line and level.  Quoted lines
next to each other form a passage, whose sentences don't depend on where a mail program
broke its lines.  Each quoted sentence and line is traced by its hash to the latest
earlier message that wrote it, the message quoted most at the lowest level becomes the
parent, and the messages are put in reply order without their quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewloom.session import materialize

QUOTE = r"^[ \t]*((?:>[ \t]?)+)"
SENTENCE_END = r"[.!?]+\s+|\n"


def parse_lines(text: Column) -> Column:
    """Lines of a text as array<struct<level int, body string>>; level 0 is the message's own."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    return F.transform(lines, lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE, "").alias("body")))


def sentences(lines: Column) -> Column:
    """Sentences of the passages of each level, like ``parse_lines``; other levels and blank lines part passages."""
    def of_level(level: Column) -> Column:
        inside = F.transform(lines, lambda x: F.when((x["level"] == level) & (F.trim(x["body"]) != ""), x["body"])
                             .otherwise("\n"))
        return F.transform(F.split(F.array_join(inside, " "), SENTENCE_END),
                           lambda sentence: F.struct(level.alias("level"), sentence.alias("body")))
    return F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), of_level))


def normalised(body: Column) -> Column:
    """A line or sentence without case, outer blanks, and differences in blanks and signs."""
    return F.trim(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " "))


def own_text(lines: Column) -> Column:
    """The message without quoted lines."""
    own = F.filter(lines, lambda x: x["level"] == 0)
    return F.trim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"))


# What tells messages apart; a thread or message_id may be null.
MESSAGE = ("thread", "message_id", "version")


def _add(messages: DataFrame, more: DataFrame, how: str = "inner") -> DataFrame:
    """Messages with the further columns that ``more`` has of each."""
    more = more.withColumnsRenamed({c: f"_{c}" for c in MESSAGE})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MESSAGE])
    return messages.join(more, same, how).drop(*[f"_{c}" for c in MESSAGE])


def reply_order(messages: DataFrame) -> DataFrame:
    """Link messages by what they quote and order them by reply.

    ``messages`` has thread, message_id (bigint, ascending in time within its thread), role and
    text.  Returns thread, message_id, version, role, parent_id, parent_version, root_id,
    root_version, depth and text without quotes.  Sorting by thread, root_id, root_version and
    message_id gives every conversation in reply order: each message stands after the one that it
    answers.  Messages that quote nothing known start a conversation.  Only
    earlier messages of the same thread are parents, so replies form trees.  Null
    texts are empty.

    Only rows equal in all four columns are one message.  Different messages with one thread and
    message_id are told apart by ``version``, a hash of role and text.  A message without
    message_id has no place in time: it starts a conversation of its own and has no answers.
    """
    version = F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    once = messages.select("thread", "message_id", "role", "text").distinct()
    parsed = materialize(once.select("thread", "message_id", version.alias("version"), "role",
                                     parse_lines(F.col("text")).alias("lines")), "messages")
    lines = parsed.where("message_id is not null").select(*MESSAGE, F.explode(F.concat("lines", sentences(F.col("lines")))).alias("line")) \
        .select(*MESSAGE, "line.level", normalised(F.col("line.body")).alias("line")) \
        .where("line <> ''").withColumn("hash", F.xxhash64("thread", "line"))
    # In order of time, quotes before the writers of the same message_id, the last writer so far is the one quoted.
    own = F.col("level") == 0
    so_far = Window.partitionBy("hash").orderBy("message_id", own, "version") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    writer = F.last(F.when(own, F.struct("message_id", "version")), ignorenulls=True).over(so_far)
    votes = lines.select(*MESSAGE, "level", "hash", F.length("line").alias("size")).distinct() \
        .withColumn("writer", writer).where("level > 0 and writer is not null") \
        .groupBy(*MESSAGE, "level", "writer").agg(F.sum("size").alias("size"))
    parents = votes.groupBy(*MESSAGE).agg(
        F.min(F.struct("level", -F.col("size"), -F.col("writer.message_id"), "writer")).alias("best")) \
        .select(*MESSAGE, F.col("best.writer.message_id").alias("parent_id"),
                F.col("best.writer.version").alias("parent_version"))
    roots = _roots(_add(parsed.select(*MESSAGE), parents, "left"))
    return _add(parsed, roots).select(*MESSAGE, "role", "parent_id", "parent_version", "root_id", "root_version",
                                      "depth", own_text(F.col("lines")).alias("text"))


def _roots(linked: DataFrame) -> DataFrame:
    """The first message of each conversation and how many answers lead to each message.

    Every message points to an ancestor and takes over that one's pointer in each
    round, which doubles the distance.  Only those that have not met their root go on.
    """
    first = F.col("parent_version").isNull()
    state = materialize(linked.select(
        "*", F.coalesce("parent_id", "message_id").alias("root_id"),
        F.coalesce("parent_version", "version").alias("root_version"),
        (~first).cast("int").alias("depth"), first.alias("done")), "replies")
    known, open_ = state.where("done"), state.where("not done")
    while open_.limit(1).count():
        above = known.union(open_).select(
            F.col("thread").alias("t"), F.col("message_id").alias("m"), F.col("version").alias("v"),
            F.col("root_id").alias("next_id"), F.col("root_version").alias("next_version"),
            F.col("depth").alias("more"), F.col("done").alias("ended"))
        same = F.col("thread").eqNullSafe(F.col("t")) & (F.col("root_id") == F.col("m")) \
            & (F.col("root_version") == F.col("v"))
        step = materialize(
            open_.join(above, same)
            .select(*MESSAGE, "parent_id", "parent_version", F.col("next_id").alias("root_id"),
                    F.col("next_version").alias("root_version"),
                    (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done")), "replies")
        known, open_ = known.union(step.where("done")), step.where("not done")
    return known.drop("done")

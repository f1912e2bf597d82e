"""Rebuilds conversations from messages that quote what they answer.

A line's quote level is the number of its leading ">" signs. What a message quotes at level one and
deeper is, one level less, text of the message that it answers, whole or in part. Quoted lines, paragraphs
and whole texts are normalised and hashed, and looked up among those of earlier messages. Following the answers upwards gives each
message its conversation and its depth, and the quotes are taken out.

For each quoted passage the latest earlier message that has it is a candidate. A reply is linked to the
candidate that has most of what it quotes, also counting what that message answered, and to the latest of
equal ones.
A message that quotes nothing known starts a conversation. Null texts have no lines; a text without own
words becomes empty. Rows with null ids are dropped, and of rows with equal ids one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricekpi.llm.tables import stored

_QUOTED, _NESTED = r"^\s*>", r"^\s*>\s*>"
# The line that mail programs put above a quotation.
_ATTRIBUTION = r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def _own(lines: Column) -> Column:
    return F.filter(lines, lambda line: ~line.rlike(_QUOTED) & ~line.rlike(_ATTRIBUTION))


def _with_answered(lines: Column) -> Column:
    """Own lines and those quoted at level one, which tell equal answers to different messages apart."""
    return F.filter(lines, lambda line: ~line.rlike(_NESTED) & ~line.rlike(_ATTRIBUTION))


def _quoted(lines: Column) -> Column:
    """Quoted lines with one level taken off; other lines become empty, so that they part passages."""
    return F.transform(lines, lambda line: F.when(line.rlike(_QUOTED), F.regexp_replace(line, r"^\s*> ?", "")).otherwise(""))


def _key(text: Column) -> Column:
    """Length and hash of the words in a text, whatever the line breaks; null if there are none."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[\s>]+", " "))
    return F.when(words != "", F.concat_ws(":", F.length(words), F.md5(words)))


def _passages(lines: Column) -> Column:
    """Lines and paragraphs."""
    return F.concat(lines, F.split(F.array_join(lines, "\n"), r"\n\s*\n"))


def _keys(lines: Column) -> Column:
    """Keys of a message's text with and without what it answers, of its passages, and of its text with each answered one."""
    own = F.array_join(_own(lines), " ")
    answered = F.transform(_passages(_own(_quoted(lines))), lambda p: F.when(p.rlike(r"[^\s>]"), F.concat(own, F.lit(" "), p)))
    texts = F.concat(F.array(F.array_join(_with_answered(lines), " "), own), _passages(_own(lines)), F.when(own.rlike(r"\S"), answered).otherwise(F.array()))
    return F.array_compact(F.array_distinct(F.transform(texts, _key)))


def _latest_earlier(parsed: DataFrame) -> DataFrame:
    """(id, found): for each key that a message quotes, the latest message before it that has the key.

    Messages are looked up within their range of ids first, then in the ranges before it, so that no task
    gets all messages with a common key.
    """
    has = parsed.select("id", "range", F.explode("has").alias("key"), F.col("id").alias("source"))
    asks = parsed.select("id", "range", F.explode("quotes").alias("key"), F.lit(None).cast(parsed.schema["id"].dataType).alias("source"))
    in_range = Window.partitionBy("key", "range").orderBy("id", F.col("source").asc_nulls_first())
    before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    near = has.union(asks).withColumn("near", F.last("source", ignorenulls=True).over(before)).where("source is null")
    ranges = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    latest = has.select("key", "range", "source").union(asks.select("key", "range", "source"))
    latest = latest.groupBy("key", "range").agg(F.max("source").alias("last")).withColumn("far", F.max("last").over(ranges))
    found = near.join(latest.where("far is not null").select("key", "range", "far"), ["key", "range"], "left")
    return found.select("id", F.coalesce("near", "far").alias("found")).where("found is not null").distinct()


def link_replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(id, parent, own_text): parent is the answered message or null."""
    lines = _lines(F.col(text_col))
    parsed = (
        messages.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(text_col).alias(text_col))
        .orderBy("id")  # before texts are parsed: sorting reads what it sorts twice
        .select(
            "id",
            F.spark_partition_id().alias("range"),
            F.regexp_replace(F.array_join(_own(lines), "\n"), r"^\s+|\s+$", "").alias("own_text"),
            _keys(lines).alias("has"),
            _keys(_quoted(lines)).alias("quotes"),
        )
    )
    parsed = stored(parsed, "parsed-messages")
    candidates = (
        _latest_earlier(parsed)
        .join(parsed.select("id", "quotes"), "id")
        .join(parsed.select(F.col("id").alias("found"), "has"), "found")
    )
    shared = F.array_intersect("quotes", "has")
    length = F.aggregate(shared, F.lit(0).cast("long"), lambda n, key: n + F.substring_index(key, ":", 1).cast("long"))
    parents = candidates.groupBy("id").agg(F.max(F.struct(length.alias("length"), "found")).alias("best"))
    linked = parsed.select("id", "own_text").join(parents, "id", "left")
    return linked.select(F.col("id").alias(id_col), F.col("best.found").alias("parent"), "own_text")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(conversation, depth, id, parent, text): sorting by the first three gives each conversation in reply order."""
    replies = stored(link_replies(messages, id_col, text_col), "replies")
    starts = F.col("parent").isNull()
    paths = replies.select(
        F.col(id_col).alias("id"),
        F.coalesce("parent", id_col).alias("top"),
        F.when(starts, 0).otherwise(1).alias("depth"),
        starts.alias("done"),
    )
    while True:
        paths = stored(paths, "reply-paths")
        below = paths.where(~F.col("done"))
        if below.isEmpty():
            break
        # Each step doubles the distance that a message looks upwards, until it sees the start.
        above = paths.toDF("top", "higher", "more", "seen")
        moved = below.join(above, "top").select("id", "higher", F.col("depth") + F.col("more"), "seen")
        paths = paths.where("done").union(moved)
    found = replies.join(paths.withColumnRenamed("id", id_col), id_col)
    return found.select(F.col("top").alias("conversation"), "depth", id_col, "parent", F.col("own_text").alias("text"))

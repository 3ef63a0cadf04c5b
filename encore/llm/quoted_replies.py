"""Conversations from messages that quote each other.

Quoted lines begin with one ``>`` for each level. Quoted passages are matched, by
a hash of their normalised words, with what earlier messages say themselves; that
gives each message the one it replies to. A passage counts once alone and once with
what it answers, so that short answers that many give are told apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored

QUOTE = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
WORDS = re.compile(r"\w+")
PASSAGE = pa.struct([("level", pa.int32()), ("passage", pa.int64())])


def passages(text: str | None) -> list[tuple[int, str]]:
    """``(quote level, passage)`` in order. A blank line or another level ends a passage."""
    found: list[tuple[int, list[str]]] = []
    open_level = None
    for line in (text or "").splitlines():
        mark = QUOTE.match(line)
        level = mark[1].count(">") if mark else 0
        content = line[mark.end():] if mark else line
        if not content.strip():
            open_level = None
        elif level == open_level:
            found[-1][1].append(content)
        else:
            found.append((level, [content]))
            open_level = level
    return [(level, "\n".join(lines)) for level, lines in found]


def _hashes(message: list[tuple[int, str]]) -> list[dict]:
    """Hashes of the passages of a message, and of all it has at a level together with the next deeper one."""
    levels: dict[int, list[str]] = {}
    for level, passage in message:
        if plain := " ".join(WORDS.findall(passage.lower())):
            levels.setdefault(level, []).append(plain)
    found = {(level, plain) for level, texts in levels.items() for plain in texts}
    found |= {(level, "\n".join([*texts, ">", *levels[level + 1]])) for level, texts in levels.items() if level + 1 in levels}
    return [{"level": level, "passage": int.from_bytes(blake2b(t.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)}
            for level, t in sorted(found)]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per message its own text, and the hashed passages by level."""
    for batch in batches:
        parsed = [passages(t) for t in batch.column("text").to_pylist()]
        own = ["\n\n".join(p for level, p in message if level == 0) for message in parsed]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(own, pa.string()), pa.array(map(_hashes, parsed), pa.list_(PASSAGE))],
            names=["key", "own", "passages"])


def _last_said(said: DataFrame) -> DataFrame:
    """For each quoted passage the latest earlier message that says it (``source``), and how many do (``times``).

    Passages are dealt out in order of time, so that one that very many say is
    spread over many tasks; each part then learns what the parts before it said.
    """
    said = said.withColumn("own", F.col("level") == 0)  # at the same time, quotes come first and don't see what is said
    parts = stored(said.repartitionByRange("scope", "passage", "sent", "own", "message_id")
                   .withColumn("part", F.spark_partition_id()), "passages")
    source = F.when(F.col("own"), F.struct("sent", "message_id"))
    so_far = Window.partitionBy("scope", "passage", "part").orderBy("sent", "own").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("scope", "passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (parts.groupBy("scope", "passage", "part").agg(F.max(source).alias("last"), F.count(source).alias("n"))
               .select("scope", "passage", "part", F.max("last").over(before).alias("last"), F.sum("n").over(before).alias("n"))
               .where("last is not null"))
    near = parts.select("*", F.max(source).over(so_far).alias("near"), F.count(source).over(so_far).alias("times")).where("not own")
    # a passage reaches into another part only at a part's border, so there are few such rows
    return near.join(F.broadcast(earlier), ["scope", "passage", "part"], "left").select(
        "scope", "sent", "message_id", "level", F.coalesce("near", "last").alias("source"),
        (F.col("times") + F.coalesce("n", F.lit(0))).alias("times")).where("source is not null")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Link ``messages(scope, sent, message_id, role, text)`` into conversations.

    ``scope`` bounds where a quoted message is looked for, such as a mailing
    list; ``sent`` orders messages. Returns one row per message, without
    quotes: ``scope``, ``conversation_id`` (the message that began it),
    ``depth`` (replies since then), ``sent``, ``message_id``, ``parent_id``
    (null for the first) and ``role``, ``text``, sorted in this order, so that
    a reply always follows what it answers.

    A quoted passage belongs to the latest earlier message of its scope that
    says it. The parent is looked for at the shallowest quote level that finds
    one, by the passage that the fewest said before; of several such messages
    the latest is the parent. A passage nobody said before, a null text, a null
    scope and a null ``sent`` link nothing. Ids are longs. A message is known
    by its scope, time and id: one posted to several lists has a parent in
    each, an id that returns at another time is another message, and rows that
    repeat all three stay, each with the same result.
    """
    key = F.struct("scope", "sent", "message_id", "role")
    parsed = stored(messages.select(key.alias("key"), "text").mapInArrow(
        _parse, f"key {messages.select(key.alias('key')).schema['key'].dataType.simpleString()}, own string, "
                "passages array<struct<level:int,passage:long>>").select("key.*", "own", "passages"), "messages")
    said = (parsed.where("scope is not null and sent is not null")
            .select("scope", "sent", "message_id", F.inline("passages")))
    best = F.max(F.struct(-F.col("level"), -F.col("times"), "source")).alias("best")
    parents = _last_said(said).groupBy("scope", "sent", "message_id").agg(best).select(
        "scope", F.struct("sent", "message_id").alias("message"), F.col("best.source").alias("parent"))
    # every round doubles how far up each message has looked; those that have found their root rest
    above = parents.select("scope", "message", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    above = stored(above.withColumn("open", F.lit(True)), "replies")
    while not above.where("open").isEmpty():  # a parent is older than its replies, so this ends
        up = above.select("scope", F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
                          F.col("open").alias("further"))
        raised = above.where("open").join(up, ["scope", "root"], "left").select(
            "scope", "message", "parent", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("further", F.lit(False)).alias("open"))
        above = stored(above.where("not open").unionByName(raised), "replies")
    above = above.select("scope", "message.*", F.col("parent.message_id").alias("parent_id"), F.col("root.message_id").alias("root"), "depth")
    out = parsed.join(above, ["scope", "sent", "message_id"], "left").select(
        "scope", F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent", "message_id", "parent_id", "role", F.col("own").alias("text"))
    return out.orderBy("scope", "conversation_id", "depth", "sent", "message_id")

"""Conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` marks, one for each level. Quoted passages are
normalised and hashed, and joined to the messages that first wrote them. That gives each
reply its parent, each conversation its order, and each message its own words without quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.llm.documents import keep
from xmlflux.operators.scan import running_max

MARKS = re.compile(r"^\s*((?:>\s?)+)")
MIN_WORDS = 4  # a shorter line alone doesn't show where it is from
STRETCHES = 4096  # parts of the time in which those who wrote or quoted one passage are looked through

PARSED = "id long, own string, wrote array<long>, quoted array<struct<level: int, words: int, hash: long>>"


def levels(text: str) -> list[tuple[int, str]]:
    """The passages of a message, as quote level (0: its own words) and text without marks."""
    found: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(line[marks.end() :] if marks else line)
    return [(level, "\n".join(lines)) for level, lines in found]


def hashed(passage: str, within: str) -> list[tuple[int, int]]:
    """Number of words and hash of a passage and of each of its lines, without case and spacing."""
    whole, lines = passage.lower().split(), [line.lower().split() for line in passage.split("\n")]
    parts = [whole] if whole else []
    parts += [line for line in lines if len(line) >= MIN_WORDS and len(line) < len(whole)]
    return [(len(p), xxhash.xxh64_intdigest(" ".join([within, *p]).encode("utf-8", "surrogatepass")) - 2**63) for p in parts]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for name, text, within in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            passages = levels(text or "")
            own = "\n".join(p for level, p in passages if level == 0).strip()
            wrote = {h for _, h in hashed(own, within)} | {h for level, p in passages if level == 0 for _, h in hashed(p, within)}
            quoted = {(level, n, h) for level, p in passages if level for n, h in hashed(p, within)}
            rows.append((name, own, list(wrote), [{"level": a, "words": n, "hash": h} for a, n, h in quoted]))
        if rows:
            quote = pa.list_(pa.struct([("level", pa.int32()), ("words", pa.int32()), ("hash", pa.int64())]))
            types = [pa.int64(), pa.string(), pa.list_(pa.int64()), quote]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["id", "own", "wrote", "quoted"]
            )


def link_quotations(messages: DataFrame, *, within: str | None = None) -> DataFrame:
    """Every message's place in its conversation, and its own words.

    ``messages`` has a long ``message_id`` that grows with time, and ``text``. Quotes are looked up
    among messages with the same value of the column ``within``, such as a mailing list; without
    it among all. A reply belongs to the message it quotes at the lowest level known, by its longest
    passage there; if several wrote that, to the latest of them before the reply.

    Returns ``message_id``, ``parent_id`` (null: starts a conversation), ``conversation_id`` (the
    id of its first message), ``depth`` (replies since then), ``role`` (user and assistant in
    turn) and ``text``; ordered by conversation_id, depth and message_id, they are the dialogue. A null
    text is empty and quotes nothing. A null id has no conversation. Messages repeated with one
    id share the latest parent found for it. Other columns are ignored.
    """
    scope = F.coalesce(F.col(within).cast("string"), F.lit("")) if within else F.lit("")
    parsed = keep(messages.select(F.col("message_id").cast("long"), "text", scope).mapInArrow(_parse, PARSED), "messages")
    known = parsed.where("id is not null")
    # a message comes after its own quotes, which only older ones can have been the source of
    wrote = known.select("id", F.explode("wrote").alias("hash")).select(
        "hash", (F.col("id") * 2).alias("at"), F.col("id").alias("source"), *(F.lit(None).cast(t).alias(c) for c, t in (("id", "long"), ("level", "int"), ("words", "int"))))
    asked = known.select("id", F.inline("quoted")).select(
        "hash", (F.col("id") * 2 - 1).alias("at"), F.lit(None).cast("long").alias("source"), "id", "level", "words")
    first, last = known.agg(F.min("id"), F.max("id")).first()
    stretch = 2 * ((last or 0) - (first or 0)) // STRETCHES + 1
    quoted = running_max(wrote.union(asked), ["hash"], "at", F.col("source"), "parent", inclusive=True, block=stretch).where(
        "id is not null and parent is not null")
    nearest = F.min(F.struct("level", -F.col("words"), (-F.col("parent")).alias("recent"))).alias("best")
    links = quoted.groupBy("id").agg(nearest).select("id", (-F.col("best.recent")).alias("parent"))
    links = keep(links, "replies")
    # each turn doubles how far up a message knows its ancestors; those that know the first are done
    waiting, done = links.select("id", F.col("parent").alias("first"), F.lit(1).alias("depth")), None
    while True:
        known = waiting if done is None else waiting.union(done)
        above = known.select(F.col("id").alias("first"), F.col("first").alias("higher"), F.col("depth").alias("more"))
        up = keep(waiting.join(above, "first", "left").select("id", "first", "depth", "higher", "more"), "ancestors")
        found = up.where("higher is null").select("id", "first", "depth")
        done = found if done is None else done.union(found)
        waiting = up.where("higher is not null").select("id", F.col("higher").alias("first"), (F.col("depth") + F.col("more")).alias("depth"))
        if waiting.isEmpty():
            break
    found = parsed.select("id", "own").join(links, "id", "left").join(done, "id", "left")
    depth = F.coalesce("depth", F.lit(0))
    return found.select(
        F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), F.coalesce("first", "id").alias("conversation_id"),
        depth.alias("depth"), F.when(depth % 2 == 0, "user").otherwise("assistant").alias("role"), F.col("own").alias("text"),
    )

"""Joining rows with what was known of their key at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.operators.scan import running_max


def as_known_at(events: DataFrame, changes: DataFrame, stretch_seconds: int = 60) -> DataFrame:
    """``events`` with ``known``: the last change of the row's key at or before its time, or null.

    Both have ``key`` and ``ts``. ``changes`` also has ``change``, a struct whose order settles which of
    several changes at one time is the last. Keys compare as exact text, and a null key knows nothing.

    Rows of a key meet in stretches of time, and only each stretch's last change is carried on. So a
    key that holds a large share of all rows is worked on by many tasks.
    """
    columns = F.struct(*events.columns)
    # changes come before the events of the same microsecond
    rows = changes.where("key is not null").select(
        "key", (F.unix_micros("ts") * 2).alias("at"), F.struct("ts", "change").alias("change"), F.lit(None).alias("event"))
    rows = rows.unionByName(events.select(
        "key", (F.unix_micros("ts") * 2 + 1).alias("at"), F.lit(None).alias("change"), columns.alias("event")))
    known = running_max(rows, ["key"], "at", F.col("change"), "last", inclusive=True, block=stretch_seconds * 2_000_000)
    return known.where("event is not null").select("event.*", F.col("last.change").alias("known"))

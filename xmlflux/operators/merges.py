"""Following links from old numbers to the ones that now stand for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.session import written


def follow_merges(merges: DataFrame) -> DataFrame:
    """``merges`` (account, merged_into; one row per account) with ``survivor`` and ``merges``.

    The survivor is the first account on the way that isn't merged itself, ``merges`` the number of
    links to it. Both are null on circles and for what leads into one. Each turn doubles how far
    every account sees, so long chains take few turns.
    """
    links = written(merges.select("account", "merged_into"), "merges")
    waiting, done = links.select("account", F.col("merged_into").alias("survivor"), F.lit(1).cast("long").alias("merges")), None
    left = waiting.count()
    while left:
        known = waiting if done is None else waiting.union(done)
        ahead = known.select(F.col("account").alias("survivor"), F.col("survivor").alias("next"), F.col("merges").alias("more"))
        seen = written(waiting.join(ahead, "survivor", "left"), "followed-merges")
        found = seen.where("next is null").select("account", "survivor", "merges")
        done = found if done is None else done.union(found)
        waiting = seen.where("next is not null").select("account", F.col("next").alias("survivor"), (F.col("merges") + F.col("more")).alias("merges"))
        before, left = left, waiting.count()
        if left == before:  # no chain ends at the next distance, so none ends further on: these are circles
            break
    if done is None:
        return links.select("*", F.lit(None).cast("string").alias("survivor"), F.lit(None).cast("long").alias("merges"))
    return links.join(done, "account", "left")

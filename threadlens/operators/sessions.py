"""Unbroken stretches of posting by one account.

Posts are first gathered in slots as long as the gap that ends a stretch: two posts in one
slot can never be that far apart. An account has few slots, however much it posts, so
even the busiest one fits in a task when slots are joined to stretches. Slots of different
batches merge, which makes a stream's stretches equal those of all posts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_HOURS = 6
UNKNOWN_AUTHOR = "[deleted]"  # stands for many accounts
_MICROS = 3_600_000_000


def author_slots(posts: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """``(author, slot, first, last, n_posts, communities)``, times in microseconds; unknown authors are left out."""
    time = F.unix_micros("created_utc")
    return (posts.where(F.col("author") != UNKNOWN_AUTHOR)
            .groupBy("author", F.floor(time / (gap_hours * _MICROS)).alias("slot"))
            .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n_posts"),
                 F.collect_set("subreddit").alias("communities")))


def _all_communities():
    return F.array_distinct(F.flatten(F.collect_list("communities"))).alias("communities")


def author_sessions(slots: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """``(author, started_at, ended_at, n_posts, n_communities)`` from :func:`author_slots`.

    A stretch ends where ``gap_hours`` or more pass before the author's next post. Parts
    of a slot, as several batches leave them, are put together first.
    """
    whole = slots.groupBy("author", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_posts").alias("n_posts"), _all_communities())
    order = Window.partitionBy("author").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap_hours * _MICROS, F.lit(True))
    numbered = whole.withColumn("begins", begins).withColumn("stretch", F.count_if("begins").over(order))
    return numbered.groupBy("author", "stretch").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("n_posts").alias("n_posts"), _all_communities()).select(
        "author", "started_at", "ended_at", "n_posts", F.size("communities").cast("bigint").alias("n_communities"))

"""Communities that share authors, from small summaries that can be added up.

A summary is a theta sketch of the authors of a community's posts on one day. Summaries
of any days merge into one for the whole period, and two communities' summaries tell how
many authors they have together and in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SIZE = 14  # 2 ** 14 kept hashes: counts are within 1.6% of the union in 95 of 100 cases


def daily_authors(posts: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """``(subreddit, post_date, authors)``: a sketch of each day's different authors."""
    return posts.groupBy("subreddit", "post_date").agg(F.theta_sketch_agg("author", log_size).alias("authors"))


def shared_authors(daily: DataFrame, keys: list[str], log_size: int = LOG_SIZE) -> DataFrame:
    """``(*keys, subreddit_a, subreddit_b, n_either, n_both)`` for all communities with authors in a period.

    ``keys`` name the columns of :func:`daily_authors` rows that make up a period. Pairs
    are in byte order.
    """
    merged = daily.groupBy(*keys, "subreddit").agg(F.theta_union_agg("authors", log_size).alias("authors"))
    a, b = (merged.withColumnsRenamed({"subreddit": f"subreddit_{x}", "authors": f"authors_{x}"}) for x in "ab")
    pairs = a.join(b, keys).where(F.col("subreddit_a") < F.col("subreddit_b"))
    both = F.theta_sketch_estimate(F.theta_intersection("authors_a", "authors_b"))
    either = F.theta_sketch_estimate(F.theta_union("authors_a", "authors_b", log_size))
    return pairs.select(*keys, "subreddit_a", "subreddit_b", either.cast("bigint").alias("n_either"),
                        both.cast("bigint").alias("n_both"))

"""Terms that set some posts apart from the posts before them.

A term's strength is the log-likelihood ratio (Dunning, 1993) of its share of posts in two
groups: how much less likely the counts would be if both groups used it alike.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.operators import features

RECENT_DAYS = 7
EARLIER_DAYS = 28
MIN_POSTS = 3
FALSE_SHARE = 0.05
TOP_TERMS = 5


def strength(a: Column, b: Column, n: Column, m: Column) -> Column:
    """Log-likelihood ratio of a term in ``a`` of ``n`` posts and in ``b`` of ``m`` others."""
    share = (a + b) / (n + m)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (part(a, n * share) + part(b, m * share) + part(n - a, n * (1 - share)) + part(m - b, m * (1 - share)))


@F.arrow_udf(T.DoubleType())
def _chance(strengths: pa.Array) -> pa.Array:
    """Probability that a rise is at least this strong by chance."""
    return pa.array([math.erfc(math.sqrt(max(s, 0.0) / 2)) / 2 for s in strengths.to_pylist()], pa.float64())


def _post_terms(posts: DataFrame, stop_words: DataFrame, *columns: str) -> DataFrame:
    """Each post's different terms, with some of the post's columns."""
    tokens = F.array_distinct(features.ngrams_expr(F.col("tokens")))
    dated = posts.select(F.struct("post_id", *columns).alias("post"), "document")
    return features.tokenize(dated, stop_words, "post").select("post.*", F.explode(tokens).alias("term"))


def emerging_terms(posts: DataFrame, stop_words: DataFrame, recent_days: int = RECENT_DAYS,
                   earlier_days: int = EARLIER_DAYS, min_posts: int = MIN_POSTS,
                   false_share: float = FALSE_SHARE) -> DataFrame:
    """``(term, new_posts, earlier_posts, strength, is_emerging)`` for terms in at least ``min_posts`` posts.

    The last ``recent_days`` days are held against the ``earlier_days`` before them. About
    ``false_share`` of the terms flagged as emerging, at most, are there by chance (Benjamini
    and Hochberg, 1995). Their limit is found by counting terms below ever lower limits, so
    the terms are never sorted. ``posts`` should be stored, since they are read twice.
    """
    age = F.date_diff(posts.select(F.max("post_date")).scalar(), F.col("post_date"))
    known = posts.withColumn("recent", age < recent_days).where(age < recent_days + earlier_days)
    new, earlier = F.count_if("recent"), F.count_if(~F.col("recent"))
    n, m = known.agg(new, earlier).first()
    counts = (_post_terms(known, stop_words, "recent").groupBy("term")
              .agg(new.alias("new_posts"), earlier.alias("earlier_posts"))
              .where(F.col("new_posts") + F.col("earlier_posts") >= min_posts))
    a, b = F.col("new_posts"), F.col("earlier_posts")
    ratio = strength(a, b, F.lit(n), F.lit(m))
    terms = counts.withColumn("ratio", ratio).withColumn(
        "chance", F.when(a * m > b * n, _chance("ratio")).otherwise(1.0)).checkpoint()
    total = terms.count()
    below = total
    while below:  # the largest k with k terms at most at false_share * k / total
        limit = false_share * below / total
        found = terms.where(F.col("chance") <= limit).count()
        if found >= below:
            break
        below = found
    return terms.select("term", "new_posts", "earlier_posts", F.round("ratio", 4).alias("strength"),
                        (F.col("chance") <= F.lit(false_share * below / max(total, 1))).alias("is_emerging") if below
                        else F.lit(False).alias("is_emerging"))


def explain_spikes(spikes: DataFrame, posts: DataFrame, stop_words: DataFrame, days: int = RECENT_DAYS,
                   min_posts: int = MIN_POSTS, top: int = TOP_TERMS) -> DataFrame:
    """``spikes`` of communities with the ``terms`` that set the day apart and its best-scored post.

    A spike day's posts are held against the community's posts of the ``days`` before.
    Posts are counted by community, day and term first, and only around spikes.
    """
    wanted = spikes.select("subreddit", F.col("post_date").alias("spike_date")).withColumn(
        "post_date", F.explode(F.sequence(F.date_sub("spike_date", days), F.col("spike_date"))))
    near = posts.join(wanted.select("subreddit", "post_date").distinct(), ["subreddit", "post_date"])
    daily = near.groupBy("subreddit", "post_date").agg(
        F.count(F.lit(1)).alias("posts"), F.min(F.struct((-F.col("score")).alias("order"), "post_id")).alias("best"))
    on_day = F.col("post_date") == F.col("spike_date")

    def sums(counts: DataFrame, keys: list[str], count: str, new: str, before: str, *more: Column) -> DataFrame:
        return counts.join(wanted, ["subreddit", "post_date"]).groupBy(*keys).agg(
            F.sum(F.when(on_day, F.col(count)).otherwise(0)).alias(new),
            F.sum(F.when(on_day, 0).otherwise(F.col(count))).alias(before), *more)

    key = ["subreddit", "spike_date"]
    sizes = sums(daily, key, "posts", "n", "m", F.max(F.when(on_day, F.col("best.post_id"))).alias("top_post_id"))
    by_day = _post_terms(near, stop_words, "subreddit", "post_date").groupBy("subreddit", "post_date", "term").count()
    terms = sums(by_day, [*key, "term"], "count", "a", "b").where(F.col("a") >= min_posts).join(sizes, key)
    a, b, n, m = (F.col(c) for c in "abnm")
    order = Window.partitionBy(*key).orderBy(F.desc("ratio"), F.col("term").asc())
    best = (terms.where(a * m > b * n).withColumn("ratio", strength(a, b, n, m)).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= top).groupBy(*key)
            .agg(F.array_sort(F.collect_list(F.struct("place", "term"))).getField("term").alias("terms")))
    return (spikes.withColumnRenamed("post_date", "spike_date").join(sizes, key, "left").join(best, key, "left")
            .select("subreddit", F.col("spike_date").alias("post_date"), "post_count", "zscore",
                    F.coalesce("terms", F.array().cast("array<string>")).alias("terms"), "top_post_id"))

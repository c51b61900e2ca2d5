"""The mood of the posts that use a word, community by community."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_POSTS = 3
SCORE_STEPS = 10_000  # sentiment scores have four decimals, so they add up exactly as whole steps


def word_moods(tokens: DataFrame, words: DataFrame, min_posts: int = MIN_POSTS) -> DataFrame:
    """``(subreddit, word, n_posts, avg_with, avg_without, shift)`` for words in ``min_posts`` posts or more.

    ``tokens`` has ``subreddit``, ``sentiment_score`` and ``tokens`` of every post, ``words``
    the words of interest in a column ``word``. The means are those of the community's posts
    with the word and without it; ``shift`` is their difference. Where every post has the
    word, the latter two are null. Posts are summed by community and word before they
    move, so a busy community costs no more than another. ``tokens`` is read twice.
    """
    steps = F.round(F.col("sentiment_score") * SCORE_STEPS).cast("long")
    scored = tokens.select("subreddit", steps.alias("steps"), "tokens")
    n, total = F.count(F.lit(1)), F.sum("steps")
    communities = scored.groupBy("subreddit").agg(n.alias("all_posts"), total.alias("all_steps"))
    used = (scored.select("subreddit", "steps", F.explode(F.array_distinct("tokens")).alias("word")).join(words, "word")
            .groupBy("subreddit", "word").agg(n.alias("n_posts"), total.alias("steps"))
            .where(F.col("n_posts") >= min_posts))
    others = F.col("all_posts") - F.col("n_posts")
    without = F.when(others > 0, (F.col("all_steps") - F.col("steps")) / others / SCORE_STEPS)
    return (used.join(communities, "subreddit")
            .select("subreddit", "word", "n_posts", (F.col("steps") / F.col("n_posts") / SCORE_STEPS).alias("avg_with"),
                    without.alias("avg_without"))
            .withColumn("shift", F.col("avg_with") - F.col("avg_without")))

"""Vote percentiles of communities for any range of days, from small summaries that can be merged.

A summary is a KLL sketch (Karnin, Lang and Liberty, 2016) of the scores of a community's
posts on one day. However many days are merged, a percentile's rank is off by about
``RANK_ERROR`` at most in 99 of 100 cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 800
RANK_ERROR = 0.005
PERCENTILES = (10, 50, 90, 99)


def daily_scores(posts: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(subreddit, post_date, scores)``: a sketch of each day's scores."""
    return posts.groupBy("subreddit", "post_date").agg(F.kll_sketch_agg_bigint("score", F.lit(size)).alias("scores"))


def score_percentiles(daily: DataFrame, keys: list[str], percentiles: tuple[int, ...] = PERCENTILES,
                      size: int = SKETCH_SIZE) -> DataFrame:
    """``(*keys, n_posts, p10, p50, ...)``: the least score that so many percent of the posts don't exceed.

    ``keys`` name the columns of :func:`daily_scores` rows that make up a group. Posts
    without a score don't count; a group without any scores has null percentiles.
    """
    merged = daily.groupBy(*keys).agg(F.kll_merge_agg_bigint("scores", F.lit(size)).alias("scores"))
    n = F.kll_sketch_get_n_bigint("scores")
    return merged.select(*keys, n.alias("n_posts"), *[
        F.when(n > 0, F.kll_sketch_get_quantile_bigint("scores", F.lit(p / 100))).alias(f"p{p}") for p in percentiles])

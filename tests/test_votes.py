from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from oracle import duckdb_rows
from threadlens.operators import votes
from threadlens.plans import insights
from threadlens.plans.insights_sql import COMMUNITY_SCORES_SQL


def rank_error(scores, score, share):
    """How far ``share`` lies outside the ranks that ``score`` takes in sorted ``scores``."""
    return max(bisect_left(scores, score) / len(scores) - share, share - bisect_right(scores, score) / len(scores), 0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_percentiles_of_merged_days_have_nearly_the_right_ranks(spark, request, which):
    tables = request.getfixturevalue(which)
    scores = defaultdict(list)
    for period, subreddit, score in duckdb_rows(tables, COMMUNITY_SCORES_SQL)[1]:
        scores[period, subreddit].append(score)
    found = {(r.period, r.subreddit): r for r in insights.score_percentiles(spark, tables).collect()}
    assert found.keys() == scores.keys()
    for key, row in found.items():
        own = sorted(scores[key])
        assert row.n_posts == len(own)
        assert all(rank_error(own, row[f"p{p}"], p / 100) <= votes.RANK_ERROR for p in votes.PERCENTILES)


def test_a_large_skewed_group_and_one_without_scores(spark):
    posts = spark.range(200_000).selectExpr(
        "'busy' AS subreddit", "date_add(DATE'2024-05-01', CAST(id % 90 AS INT)) AS post_date", "id * id % 1000003 AS score")
    silent = spark.sql("SELECT 'silent' AS subreddit, DATE'2024-05-01' AS post_date, CAST(NULL AS BIGINT) AS score")
    found = {r.subreddit: r for r in votes.score_percentiles(votes.daily_scores(posts.union(silent)), ["subreddit"]).collect()}
    own = sorted(n * n % 1000003 for n in range(200_000))
    assert found["busy"].n_posts == 200_000
    assert all(rank_error(own, found["busy"][f"p{p}"], p / 100) <= votes.RANK_ERROR for p in votes.PERCENTILES)
    assert tuple(found["silent"]) == ("silent", 0, None, None, None, None)

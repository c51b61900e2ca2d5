from collections import defaultdict
from statistics import fmean

import pytest

from threadlens.operators.word_moods import word_moods
from threadlens.plans import corpus, jobs
from threadlens.sources.landing import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_moods_equal_those_counted_post_by_post(spark, request, which):
    tables = request.getfixturevalue(which)
    scores = {r.post_id: r.sentiment_score for r in corpus.sentiment_score(spark, tables).collect()}
    places = {r.post_id: r.subreddit for r in jobs.cleaned_posts(spark, tables).select("post_id", "subreddit").collect()}
    known = {r.token for r in read_table(spark, tables, "lexicon").collect()}
    words = {r.term for r in jobs.build_vocabulary(spark, tables).collect() if " " not in r.term} - known
    users = defaultdict(set)
    for r in jobs.tokenize(spark, tables).collect():
        for word in words.intersection(r.tokens):
            users[places[r.post_id], word].add(r.post_id)
    found = {(r.subreddit, r.word): r for r in corpus.community_lexicon(spark, tables).collect()}
    assert found.keys() == {key for key, posts in users.items() if len(posts) >= 3}
    for (place, word), row in found.items():
        with_word = users[place, word]
        others = [scores[p] for p, s in places.items() if s == place and p not in with_word]
        assert row.n_posts == len(with_word)
        assert row.avg_with == pytest.approx(fmean(scores[p] for p in with_word), abs=1e-9)
        assert row.avg_without == (pytest.approx(fmean(others), abs=1e-9) if others else None)
        assert row["shift"] == (pytest.approx(row.avg_with - row.avg_without) if others else None)


def test_a_word_in_every_post_has_nothing_to_compare_with(spark):
    posts = spark.createDataFrame(
        [("a", 0.5, ["gas", "gas"]), ("a", -0.1, ["gas", "up"]), ("b", 0.3, ["gas"]), ("b", 0.0, [])],
        "subreddit string, sentiment_score double, tokens array<string>")
    words = spark.createDataFrame([("gas",), ("up",)], "word string")
    rows = {tuple(r) for r in word_moods(posts, words, min_posts=1).collect()}
    assert rows == {("a", "gas", 2, 0.2, None, None), ("a", "up", 1, -0.1, 0.5, -0.6), ("b", "gas", 1, 0.3, 0.0, 0.3)}
    assert word_moods(posts.limit(0), words).isEmpty()

import datetime as dt

from threadlens.operators import reports

DAY = dt.date(2024, 6, 1)


def _tables(spark):
    """Made-up result tables: topic 1 has two posts and a spike, topic 2 one post."""
    posts = spark.createDataFrame(
        [("a", 1, 5, "c", "t", 0, "neutral", 0.5, 0.25), ("b", 1, 9, "c", None, 0, "positive", 0.5, 0.5),
         ("d", 2, 1, "c", "t", 0, "neutral", 0.5, None)],
        "post_id string, topic_id int, score bigint, subreddit string, title string, num_comments bigint, "
        "sentiment_label string, topic_weight double, sentiment_score double")
    topics = spark.createDataFrame([(1, "x", 2, 0.4), (2, "y", 1, None)],
                                   "topic_id int, top_terms string, post_count bigint, avg_sentiment double")
    volume = spark.createDataFrame([(1, DAY, 2, 0.5, 2.125, True), (2, DAY, 1, None, None, False)],
                                   "topic_id int, post_date date, post_count bigint, rolling_mean double, "
                                   "zscore double, is_spike boolean")
    return posts, topics, volume


def _answer(spark, picked, detail):
    found = reports.dashboard_for_topics(*_tables(spark), picked, detail).collect()
    return {(r.panel, r.rank): (r.topic_id, r.post_date, r.label, r.value) for r in found}


def test_panels_follow_the_users_choice(spark):
    assert _answer(spark, [1, 99], 1) == {
        ("volume", 1): (1, DAY, None, 2.0), ("spike_total", 1): (None, None, None, 1.0),
        ("spikes", 1): (1, DAY, None, 2.12), ("size", 1): (1, None, None, 2.0), ("mood", 1): (1, None, None, 0.38),
        ("posts", 1): (1, None, "b", 9.0), ("posts", 2): (1, None, "a", 5.0)}


def test_unknown_topics_and_no_choice_give_no_rows(spark):
    assert _answer(spark, [99], 99) == {}
    found = _answer(spark, [], 2)
    assert found == {("size", 1): (2, None, None, 1.0), ("mood", 1): (2, None, None, None),
                     ("posts", 1): (2, None, "d", 1.0)}

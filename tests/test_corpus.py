import pytest
from pyspark.sql import functions as F

from threadlens.plans import corpus, jobs
from threadlens.sources import store
from threadlens.sources.landing import read_table

RESULTS = ("posts", "topics", "topic_volume")


@pytest.fixture(scope="module")
def halves(spark, small_dir):
    records = jobs.submissions(spark, small_dir)
    early = F.col("fetched_at") < F.expr("TIMESTAMP_NTZ'2024-07-01'")
    return records.where(early), records.where(~early)


@pytest.fixture(scope="module")
def root(spark, small_dir, halves, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("analysis"))
    corpus.analyze_records(spark, halves[0], small_dir, folder)
    return folder


def _check_totals(spark, root):
    posts, topics, volume = store.load_tables(spark, root, *RESULTS)
    n = posts.count()
    assert n == posts.select("post_id").distinct().count()
    assert topics.agg(F.sum("post_count")).first()[0] == volume.agg(F.sum("post_count")).first()[0] == n
    return n


def test_totals_agree_and_an_update_adds_each_post_once(spark, small_dir, halves, root):
    before = _check_totals(spark, root)
    old = store.load_table(spark, root, "posts").select("post_id", "topic_id").collect()
    added = corpus.update_analysis(spark, halves[1], small_dir, root).count()
    assert added > 0 and _check_totals(spark, root) == before + added
    now = {r.post_id: r.topic_id for r in store.load_table(spark, root, "posts").collect()}
    assert all(now[r.post_id] == r.topic_id for r in old)
    assert corpus.update_analysis(spark, halves[1], small_dir, root).count() == 0
    assert _check_totals(spark, root) == before + added
    panels = {r.panel for r in corpus.dashboard(spark, root).select("panel").distinct().collect()}
    assert {"headline", "topics", "sentiment", "volume", "detail"} <= panels


def test_stored_topics_reproduce_the_fit(spark, small_dir, root):
    from threadlens.plans import topics
    posts, fitted, model = store.load_tables(spark, root, "clean_posts", "posts", "topic_model")
    again = topics.assign_stored_topics(posts, model, read_table(spark, small_dir, "stop_words"))
    both = again.join(fitted.select("post_id", F.col("topic_id").alias("first")), "post_id")
    assert both.where("topic_id != first").isEmpty() and both.count() == posts.count()


def test_too_few_posts_leave_the_stored_tables(spark, small_dir, halves, root):
    before = [t.count() for t in store.load_tables(spark, root, *RESULTS, "raw_posts")]
    with pytest.raises(RuntimeError, match="survived cleaning"):
        corpus.analyze_records(spark, halves[0].limit(20), small_dir, root)
    assert [t.count() for t in store.load_tables(spark, root, *RESULTS, "raw_posts")] == before


def test_a_refit_gives_shuffled_topics_their_old_ids(spark, small_dir, halves, tmp_path):
    first = str(tmp_path / "first")
    corpus.analyze_records(spark, halves[0], small_dir, first)
    posts, topics_, volume = store.load_tables(spark, first, *RESULTS)
    shuffled = posts.withColumn("topic_id", ((F.col("topic_id") * 3 + 4) % 10).cast("int"))
    stored = str(tmp_path / "tables")
    store.save_tables({"posts": shuffled, "topics": topics_, "topic_volume": volume}, stored)
    moved = corpus.refit_topics(spark, halves[0], small_dir, stored)
    assert moved.count() == 100 and moved.where("previous_topic_id != topic_id and post_count > 0").isEmpty()
    both = store.load_table(spark, stored, "posts").join(shuffled.select("post_id", F.col("topic_id").alias("old")), "post_id")
    assert both.where("topic_weight > 0 and topic_id != old").isEmpty()
    assert moved.agg(F.sum("post_count")).first()[0] == both.where("topic_weight > 0").count()
    _check_totals(spark, stored)

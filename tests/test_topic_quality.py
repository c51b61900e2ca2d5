import numpy as np
import pytest
from threadlens.plans import corpus, jobs


@pytest.fixture(scope="module")
def corpus_matrix(spark):
    """A sparse random matrix, dense and as posts; the last post has no terms."""
    draw = np.random.default_rng(5)
    x = np.where(draw.uniform(size=(90, 25)) < 0.3, draw.uniform(0.1, 1, size=(90, 25)), 0.0)
    x[-1] = 0
    rows = [(f"p{n}", np.flatnonzero(row).tolist(), row[row > 0].tolist()) for n, row in enumerate(x)]
    return x, spark.createDataFrame(rows, "post_id string, term_ids array<int>, weights array<double>").repartition(5)


def test_fit_lies_between_its_start_and_the_best(spark, small_dir):
    row = corpus.nmf_reconstruction_bound(spark, small_dir).first()
    assert row.best_error <= row.fitted_error <= row.start_error
    assert 0.5 < row.gap_closed <= 1


def test_term_weights_move_posts_once(spark, small_dir):
    weights = jobs.tfidf(spark, small_dir)
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 0


def test_topics_of_real_posts_overlap(spark, small_dir):
    rows = corpus.topic_overlap(spark, small_dir).collect()
    found = {(r.topic_a, r.topic_b): r.overlap for r in rows}
    assert len(rows) == 100 and all(found[a, b] == found[b, a] >= 0 for a, b in found)
    assert 0 < sum(found.values()) <= jobs.cleaned_posts(spark, small_dir).count() + 1e-6

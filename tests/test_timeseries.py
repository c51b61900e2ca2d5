import datetime as dt

import pytest

from threadlens.operators import timeseries

CASES = [
    ([1, 2, 3, 4], 2.0, 1.0, 2.0, False),
    ([1, 2, 3, 5], 2.0, 1.0, 3.0, True),
    ([5, 5, 5, 50], 5.0, 0.0, None, False),
    ([2, 0, 0, 4], 0.666667, 1.154701, 2.886751, True),
    ([10, 12, 14, 0], 12.0, 2.0, -6.0, False),
    ([100, 1, 2, 1, 2, 1, 2, 1, 4], 1.428571, 0.534522, 4.810702, True),
]


@pytest.mark.parametrize("counts,mean,std,z,spike", CASES)
def test_last_day(spark, counts, mean, std, z, spike):
    start = dt.date(2024, 6, 1)
    rows = [(1, start + dt.timedelta(days=d)) for d, n in enumerate(counts) for _ in range(n)]
    # a second series pins the global date range when this one has zero-count days
    rows += [(9, start), (9, start + dt.timedelta(days=len(counts) - 1))]
    df = spark.createDataFrame(rows, "topic_id int, post_date date")
    out = timeseries.spike_series(df).where("topic_id = 1").orderBy("post_date").collect()
    assert [r.post_count for r in out] == counts
    assert all(r.rolling_mean is None for r in out[:3])
    last = out[-1]
    assert last.rolling_mean == pytest.approx(mean, abs=1e-6)
    assert last.rolling_std == pytest.approx(std, abs=1e-6)
    if z is None:
        assert last.zscore is None
    else:
        assert last.zscore == pytest.approx(z, abs=1e-6)
    assert last.is_spike is spike


def test_grid_is_global_and_zero_filled(spark):
    d = dt.date(2024, 6, 1)
    df = spark.createDataFrame([(0, d), (1, d + dt.timedelta(days=4))], "topic_id int, post_date date")
    vol = timeseries.daily_topic_volume(df).collect()
    assert len(vol) == 10 and sum(r.post_count for r in vol) == 2
    grid = timeseries.topic_day_grid(df).collect()
    assert len(grid) == 10


def test_series_from_checkpointed_counts_equals_series_from_posts(spark, odd_dir):
    from threadlens.plans import jobs

    posts = jobs.cleaned_posts(spark, odd_dir)
    direct = timeseries.spike_series(posts, key="subreddit")
    counts = timeseries.checkpointed_daily_counts(posts, key="subreddit")
    via_counts = timeseries.spike_series_of_counts(counts, key="subreddit")
    assert direct.count() > 0
    assert direct.exceptAll(via_counts).count() == 0 and via_counts.exceptAll(direct).count() == 0

import datetime as dt

import numpy as np
import pytest

from threadlens.operators import seasonal, timeseries
from threadlens.plans import insights, jobs

FIRST = dt.date(2024, 5, 1)


def series(spark, counts_by_name):
    rows = [(name, FIRST + dt.timedelta(n), int(count)) for name, counts in counts_by_name.items()
            for n, count in enumerate(counts)]
    return spark.createDataFrame(rows, "subreddit string, post_date date, post_count bigint").repartition(3)


def spike_days(found):
    return {(r.subreddit, (r.post_date - FIRST).days) for r in found.where("is_spike").collect()}


def test_a_weekly_rhythm_raises_no_alert_but_a_burst_does(spark):
    draw = np.random.default_rng(3)
    rhythm = np.tile([40, 42, 38, 41, 40, 120, 130], 13)[:90]
    grown = draw.poisson(rhythm * np.linspace(1, 2, 90))
    burst = grown.copy()
    burst[[36, 37, 61]] += 110  # quiet weekdays, which then look like a weekend
    counts = series(spark, {"calm": grown, "burst": burst})
    assert spike_days(seasonal.seasonal_spikes(counts)) == {("burst", 36), ("burst", 37), ("burst", 61)}
    by_last_days = spike_days(timeseries.spike_series_of_counts(counts, key="subreddit"))
    assert any(name == "calm" for name, _ in by_last_days)


def test_level_and_habit_are_found_exactly_without_noise():
    habit = np.array([0.0, 1, -1, 0, 0, 6, -2])
    values = 20 + np.tile(habit, 8)
    values[25] += 50
    level, found = seasonal.split_rhythm(values)
    np.testing.assert_allclose(found, np.tile(habit, 8), atol=1e-6)
    np.testing.assert_allclose(level, 20, atol=1e-6)


def test_a_new_level_is_no_spike(spark):
    counts = series(spark, {"moved": [30] * 45 + [90] * 45})
    assert spike_days(seasonal.seasonal_spikes(counts)) == set()


def test_short_and_empty_series(spark):
    counts = series(spark, {"one": [7], None: [0, 0, 0], "week": [5, 5, 5, 5, 80, 5, 5]})
    found = seasonal.seasonal_spikes(counts)
    assert found.count() == 11 and spike_days(found) == {("week", 4)}
    assert seasonal.seasonal_spikes(counts.limit(0)).isEmpty()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_day_of_the_report_is_judged(spark, request, which):
    tables = request.getfixturevalue(which)
    found = insights.seasonal_spikes(spark, tables)
    columns = ["subreddit", "post_date", "post_count"]
    assert found.select(columns).exceptAll(jobs.community_volume(spark, tables).select(columns)).isEmpty()
    assert found.where("expected IS NULL OR expected < 0 OR isnan(excess)").isEmpty()

"""Days that stand out from a series' weekly rhythm, not just from the days before.

A count is split into a level that moves slowly, the habit of its weekday and a rest. All
are found by medians, in turns, so bursts don't bend what they are measured against. The
work is done on square roots of the counts, where chance moves busy and quiet series by
about the same amount.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

REACH_DAYS = 10  # the level of a day is the median of so many days on either side and itself
LEAST_WEEKS = 3  # shorter series have no weekly rhythm
TURNS = 20
THRESHOLD = 4.0


def _steady(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale where random ones have a deviation of about 1 (Anscombe, 1948)."""
    return 2 * np.sqrt(counts + 0.375)


def split_rhythm(values: np.ndarray, reach: int = REACH_DAYS) -> tuple[np.ndarray, np.ndarray]:
    """Level and weekday habit of every day of a series without gaps.

    Habits have a median of 0 over the week. A habit repeats every seven days, so it
    doesn't matter on which weekday the series begins.
    """
    day, habit = np.arange(len(values)), np.zeros(7)
    padded = np.pad(values, reach, constant_values=np.nan)
    for _ in range(TURNS if len(values) >= 7 * LEAST_WEEKS else 1):
        rest = padded - habit[np.arange(-reach, len(values) + reach) % 7]
        level = np.nanmedian(np.lib.stride_tricks.sliding_window_view(rest, 2 * reach + 1), axis=1)
        if len(values) < 7 * LEAST_WEEKS:
            break
        found = np.array([np.median((values - level)[day % 7 == weekday]) for weekday in range(7)])
        found -= np.median(found)
        settled, habit = np.allclose(found, habit, atol=1e-6), found
        if settled:
            break
    return level, habit[day % 7]


def seasonal_spikes(volume: DataFrame, key: str = "subreddit", threshold: float = THRESHOLD) -> DataFrame:
    """``(key, post_date, post_count, expected, excess, is_spike)`` for each key's daily ``post_count``.

    ``expected`` is what the level and the weekday suggest. ``excess`` counts how many
    deviations the day lies above that (below, if negative), and a spike has more than
    ``threshold`` of them. The deviation is the series' own, but at least that of random
    counts. ``volume`` has a row for each key and day without gaps, as the spike reports
    do, so a key's rows fit in one task however many posts it has.
    """
    key_type = volume.schema[key].dataType.simpleString()

    def judge(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("post_date", ignore_index=True)
        values = _steady(series["post_count"].to_numpy(float))
        usual = np.add(*split_rhythm(values))
        rest = values - usual
        excess = rest / max(1.4826 * np.median(np.abs(rest - np.median(rest))), 1.0)
        return series.assign(expected=np.maximum((np.maximum(usual, 0) / 2) ** 2 - 0.375, 0).round(2),
                             excess=excess.round(4), is_spike=excess > threshold)

    return volume.select(key, "post_date", "post_count").groupBy(key).applyInPandas(
        judge, f"`{key}` {key_type}, post_date date, post_count bigint, expected double, excess double, is_spike boolean")

"""Lasting changes of a daily series' level, as opposed to short bursts.

A series is cut into levels so that the distance of all days from their level's median,
plus a penalty for each change, is least. The search goes through the days once and
remembers the best cut up to each. A start that has become worse than a later one can
never win again and is dropped (Killick, Fearnhead and Eckley, 2012), so the work for each
day hardly grows with the series while the result stays exact.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame

MIN_DAYS = 7
PENALTY_CHANGES = 10  # a change costs this many typical differences between two days
LEAST_PENALTY = 10


class _Level:
    """The values of a level that grows day by day: its lower median and distance from it."""

    def __init__(self):
        self.low, self.high = [], []  # the lower half with signs turned, and the upper half
        self.distance_parts = [0, 0]

    def add(self, value: int) -> None:
        if len(self.low) == len(self.high):
            moved = heappushpop(self.high, value)
            heappush(self.low, -moved)
            self.distance_parts[0] += moved
            self.distance_parts[1] += value - moved
        else:
            moved = -heappushpop(self.low, -value)
            heappush(self.high, moved)
            self.distance_parts[1] += moved
            self.distance_parts[0] += value - moved

    @property
    def median(self) -> int:
        return -self.low[0]

    @property
    def distance(self) -> int:
        low, high = self.distance_parts
        return high - low + self.median * (len(self.low) - len(self.high))


def lower_median(values: list[int]) -> int:
    """The middle value; of an even number of values the lower of the two in the middle."""
    return sorted(values)[(len(values) - 1) // 2]


def level_starts(counts: list[int], min_days: int = MIN_DAYS) -> list[int]:
    """Where the levels of a series begin.

    Every level has at least ``min_days`` days, unless the whole series is shorter. Of
    equally good cuts it is the one with the fewest levels, then the one whose first
    differing start is earlier.
    """
    steps = [abs(b - a) for a, b in zip(counts, counts[1:])]
    penalty = max(PENALTY_CHANGES * lower_median(steps), LEAST_PENALTY) if steps else LEAST_PENALTY
    # for each number of days: cost with a penalty for each level, number of levels, their starts
    cuts: dict[int, tuple[int, int, tuple[int, ...]]] = {0: (0, 0, ())}
    open_: dict[int, _Level] = {0: _Level()}
    for days in range(1, len(counts) + 1):
        for level in open_.values():
            level.add(counts[days - 1])
        found = [(cuts[start][0] + level.distance + penalty, cuts[start][1] + 1, (*cuts[start][2], start))
                 for start, level in open_.items() if days - start >= min_days]
        if found:
            cuts[days] = min(found)
            open_ = {start: level for start, level in open_.items()
                     if days - start < min_days or cuts[start][0] + level.distance <= cuts[days][0]}
            open_[days] = _Level()
    return list(cuts[len(counts)][2]) if len(counts) in cuts else [0]


def change_points(volume: DataFrame, key: str = "subreddit", min_days: int = MIN_DAYS) -> DataFrame:
    """``(key, start_date, end_date, level, change)``: the levels of each key's daily ``post_count``.

    ``volume`` has a row for each key and day without gaps, as the spike reports do, so a
    key's rows fit in one task however many posts it has.
    """
    key_type = volume.schema[key].dataType.simpleString()

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("post_date")
        days, counts = series["post_date"].tolist(), series["post_count"].astype(int).tolist()
        starts = level_starts(counts, min_days)
        ends = [*starts[1:], len(days)]
        medians = [lower_median(counts[a:b]) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            key: series[key].iloc[0], "start_date": [days[a] for a in starts], "end_date": [days[b - 1] for b in ends],
            "level": medians, "change": pd.array([None, *(b - a for a, b in zip(medians, medians[1:]))], "Int64")})

    return volume.select(key, "post_date", "post_count").groupBy(key).applyInPandas(
        levels, f"`{key}` {key_type}, start_date date, end_date date, level bigint, change bigint")

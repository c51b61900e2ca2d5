import datetime as dt
import random
from itertools import combinations

from threadlens.operators import change_points


def by_trying_all(counts, min_days):
    """Every allowed cut of a series, the best one first in the stated order."""
    steps = sorted(abs(b - a) for a, b in zip(counts, counts[1:]))
    penalty = max(10 * steps[(len(steps) - 1) // 2], 10) if steps else 10
    found = []
    for n in range(len(counts)):
        for inner in combinations(range(1, len(counts)), n):
            starts = (0, *inner)
            runs = [counts[a:b] for a, b in zip(starts, (*inner, len(counts)))]
            if n and min(map(len, runs)) < min_days:
                continue
            medians = [sorted(r)[(len(r) - 1) // 2] for r in runs]
            cost = sum(abs(x - m) for r, m in zip(runs, medians) for x in r) + penalty * n
            found.append((cost, n, starts))
    return list(min(found)[2])


def test_equals_trying_every_cut():
    draw = random.Random(6)
    for _ in range(300):
        levels = [draw.randint(0, 30) for _ in range(3)]
        counts = [max(0, levels[day // 5 % 3] + draw.randint(-2, 2)) for day in range(draw.randint(1, 13))]
        assert change_points.level_starts(counts, 3) == by_trying_all(counts, 3)


def test_a_burst_is_no_new_level():
    steady = [10, 12, 11] * 8
    assert change_points.level_starts(steady[:12] + [90, 80] + steady) == [0]
    assert change_points.level_starts(steady + [n + 40 for n in steady]) == [0, 24]


def test_levels_of_each_community(spark):
    first = dt.date(2024, 5, 1)
    rows = [(name, first + dt.timedelta(n), count) for name, counts in
            {"a": [5] * 10 + [50] * 10, "b": [3, 1], None: [0] * 30}.items() for n, count in enumerate(counts)]
    volume = spark.createDataFrame(rows, "subreddit string, post_date date, post_count bigint").repartition(4)
    got = {(r.subreddit, (r.start_date - first).days, (r.end_date - first).days, r.level, r.change)
           for r in change_points.change_points(volume).collect()}
    assert got == {("a", 0, 9, 5, None), ("a", 10, 19, 50, 45), ("b", 0, 1, 1, None), (None, 0, 29, 0, None)}
    assert change_points.change_points(volume.limit(0)).isEmpty()

"""Daily volume series and trailing-baseline spike detection.

Each series is keyed by one column (``topic_id`` or ``subreddit``) and a UTC
``post_date``. Posts are first counted per key and day (a partial aggregation,
so a hot key is combined before the shuffle); everything after that works on at
most one row per key and day, so no later step can be skewed by a busy key.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import post_date

WINDOW_DAYS = 7
MIN_PERIODS = 3
THRESHOLD = 2.0


def daily_counts(posts: DataFrame, key: str = "topic_id", date: str = "post_date") -> DataFrame:
    """Posts per key and day; days without posts are absent."""
    return posts.groupBy(key, date).agg(F.count(F.lit(1)).cast("long").alias("post_count"))


def _date_range(df: DataFrame, date: str) -> tuple[Column, Column]:
    """Global first and last date as scalar subqueries (one small aggregate)."""
    bounds = df.select(F.struct(F.min(date).alias("lo"), F.max(date).alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def topic_day_grid(posts: DataFrame, key: str = "topic_id", date: str = "post_date") -> DataFrame:
    """Every observed key times every day from the global first to last date.

    The range is global, not per key; keys without posts are absent. Built by
    exploding a date sequence per key, with the range as a scalar subquery.
    """
    lo, hi = _date_range(posts, date)
    keys = posts.select(key).distinct()
    return keys.select(key, F.explode(F.sequence(lo, hi)).alias(date))


def densify_counts(counts: DataFrame, key: str = "topic_id", date: str = "post_date",
                   count: str = "post_count") -> DataFrame:
    """Zero-fill a (key, date, count) table over the global date range.

    Each key's observed days are gathered into a map (at most one entry per day
    of the range, however many posts there are), then the full range is
    exploded and looked up. The result stays partitioned by key, which is what
    the trailing windows need, so no further shuffle follows.
    """
    lo, hi = _date_range(counts, date)
    per_key = counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(date), F.col(count)))).alias("_days"))
    exploded = per_key.select(key, "_days", F.explode(F.sequence(lo, hi)).alias(date))
    return exploded.select(
        key, date,
        F.coalesce(F.try_element_at("_days", F.col(date)), F.lit(0)).cast("long").alias(count))


def daily_topic_volume(posts: DataFrame, key: str = "topic_id", date: str = "post_date") -> DataFrame:
    """Posts per key and day over the full grid, zero for days without posts."""
    return densify_counts(daily_counts(posts, key, date), key, date)


def _trailing(key: str, date: str, window_days: int):
    day = F.unix_date(F.col(date))
    return Window.partitionBy(key).orderBy(day).rangeBetween(-window_days, -1)


def rolling_baseline(volume: DataFrame, key: str = "topic_id", date: str = "post_date",
                     window_days: int = WINDOW_DAYS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Trailing mean and sample standard deviation of the previous days' counts.

    The window covers the ``window_days`` calendar days before each day, the day
    itself excluded; both statistics are null until ``min_periods`` earlier
    days exist. Zero-filled days count as values.
    """
    if window_days < 1 or min_periods < 1:
        raise ValueError("window_days and min_periods must be positive")
    w = _trailing(key, date, window_days)
    n = F.count("post_count").over(w)
    enough = n >= min_periods
    return volume.select(
        key, date, "post_count",
        F.when(enough, F.avg("post_count").over(w)).alias("rolling_mean"),
        F.when(enough, F.stddev_samp("post_count").over(w)).alias("rolling_std"),
    )


def exact_spike(x: Column, n: Column, s: Column, q: Column, threshold: float,
                 min_periods: int) -> Column:
    """z > threshold decided in exact integer arithmetic.

    With d = n*x - s and v = n*q - s*s over the baseline's count n, sum s and sum
    of squares q, z = d / sqrt(v / (n - 1)) / n, so for a non-negative threshold
    t = a/b: z > t  <=>  v > 0, d > 0 and d^2 (n - 1) b^2 > a^2 n v.
    """
    frac = Fraction(threshold).limit_denominator(1_000_000)
    a2 = F.lit(frac.numerator ** 2).cast("decimal(38,0)")
    b2 = F.lit(frac.denominator ** 2).cast("decimal(38,0)")
    dec = "decimal(38,0)"
    nd, sd, qd, xd = n.cast(dec), s.cast(dec), q.cast(dec), x.cast(dec)
    d = nd * xd - sd
    v = nd * qd - sd * sd
    test = (n >= min_periods) & (v > 0) & (d > 0) & (d * d * (nd - 1) * b2 > a2 * nd * v)
    return F.coalesce(test, F.lit(False))


def detect_spikes(baseline: DataFrame, key: str = "topic_id", date: str = "post_date",
                  threshold: float = THRESHOLD, window_days: int = WINDOW_DAYS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add ``zscore`` and ``is_spike`` to the rolling baseline rows.

    ``zscore`` is null when the deviation is null or zero, never NaN or
    infinite. A spike is a strict rise above ``threshold`` deviations; the flag
    is decided exactly on the integer counts, so z exactly at the threshold is
    never a spike whatever the floating-point rounding.
    """
    if threshold < 0:
        raise ValueError("threshold must be non-negative")
    w = _trailing(key, date, window_days)
    x = F.col("post_count")
    n = F.count(x).over(w)
    s = F.sum(x).over(w)
    q = F.sum(x.cast("decimal(38,0)") * x.cast("decimal(38,0)")).over(w)
    z = F.when(F.col("rolling_std") > 0, (x - F.col("rolling_mean")) / F.col("rolling_std"))
    out = baseline.withColumn("zscore", z).withColumn(
        "is_spike", exact_spike(x, n, s, q, threshold, min_periods))
    return out


def spike_series(posts: DataFrame, key: str = "topic_id", date: str = "post_date",
                 window_days: int = WINDOW_DAYS, threshold: float = THRESHOLD,
                 min_periods: int = MIN_PERIODS) -> DataFrame:
    """Zero-filled daily volume with trailing baseline, z-score and spike flag."""
    return spike_series_of_counts(daily_counts(posts, key, date), key, date, window_days,
                                  threshold, min_periods)


def spike_series_of_counts(counts: DataFrame, key: str = "topic_id", date: str = "post_date",
                           window_days: int = WINDOW_DAYS, threshold: float = THRESHOLD,
                           min_periods: int = MIN_PERIODS) -> DataFrame:
    """:func:`spike_series` from the posts per key and day.

    The counts are read three times (the series and the first and last date),
    so a caller whose posts are expensive to derive should pass counts that are
    stored or checkpointed.
    """
    volume = densify_counts(counts, key, date)
    base = rolling_baseline(volume, key, date, window_days, min_periods)
    return detect_spikes(base, key, date, threshold, window_days, min_periods)


def checkpointed_daily_counts(posts: DataFrame, key: str = "topic_id",
                              date: str = "post_date") -> DataFrame:
    """Posts per key and day, written to the session's shared checkpoint folder.

    The table has at most one row per key and day, so writing it is cheap, and
    it spares the series from deriving the posts once per read.
    """
    from threadlens.session import checkpoint_dir

    checkpoint_dir(posts.sparkSession)
    return daily_counts(posts, key, date).checkpoint(eager=True)


def approx_daily_volume(records: DataFrame, key: str = "subreddit", id_col: str = "id",
                        epoch_col: str = "created_utc", log_size: int = 15) -> DataFrame:
    """Distinct posts per key and UTC day from a HyperLogLog sketch.

    One sketch per key and day, merged map-side, so the shuffle carries one
    sketch per key, day and partition whatever the volume; it stays as small as
    its ids while they are few. With ``2 ** log_size`` registers the relative standard
    deviation is below 0.5%, so about 99.99% of estimates fall within 2% of the
    exact count. Undated records are left out.
    """
    dated = records.where(F.col(epoch_col).isNotNull())
    sketch = F.hll_sketch_agg(id_col, F.lit(log_size))
    return (dated.groupBy(key, post_date(epoch_col).alias("post_date"))
            .agg(F.hll_sketch_estimate(sketch).cast("long").alias("post_count_estimate")))

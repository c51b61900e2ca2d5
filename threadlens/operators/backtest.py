"""What a spike alert would have said on the day itself, before late posts came in.

Every delivery of a post is known from the day it was fetched, and counts until a delivery
that arrived earlier in the feed becomes known. It can matter for its own day's alert and
for those of the following days whose baseline holds it, so each delivery is counted for
at most eight alerts, and no day's report has to be computed as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators import cleaning, timeseries


def known_deliveries(raw: DataFrame, blocked_authors: DataFrame) -> DataFrame:
    """``(subreddit, post_date, known, until)``: kept posts, the first day that knows each and the first
    that no longer counts it.

    ``raw`` holds raw posts with ``fetched_on``, the day each record was fetched. A post
    that comes in again and again is cut down to one record for each day first.
    """
    narrow = raw.select("post_id", "subreddit", "author", "ingest_seq", "fetched_on",
                        F.length(cleaning.document_expr()).alias("_chars"),
                        cleaning.utc_date_of_timestamp("created_utc").alias("post_date"))
    daily = Window.partitionBy("post_id", "fetched_on").orderBy("ingest_seq")
    first = narrow.withColumn("_place", F.row_number().over(daily)).where(F.col("_place") == 1)
    before = Window.partitionBy("post_id").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    shown = first.withColumn("until", F.min("fetched_on").over(before)).where(
        F.col("until").isNull() | (F.col("fetched_on") < F.col("until")))
    kept = cleaning.drop_bot_authors(shown.where(F.col("_chars") >= cleaning.MIN_DOC_CHARS), blocked_authors)
    return kept.select("subreddit", "post_date", F.greatest("fetched_on", "post_date").alias("known"), "until")


def alerts_on_the_day(deliveries: DataFrame, window_days: int = timeseries.WINDOW_DAYS,
                      threshold: float = timeseries.THRESHOLD, min_periods: int = timeseries.MIN_PERIODS) -> DataFrame:
    """``(subreddit, post_date, known_count, was_spike)`` for days with a known post on it or shortly before.

    A day's alert rests on the posts known by its end. ``deliveries`` are read twice.
    """
    counts = deliveries.groupBy("subreddit", "post_date", "known", "until").agg(F.count(F.lit(1)).alias("posts")).checkpoint()
    last = F.least(F.date_add("post_date", window_days), F.date_sub("until", 1))  # least skips nulls
    seen = (counts.where(F.col("known") <= last).withColumn("day", F.explode(F.sequence("known", last)))
            .groupBy("subreddit", "day", "post_date").agg(F.sum("posts").alias("posts")))
    x, own = F.col("posts"), F.col("day") == F.col("post_date")
    wide = F.col("posts").cast("decimal(38,0)")
    sums = seen.groupBy("subreddit", "day").agg(
        F.sum(F.when(own, x).otherwise(0)).alias("known_count"), F.sum(F.when(own, 0).otherwise(x)).alias("s"),
        F.sum(F.when(own, 0).otherwise(wide * wide)).alias("q"))
    # the series of a day's report begin on the earliest date that any community has in it
    end = deliveries.select(F.max(F.greatest("known", "post_date"))).scalar()
    spans = counts.select("post_date", "known", F.coalesce(F.date_sub("until", 1), end).alias("last")).distinct()
    begins = (spans.where(F.col("known") <= F.col("last")).select(
        "post_date", F.explode(F.sequence("known", "last")).alias("day")).groupBy("day").agg(F.min("post_date").alias("begin")))
    days = F.least(F.date_diff("day", "begin"), F.lit(window_days))
    return sums.join(begins, "day").select(
        "subreddit", F.col("day").alias("post_date"), "known_count",
        timeseries.exact_spike(F.col("known_count"), days, F.col("s"), F.col("q"), threshold, min_periods).alias("was_spike"))


def spike_backtest(report: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every row of today's ``report`` next to what the day's own alert said."""
    return report.join(alerts, ["subreddit", "post_date"], "left").select(
        "subreddit", "post_date", "post_count", "is_spike", F.coalesce("known_count", F.lit(0)).cast("bigint").alias("known_count"),
        F.coalesce("was_spike", F.lit(False)).alias("was_spike"))

"""Dashboard queries over the scored posts, the topics table and topic volume.

Scored posts carry ``topic_id``, ``topic_weight``, ``sentiment_score`` and
``sentiment_label``. Every aggregate here is a partial aggregation; every
ordered report is a top-k over a result that is already small (at most one row
per topic, or per topic and day), so no report sorts post-sized data.

Means of sentiment scores are taken in exact decimal arithmetic and rounded
half to even, so a mean lying exactly on a rounding half is decided exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.numeric import round_half_even

DEFAULT_TOPICS = (0, 1, 2)
DETAIL_TOPIC = 3
DETAIL_POSTS = 25


def exact_mean(col: str, digits: int) -> Column:
    """Mean of a double column in decimal arithmetic, rounded half to even."""
    return F.bround(F.avg(F.col(col).cast("decimal(24,10)")), digits).cast("double")


def topic_sizes(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Posts per topic with the topic's label; topics winning no post are absent."""
    sizes = scored.groupBy("topic_id").agg(F.count(F.lit(1)).cast("long").alias("post_count"))
    return sizes.join(labels.select("topic_id", "top_terms"), "topic_id") \
        .select("topic_id", "top_terms", "post_count")


def topic_sentiment(scored: DataFrame, digits: int = 3) -> DataFrame:
    """Mean sentiment per topic to ``digits`` decimals; null scores are left out."""
    return scored.groupBy("topic_id").agg(exact_mean("sentiment_score", digits).alias("avg_sentiment"))


def topic_summary(sizes: DataFrame, sentiment: DataFrame) -> DataFrame:
    """The stored topics table: label, size and mean sentiment per topic."""
    return sizes.join(sentiment, "topic_id").select("topic_id", "top_terms", "post_count",
                                                    "avg_sentiment")


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Posts per sentiment label; labels without posts are absent."""
    return scored.groupBy("sentiment_label").agg(F.count(F.lit(1)).cast("long").alias("n"))


def overview(scored: DataFrame, topics: DataFrame, volume: DataFrame) -> DataFrame:
    """Headline figures: posts, topics, distinct communities and spike topic-days."""
    n_posts = scored.select(F.count(F.lit(1))).scalar()
    n_topics = topics.select(F.count(F.lit(1))).scalar()
    n_communities = scored.select(F.count_distinct("subreddit")).scalar()
    n_spikes = volume.select(F.count_if("is_spike")).scalar()
    return scored.sparkSession.range(1).select(
        n_posts.cast("long").alias("n_posts"), n_topics.cast("long").alias("n_topics"),
        n_communities.cast("long").alias("n_communities"),
        n_spikes.cast("long").alias("n_spike_days"))


def spike_count(volume: DataFrame, ids=DEFAULT_TOPICS) -> DataFrame:
    """Spike topic-days overall and among the chosen topics."""
    chosen = F.col("topic_id").isin(list(ids)) if ids else F.lit(False)
    return volume.agg(F.count_if("is_spike").cast("long").alias("n_spikes_all"),
                      F.count_if(F.col("is_spike") & chosen).cast("long").alias("n_spikes_selected"))


def topic_detail(scored: DataFrame, topic_id: int = DETAIL_TOPIC) -> DataFrame:
    """Size and mean sentiment (two decimals) of one topic; mean null when empty."""
    one = scored.where(F.col("topic_id") == topic_id)
    return one.agg(F.lit(topic_id).cast("int").alias("topic_id"),
                   F.count(F.lit(1)).cast("long").alias("n_posts"),
                   exact_mean("sentiment_score", 2).alias("avg_sentiment"))


def select_topic_volume(volume: DataFrame, ids=DEFAULT_TOPICS, spikes_only: bool = True) -> DataFrame:
    """Topic volume rows of the chosen topics, optionally only spike days."""
    if not ids:
        return volume.where(F.lit(False))
    out = volume.where(F.col("topic_id").isin(list(ids)))
    return out.where(F.col("is_spike")) if spikes_only else out


def volume_pivot(volume: DataFrame, ids=DEFAULT_TOPICS) -> DataFrame:
    """One row per date, one post-count column ``topic_<id>`` per chosen topic."""
    ids = list(ids)
    chosen = volume.where(F.col("topic_id").isin(ids))
    wide = chosen.groupBy("post_date").pivot("topic_id", ids).agg(F.sum("post_count"))
    return wide.select("post_date", *[F.col(str(i)).cast("long").alias(f"topic_{i}") for i in ids])


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` (1-based) to a small, already limited result."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def topics_by_volume(topics: DataFrame) -> DataFrame:
    """Topics from smallest to largest, ranked; the topics table has one row per topic."""
    order = [F.col("post_count").asc(), F.col("topic_id").asc()]
    return _ranked(topics, order).select("rank", "topic_id", "top_terms", "post_count")


def largest_topics(topics: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest topics, the default selection of the volume chart."""
    order = [F.col("post_count").desc(), F.col("topic_id").asc()]
    top = topics.orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", "topic_id", "top_terms", "post_count")


def top_spikes(volume: DataFrame, selected: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` strongest spike days of the selected topics, rounded to two
    decimals before ordering."""
    ids = selected.select("topic_id").distinct()
    spikes = volume.where(F.col("is_spike")).join(ids, "topic_id", "left_semi").select(
        "topic_id", "post_date", "post_count",
        round_half_even("rolling_mean", 2).alias("rolling_mean"),
        round_half_even("zscore", 2).alias("zscore"))
    order = [F.col("zscore").desc(), F.col("topic_id").asc(), F.col("post_date").asc()]
    return _ranked(spikes.orderBy(*order).limit(n), order).select(
        "rank", "topic_id", "post_date", "post_count", "rolling_mean", "zscore")


def top_posts(scored: DataFrame, topic_id: int = DETAIL_TOPIC, n: int = DETAIL_POSTS) -> DataFrame:
    """The ``n`` highest-scored posts of one topic, weight to three decimals."""
    order = [F.col("score").desc(), F.col("post_id").asc()]
    top = scored.where(F.col("topic_id") == topic_id).orderBy(*order).limit(n)
    return _ranked(top, order).select(
        "rank", "post_id", "subreddit", "title", "score", "num_comments", "sentiment_label",
        round_half_even("topic_weight", 3).alias("topic_weight"))


def topic_caption(labels: DataFrame, short: int = 45, long: int = 60) -> DataFrame:
    """``[id] `` plus the first ``short`` or ``long`` characters of the term list."""
    prefix = F.concat(F.lit("["), F.col("topic_id").cast("string"), F.lit("] "))
    return labels.select(
        "topic_id",
        F.concat(prefix, F.substring("top_terms", 1, short)).alias("caption_short"),
        F.concat(prefix, F.substring("top_terms", 1, long)).alias("caption_long"))


def community_topic_mix(scored: DataFrame) -> DataFrame:
    """Posts per community and topic and their share of the community's posts."""
    counts = scored.groupBy("subreddit", "topic_id").agg(F.count(F.lit(1)).cast("long").alias("post_count"))
    total = F.sum("post_count").over(Window.partitionBy("subreddit"))
    return counts.select("subreddit", "topic_id", "post_count",
                         (F.col("post_count") / total).alias("share"))


def topic_sentiment_trend(scored: DataFrame) -> DataFrame:
    """Daily posts and mean sentiment (three decimals) per topic."""
    return scored.groupBy("topic_id", "post_date").agg(
        F.count(F.lit(1)).cast("long").alias("post_count"),
        exact_mean("sentiment_score", 3).alias("avg_sentiment"))


def weekly_digest(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """What each community discussed in the last seven days, next to the seven before.

    One row per community and topic with a post in either week: posts of both weeks,
    growth (null without earlier posts), exact mean sentiments to three decimals and
    this week's best-scored post (ties by id). Weeks end on the last date of all posts.
    """
    latest = scored.select(F.max("post_date")).scalar()
    age = F.date_diff(latest, F.col("post_date"))
    recent = scored.withColumn("_new", age < 7).where(age < 14).select(
        "subreddit", "topic_id", "_new", F.when(F.col("_new"), F.col("sentiment_score")).alias("_now"),
        F.when(~F.col("_new"), F.col("sentiment_score")).alias("_before"),
        F.when(F.col("_new"), F.struct((-F.col("score")).alias("order"), "post_id")).alias("_best"))
    weeks = recent.groupBy("subreddit", "topic_id").agg(
        F.count_if("_new").cast("long").alias("post_count"), F.count_if(~F.col("_new")).cast("long").alias("previous_count"),
        exact_mean("_now", 3).alias("avg_sentiment"), exact_mean("_before", 3).alias("previous_sentiment"),
        F.min("_best").getField("post_id").alias("top_post_id"))
    growth = F.when(F.col("previous_count") > 0, F.col("post_count") / F.col("previous_count"))
    return weeks.join(labels, "topic_id").select(
        "subreddit", "topic_id", "top_terms", "post_count", "previous_count", growth.alias("growth"),
        "avg_sentiment", "previous_sentiment", "top_post_id")


def community_sentiment_daily(scored: DataFrame) -> DataFrame:
    """Daily mean sentiment and label counts per community."""
    label = F.col("sentiment_label")
    return scored.groupBy("subreddit", "post_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        exact_mean("sentiment_score", 3).alias("avg_sentiment"),
        F.count_if(label == "negative").cast("long").alias("n_negative"),
        F.count_if(label == "neutral").cast("long").alias("n_neutral"),
        F.count_if(label == "positive").cast("long").alias("n_positive"))


def _panel(name: str, df: DataFrame, label: str | None, value: str) -> DataFrame:
    """Ranked rows in the columns that all dashboard panels share; missing ones are null."""
    def column(wanted: str | None, kind: str) -> Column:
        return (F.col(wanted) if wanted in df.columns else F.lit(None)).cast(kind)

    return df.select(F.lit(name).alias("panel"), F.col("rank").cast("int").alias("rank"),
                     column("topic_id", "int").alias("topic_id"), column("post_date", "date").alias("post_date"),
                     column(label, "string").alias("label"), column(value, "double").alias("value"))


def dashboard(posts: DataFrame, topics: DataFrame, volume: DataFrame) -> DataFrame:
    """All dashboard panels in one table, from the three stored result tables.

    ``(panel, rank, topic_id, post_date, label, value)``, ranked from 1 within each panel:

    * ``headline``: posts, topics, communities and spike topic-days;
    * ``topics``: every topic with its size, smallest first;
    * ``sentiment``: posts per sentiment label, most frequent first;
    * ``volume``: daily posts of the three largest topics;
    * ``spikes``: the strongest spike days of these topics, with their z-score;
    * ``detail``: the best-scored posts of the largest topic.
    """
    figures = ["n_posts", "n_topics", "n_communities", "n_spike_days"]
    headline = overview(posts, topics, volume).select(F.posexplode(F.array(
        *[F.struct(F.lit(name).alias("label"), F.col(name).alias("value")) for name in figures])).alias("at", "entry"))
    largest = largest_topics(topics)
    moods = _ranked(sentiment_distribution(posts), [F.col("n").desc(), F.col("sentiment_label").asc()])
    days = volume.join(largest.select("topic_id"), "topic_id", "left_semi")
    first = largest.where("rank = 1").select("topic_id")
    best = [F.col("score").desc(), F.col("post_id").asc()]
    detail = (posts.select("topic_id", "post_id", "score").join(first, "topic_id", "left_semi")
              .orderBy(*best).limit(DETAIL_POSTS))
    panels = [
        _panel("headline", headline.select((F.col("at") + 1).alias("rank"), "entry.*"), "label", "value"),
        _panel("topics", topics_by_volume(topics), "top_terms", "post_count"),
        _panel("sentiment", moods, "sentiment_label", "n"),
        _panel("volume", _ranked(days, [F.col("topic_id").asc(), F.col("post_date").asc()]), None, "post_count"),
        _panel("spikes", top_spikes(volume, largest), None, "zscore"),
        _panel("detail", _ranked(detail, best), "post_id", "score"),
    ]
    return reduce(DataFrame.unionByName, panels)


def dashboard_for_topics(posts: DataFrame, topics: DataFrame, volume: DataFrame, picked: list[int],
                         detail: int) -> DataFrame:
    """The panels that depend on the user's choice, in the columns of :func:`dashboard`.

    * ``volume``: daily posts of the ``picked`` topics;
    * ``spike_total`` and ``spikes``: how many spike days they had, and the strongest;
    * ``size``, ``mood`` and ``posts``: posts, mean sentiment and best-scored posts of
      the ``detail`` topic.

    Topics that are not in the topics table give no rows; neither does a total of zero.
    """
    chosen = topics.where(F.col("topic_id").isin(list(picked))).select("topic_id")
    days = volume.join(chosen, "topic_id", "left_semi")
    total = days.agg(F.count_if("is_spike").alias("n"), F.lit(1).alias("rank")).where("n > 0")
    one = topics.where(F.col("topic_id") == detail).select("topic_id")
    figures = topic_detail(posts, detail).join(one, "topic_id", "left_semi").withColumn("rank", F.lit(1))
    best = posts.where(F.col("topic_id") == detail).join(one, "topic_id", "left_semi")
    panels = [
        _panel("volume", _ranked(days, [F.col("topic_id").asc(), F.col("post_date").asc()]), None, "post_count"),
        _panel("spike_total", total, None, "n"),
        _panel("spikes", top_spikes(volume, chosen), None, "zscore"),
        _panel("size", figures, None, "n_posts"),
        _panel("mood", figures, None, "avg_sentiment"),
        _panel("posts", top_posts(best, detail).withColumn("topic_id", F.lit(detail)), "post_id", "score"),
    ]
    return reduce(DataFrame.unionByName, panels)

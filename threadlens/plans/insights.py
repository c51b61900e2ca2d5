"""Jobs that answer questions about the posts: search, level changes, new terms, accounts, audiences."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import audience, backtest, change_points, cleaning, emerging, search, seasonal, sessions, votes
from threadlens.plans import jobs
from threadlens.session import checkpoint_dir, warehouse_root
from threadlens.sources import store
from threadlens.sources.landing import ingest_posts, read_table, split_undated

log = logging.getLogger(__name__)

INDEX_TABLES = ("search_postings", "search_words", "search_totals")
EXAMPLE_QUERIES = {1: "Treasury yield & inflation", 2: "hardware wallet DRAINED!!", 3: "GPU cluster latency: which GPU?",
                   4: "the and of"}


def index_posts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> None:
    """Store a search index of the cleaned posts."""
    index = search.build_index(jobs.checkpointed_tokens(spark, tables_dir))
    with store.new_run(spark, store_root or warehouse_root(spark)) as run:
        for name, table in index.items():
            run.write(name, table)


def search_index(spark: SparkSession, queries: dict[int, str], stop_words: DataFrame,
                 store_root: str | None = None) -> DataFrame:
    """The most relevant posts for each query, from the stored index alone."""
    index = store.load_tables(spark, store_root or warehouse_root(spark), *INDEX_TABLES)
    return search.search_posts(search.query_words(spark, queries, stop_words), *index)


def post_search(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Index the cleaned posts and answer some example queries."""
    index_posts(spark, tables_dir, store_root)
    return search_index(spark, EXAMPLE_QUERIES, read_table(spark, tables_dir, "stop_words"), store_root)


def volume_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a community's daily volume moved to a lasting new level."""
    return change_points.change_points(jobs.community_volume(spark, tables_dir))


def seasonal_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a community had more posts than its level and weekday explain."""
    return seasonal.seasonal_spikes(jobs.community_volume(spark, tables_dir))


def emerging_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the last week that rose beyond chance."""
    checkpoint_dir(spark)
    posts = jobs.cleaned_posts(spark, tables_dir).select("post_id", "post_date", "document").checkpoint()
    return emerging.emerging_terms(posts, read_table(spark, tables_dir, "stop_words"))


def explain_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each community spiked: the day's own terms and its best-scored post."""
    posts = jobs.cleaned_posts(spark, tables_dir).select("post_id", "subreddit", "post_date", "score", "document")
    spikes = jobs.community_volume(spark, tables_dir).where("is_spike").checkpoint()
    return emerging.explain_spikes(spikes, posts.checkpoint(), read_table(spark, tables_dir, "stop_words"))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's unbroken stretches of posting."""
    narrow = jobs.raw_posts(spark, tables_dir).select("post_id", "ingest_seq", "author", "subreddit", "created_utc")
    return sessions.author_sessions(sessions.author_slots(cleaning.dedup_posts(narrow)))


def community_overlap(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Authors that communities share, by month and overall, from stored daily summaries."""
    narrow = cleaning.dedup_posts(jobs.raw_posts(spark, tables_dir).select(
        "post_id", "ingest_seq", "author", "subreddit", cleaning.utc_date_of_timestamp("created_utc").alias("post_date")))
    known = cleaning.drop_bot_authors(narrow, read_table(spark, tables_dir, "blocked_authors")).where(
        F.col("author") != sessions.UNKNOWN_AUTHOR)
    with store.new_run(spark, store_root or warehouse_root(spark)) as run:
        daily = run.write("community_authors", audience.daily_authors(known))
    periods = F.explode(F.array(F.date_format("post_date", "yyyy-MM"), F.lit("all")))
    return audience.shared_authors(daily.withColumn("period", periods), ["period"])


def score_percentiles(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Vote percentiles of every community, by month and overall, from stored daily summaries."""
    posts = cleaning.dedup_posts(jobs.raw_posts(spark, tables_dir).select(
        "post_id", "ingest_seq", "subreddit", "score", cleaning.utc_date_of_timestamp("created_utc").alias("post_date")))
    with store.new_run(spark, store_root or warehouse_root(spark)) as run:
        daily = run.write("community_scores", votes.daily_scores(posts))
    periods = F.explode(F.array(F.date_format("post_date", "yyyy-MM"), F.lit("all")))
    return votes.score_percentiles(daily.withColumn("period", periods), ["period", "subreddit"])


def spike_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every community's days: was a spike flagged on the day itself, and does it still hold?"""
    dated, _ = split_undated(jobs.submissions(spark, tables_dir))
    raw = ingest_posts(dated, "fetched_at").withColumn("fetched_on", F.to_date("fetched_at"))
    report = jobs.community_volume(spark, tables_dir)
    deliveries = backtest.known_deliveries(raw, read_table(spark, tables_dir, "blocked_authors")).checkpoint()
    found = backtest.spike_backtest(report, backtest.alerts_on_the_day(deliveries)).checkpoint()
    counts = found.agg(F.count_if(F.col("is_spike") & F.col("was_spike")), F.count_if(F.col("is_spike") & ~F.col("was_spike")),
                       F.count_if(~F.col("is_spike") & F.col("was_spike"))).first()
    log.info("spikes: %s flagged on the day, %s missed, %s later withdrawn", *counts)
    return found

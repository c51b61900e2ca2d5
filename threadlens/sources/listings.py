"""Community listings: choose each monitored community's posts, merge deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import utc_instant
from threadlens.operators.cleaning import dedup_first
from threadlens.sources.landing import ingest_posts

log = logging.getLogger(__name__)

LISTINGS = ("hot", "new", "top")


def first_record_per_id(records: DataFrame) -> DataFrame:
    """The first-arrived record (least ``ingest_seq``) of each submission id."""
    return dedup_first(records, "id", [F.col("ingest_seq").asc()])


def select_listing(records: DataFrame, communities: DataFrame) -> DataFrame:
    """The first ``listing_limit`` posts of every monitored community.

    Posts are ranked within their community by its ``listing_sort``: ``hot`` is
    arrival order, ``new`` newest first (undated last), ``top`` highest score
    first; ties go to the smaller id. The largest limit over all communities
    is applied as a literal top-k too, so Spark keeps at most that many rows per
    community in each partition before shuffling by community: a community
    holding most of the rows cannot overload one task. Texts take no part in the
    ranking; the chosen posts fetch theirs afterwards.
    """
    monitored = communities.where(F.col("monitored")).select(
        "subreddit", F.col("listing_sort").alias("_sort"), F.col("listing_limit").alias("_limit"))
    max_limit = monitored.agg(F.max("_limit")).first()[0] or 0
    narrow = records.select("id", "subreddit", "score", "created_utc", "ingest_seq")
    posts = first_record_per_id(narrow).join(monitored, "subreddit")
    hot = F.when(F.col("_sort") == "hot", F.col("ingest_seq"))
    new = F.when(F.col("_sort") == "new", F.col("created_utc"))
    top = F.when(F.col("_sort") == "top", F.col("score"))
    w = Window.partitionBy("subreddit").orderBy(
        hot.asc_nulls_last(), new.desc_nulls_last(), top.desc_nulls_last(), F.col("id").asc())
    ranked = posts.withColumn("_rank", F.row_number().over(w))
    chosen = ranked.where(F.col("_rank") <= F.lit(int(max_limit))).where(F.col("_rank") <= F.col("_limit"))
    # a record that arrived twice under one number is the same in all columns
    return (records.join(chosen.select("id", "ingest_seq", "_rank"), ["id", "ingest_seq"]).dropDuplicates(["id"])
            .select("subreddit", F.col("id").alias("post_id"), F.col("_rank").cast("int").alias("listing_rank"),
                    "title", "selftext", "author", "score", "num_comments", "created_utc", "ingest_seq"))


def merge_listings(*listings: DataFrame) -> DataFrame:
    """Append listing deliveries and keep one record per id: the earliest
    fetched, ties by least ``ingest_seq``."""
    if not listings:
        raise ValueError("at least one listing is needed")
    merged = listings[0]
    for other in listings[1:]:
        merged = merged.unionByName(other)
    first = dedup_first(merged, "id", [F.col("fetched_at").asc(), F.col("ingest_seq").asc()])
    return first.select(
        F.col("id").alias("post_id"), "subreddit", "listing",
        utc_instant("fetched_at").alias("fetched_at"),
        "score", "num_comments", "ingest_seq")


def listing_deliveries(records: DataFrame) -> list[DataFrame]:
    """Split landed records into the ``hot``, ``new`` and ``top`` deliveries."""
    return [records.where(F.col("listing") == name) for name in LISTINGS]


def collected_posts(records: DataFrame, communities: DataFrame) -> DataFrame:
    """The monitored communities' listings as raw posts, one row per post id."""
    chosen = select_listing(records, communities)
    as_records = chosen.withColumnRenamed("post_id", "id")
    return ingest_posts(as_records)

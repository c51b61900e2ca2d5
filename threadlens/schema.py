"""Declared schemas of the landed and derived tables."""

from pyspark.sql import types as T

# Submission records as the lander writes them.
SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("listing", T.StringType()),
    T.StructField("listing_rank", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
])

# The eight raw post columns plus arrival order.
RAW_POSTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("ingest_seq", T.LongType()),
])

RAW_POST_COLUMNS = [f.name for f in RAW_POSTS.fields]
CLEAN_POST_COLUMNS = RAW_POST_COLUMNS + ["document", "post_date"]
PUBLISHED_POST_COLUMNS = ["post_id", "subreddit", "title", "body", "author", "score",
                          "num_comments", "created_utc", "post_date", "topic_id",
                          "topic_weight", "sentiment_score", "sentiment_label"]

COMMUNITIES = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("monitored", T.BooleanType()),
    T.StructField("listing_sort", T.StringType()),
    T.StructField("listing_limit", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

"""Landing raw submission records as the typed raw posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schema
from threadlens.functions.dates import epoch_to_timestamp


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Read landed submission records under the declared schema (no inference)."""
    return spark.read.schema(schema.SUBMISSIONS).parquet(path)


def ingest_posts(records: DataFrame, *more: str) -> DataFrame:
    """Map submission records to the raw post columns plus arrival order.

    ``id`` becomes ``post_id``, a missing body becomes ``""``, a deleted account
    becomes ``[deleted]`` and epoch seconds become a timestamp. Nothing is
    filtered, trimmed or re-cased; repeats are kept. ``more`` names columns to carry along.
    """
    return records.select(
        F.col("id").alias("post_id"),
        "subreddit",
        "title",
        F.coalesce(F.col("selftext"), F.lit("")).alias("body"),
        F.coalesce(F.col("author"), F.lit("[deleted]")).alias("author"),
        "score",
        "num_comments",
        epoch_to_timestamp("created_utc").alias("created_utc"),
        "ingest_seq", *more,
    )


def split_undated(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into dated ones and the quarantine (null ``created_utc``)."""
    dated = records.where(F.col("created_utc").isNotNull())
    undated = records.where(F.col("created_utc").isNull())
    return dated, undated


def land_submissions(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed raw posts of every dated record, and the untouched undated records.

    Rows in the two outputs add up to the input rows; repeated ids and
    re-delivered rows stay in the raw posts for the cleaning job to resolve.
    """
    dated, undated = split_undated(records)
    return ingest_posts(dated), undated

"""Attach topics and sentiment to the cleaned posts and project the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens import schema
from threadlens.operators.sentiment import sentiment_label


def label_scores(scores: DataFrame, id_col: str = "post_id") -> DataFrame:
    """``(post_id, sentiment_score, sentiment_label)`` from raw scores."""
    return scores.select(id_col, "sentiment_score",
                         sentiment_label("sentiment_score").alias("sentiment_label"))


def enrich_posts(posts: DataFrame, assignments: DataFrame, labelled: DataFrame,
                 id_col: str = "post_id") -> DataFrame:
    """Cleaned posts with ``topic_id``, ``topic_weight``, ``sentiment_score`` and
    ``sentiment_label``, matched by post id; a post missing from either input
    keeps nulls there. Both inputs hold at most one row per post id (as
    ``assign_topics`` and ``sentiment_score`` produce), so no row is added.
    """
    topics = assignments.select(id_col, "topic_id", "topic_weight")
    scores = labelled.select(id_col, "sentiment_score", "sentiment_label")
    return (posts.join(topics, id_col, "left").join(scores, id_col, "left")
            .select(*posts.columns, "topic_id", "topic_weight", "sentiment_score", "sentiment_label"))


def publish_posts(scored: DataFrame) -> DataFrame:
    """The published posts table: no document, no arrival number, date kept a date."""
    return scored.select(*schema.PUBLISHED_POST_COLUMNS)

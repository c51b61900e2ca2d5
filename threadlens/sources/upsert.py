"""Insert-only merge of a newly landed batch into the stored posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.dates import utc_instant
from threadlens.operators.cleaning import dedup_first
from threadlens.sources import store

MERGED_COLUMNS = ["post_id", "subreddit", "score", "fetched_at", "ingest_seq", "from_batch"]


def _first_per_id(records: DataFrame) -> DataFrame:
    return dedup_first(records, "id", [F.col("ingest_seq").asc()])


def _project(records: DataFrame, from_batch: bool) -> DataFrame:
    return records.select(
        F.col("id").alias("post_id"), "subreddit", "score",
        utc_instant("fetched_at").alias("fetched_at"), "ingest_seq",
        F.lit(from_batch).alias("from_batch"))


def merge_new_posts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored table after inserting the batch's unseen ids.

    An id already stored keeps its stored row (least ``ingest_seq``) untouched,
    even if the batch carries a newer score; an unseen id gets the batch row
    with least ``ingest_seq``. Because every batch id is stored afterwards,
    applying the same batch again changes nothing. The anti join shuffles only
    the stored ids, not the stored rows.
    """
    kept = _project(_first_per_id(stored), from_batch=False)
    stored_ids = stored.select("id").distinct()
    unseen = batch.join(stored_ids, "id", "left_anti")
    inserted = _project(_first_per_id(unseen), from_batch=True)
    return kept.unionByName(inserted)


def merge_batch_into_store(batch: DataFrame, root: str, name: str = "posts_merged") -> DataFrame:
    """Add a landed batch's unseen ids to the stored table.

    The stored table holds the ``MERGED_COLUMNS``. Its rows are neither updated nor
    rewritten: new ones are appended as a partition of their own, and applying the same
    batch twice adds none. Returns the stored table after the merge.
    """
    with store.new_run(batch.sparkSession, root) as run:
        run.extend(name)
        stored_ids = run.read(name).select(F.col("post_id").alias("id"))
        unseen = batch.join(stored_ids, "id", "left_anti")
        run.append(name, _project(_first_per_id(unseen), from_batch=True))
        return run.read(name)

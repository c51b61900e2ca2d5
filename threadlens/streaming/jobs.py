"""Structured Streaming jobs over a folder where submission files land.

One streaming query serves every output:

1. The file source reads landed parquet files in arrival order.
2. ``foreachBatch`` keeps the first dated record of each post id in the batch and
   leaves out ids that an earlier batch has seen. Seen ids are a narrow table keyed
   by batch; each batch scans it for its own ids only. Undated records go to
   quarantine and never use up their id.
3. The batch cleaning rules apply to these first arrivals, and each output is
   written to the ``batch_id=<n>`` partition of its table. A batch replayed after a
   failure ignores the ids it noted itself and rewrites exactly what it wrote before,
   so no row is written twice. The batch's report comes last: readers leave out
   batches without one.

Outputs under ``out_root``: ``posts`` (cleaned posts), ``quarantine``,
``batch_report`` (per-batch duplicate, bot, short and kept counts),
``sentiment`` (post id, score, label), ``author_slots`` (what ``author_sessions`` needs to
tell every account's stretches of posting, blocked ones included), and two small tables that every batch writes anew and whose
last batch counts: ``community_volume`` (posts per community and day) and ``spike_alerts``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schema
from threadlens.operators import cleaning, enrich, sentiment, sessions, timeseries
from threadlens.sources.landing import ingest_posts, split_undated

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["id", "subreddit", "title", "selftext", "author", "score", "num_comments",
                  "created_utc", "ingest_seq"]
MAINTAINED = ("community_volume", "spike_alerts")
OUTPUTS = ("posts", "sentiment", "author_slots", *MAINTAINED)
REPORT = "n_duplicate long, n_undated long, n_bot long, n_short long, n_kept long"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def last_batch(spark: SparkSession, out_root: str, before: int | None = None) -> int | None:
    """The last batch whose outputs are complete, of those ``before`` a given one; None if there is none."""
    reports = spark.read.schema("batch_id bigint").parquet(f"{out_root.rstrip('/')}/batch_report")
    return (reports if before is None else reports.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]


def first_arrivals(dated: DataFrame, seen: DataFrame) -> DataFrame:
    """The first record of each post id that is not among the ``seen`` ids."""
    firsts = cleaning.dedup_first(dated, "id", [F.col("ingest_seq").asc()])
    known = seen.join(dated.select("id"), "id", "left_semi").distinct()
    return firsts.join(known, "id", "left_anti")


class _Batches:
    """The ``foreachBatch`` handler: batch cleaning and idempotent writes."""

    def __init__(self, out_root: str, blocked: DataFrame, outputs: tuple[str, ...],
                 lexicon: DataFrame | None, modifiers: DataFrame | None, emoji: DataFrame | None,
                 min_chars: int):
        self.out = out_root.rstrip("/")
        self.blocked = blocked
        self.outputs = outputs
        self.lexicon, self.modifiers, self.emoji = lexicon, modifiers, emoji
        self.min_chars = min_chars

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*RECORD_COLUMNS).persist()
        try:
            dated, undated = split_undated(batch)
            _write_batch(undated, f"{self.out}/quarantine", batch_id)
            seen = (spark.read.schema("id string, batch_id bigint").parquet(f"{self.out}/seen_ids")
                    .where(F.col("batch_id") < batch_id).select("id"))
            tagged = cleaning.tag_reasons(ingest_posts(first_arrivals(dated, seen)), self.blocked,
                                          self.min_chars).persist()
            _write_batch(tagged.select(F.col("post_id").alias("id")), f"{self.out}/seen_ids", batch_id)
            kept = cleaning.kept_posts(tagged)
            counts = batch.agg(F.count("created_utc").alias("n_dated"),
                               F.count_if(F.col("created_utc").isNull()).alias("n_undated")).first()
            reasons = tagged.groupBy("reason").count().collect()
            by = {r["reason"]: r["count"] for r in reasons}
            n_duplicate = counts.n_dated - sum(by.values())
            report = spark.createDataFrame(
                [(n_duplicate, counts.n_undated, by.get("bot", 0), by.get("short", 0), by.get("kept", 0))], REPORT)
            log.info("batch %s: %s duplicate, %s undated, %s bot, %s short, %s kept", batch_id,
                     n_duplicate, counts.n_undated, by.get("bot", 0), by.get("short", 0),
                     by.get("kept", 0))
            if "posts" in self.outputs:
                _write_batch(kept, f"{self.out}/posts", batch_id)
            if "sentiment" in self.outputs:
                scores = sentiment.sentiment_score(kept, self.lexicon, self.modifiers, self.emoji)
                _write_batch(enrich.label_scores(scores), f"{self.out}/sentiment", batch_id)
            if "author_slots" in self.outputs:
                _write_batch(sessions.author_slots(tagged), f"{self.out}/author_slots", batch_id)
            if "community_volume" in self.outputs or "spike_alerts" in self.outputs:
                self._volume(spark, kept, batch_id)
            _write_batch(report, f"{self.out}/batch_report", batch_id)
            tagged.unpersist()
        finally:
            batch.unpersist()

    def _volume(self, spark: SparkSession, kept: DataFrame, batch_id: int) -> None:
        volume = timeseries.daily_counts(kept, key="subreddit")
        before = last_batch(spark, self.out, batch_id)
        if before is not None:
            volume = volume.unionByName(spark.read.parquet(f"{self.out}/community_volume/batch_id={before}"))
        _write_batch(volume.groupBy("subreddit", "post_date").agg(F.sum("post_count").cast("long").alias("post_count")),
                     f"{self.out}/community_volume", batch_id)
        if "spike_alerts" in self.outputs:
            counts = spark.read.parquet(f"{self.out}/community_volume/batch_id={batch_id}")
            alerts = timeseries.spike_series_of_counts(counts, key="subreddit").where("is_spike").drop("is_spike")
            _write_batch(alerts, f"{self.out}/spike_alerts", batch_id)


def run_cleaning_stream(spark: SparkSession, landing_dir: str, blocked_authors: DataFrame,
                        out_root: str, checkpoint: str | None = None,
                        outputs: tuple[str, ...] = ("posts",), files_per_trigger: int | None = 1,
                        lexicon: DataFrame | None = None, modifiers: DataFrame | None = None,
                        emoji: DataFrame | None = None,
                        min_chars: int = cleaning.MIN_DOC_CHARS) -> None:
    """Process every landed file available now, batch by batch, then stop.

    ``checkpoint`` holds the source offsets; a rerun with the same checkpoint resumes
    after the last committed batch. It lies under ``out_root`` by default, so a later
    session finds it. A batch takes ``files_per_trigger`` files, or all new ones if None.
    """
    unknown = set(outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    if "sentiment" in outputs and lexicon is None:
        raise ValueError("the sentiment output needs the lexicon, modifier and emoji tables")
    checkpoint = checkpoint or f"{out_root.rstrip('/')}/_checkpoint"
    source = spark.readStream.schema(schema.SUBMISSIONS)
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    records = source.parquet(landing_dir)
    handler = _Batches(out_root, blocked_authors, tuple(outputs), lexicon, modifiers, emoji, min_chars)
    for name, columns in (("seen_ids", "id string"), ("batch_report", REPORT)):
        _write_batch(spark.createDataFrame([], columns), f"{out_root.rstrip('/')}/{name}", -1)
    query = (records.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """An output table of the stream as of its last complete batch."""
    last, batch = last_batch(spark, out_root), F.col("batch_id")
    rows = spark.read.parquet(f"{out_root.rstrip('/')}/{name}")
    return rows.where(batch == last if name in MAINTAINED else batch.between(0, last)).drop("batch_id")

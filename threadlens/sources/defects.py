"""Defects planted in real posts, to exercise the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inject_defects(raw: DataFrame, blank_fraction: float = 0.03, n_duplicates: int = 20,
                   seed: int = 1) -> DataFrame:
    """Blank about ``blank_fraction`` of bodies and re-deliver the first
    ``n_duplicates`` posts (by arrival order), to exercise the cleaning rules.

    Blanking is decided by a hash of the post id, so it is about, not exactly,
    the fraction, and the same under any partitioning. The re-delivered rows
    are whole copies, arrival number included.
    """
    if not 0.0 <= blank_fraction <= 1.0:
        raise ValueError("blank_fraction must be within [0, 1]")
    if n_duplicates < 0:
        raise ValueError("n_duplicates must be non-negative")
    blank = F.pmod(F.xxhash64(F.lit(seed), "post_id"), F.lit(1 << 53)) < int(blank_fraction * (1 << 53))
    blanked = raw.withColumn("body", F.when(blank, F.lit("")).otherwise(F.col("body")))
    copies = blanked.orderBy(F.col("ingest_seq").asc(), F.col("post_id").asc()).limit(n_duplicates)
    return blanked.unionByName(copies)

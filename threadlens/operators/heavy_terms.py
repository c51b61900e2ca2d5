"""Heavy-hitter terms with a guaranteed bound, without counting every term.

Two passes over the term occurrences:

1. a frequent-items summary (Spark's mergeable Misra-Gries style counter, kept
   in the JVM with at most 1/support counters per partition) names every term
   whose share of all occurrences exceeds ``support``, plus some false
   positives;
2. only those candidates, at most 1/support of them, are counted exactly, in
   the same pass that counts all occurrences.

Every term at or above ``report_share`` is reported with its exact count, so
the estimate error is zero and no term below ``report_share`` is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.features import ngrams_expr

REPORT_SHARE = 0.001
SUPPORT = 0.0005


def term_occurrences(tokens: DataFrame) -> DataFrame:
    """One row per unigram or bigram occurrence of the tokenised posts."""
    return tokens.select(F.explode(ngrams_expr(F.col("tokens"))).alias("term"))


def heavy_terms(tokens: DataFrame, report_share: float = REPORT_SHARE,
                support: float = SUPPORT) -> DataFrame:
    """``(term, cf_estimate)`` for every term with at least ``report_share`` of
    all occurrences."""
    if not 0.0 < support <= report_share < 1.0:
        raise ValueError("need 0 < support <= report_share < 1")
    occ = term_occurrences(tokens)
    spark = tokens.sparkSession
    found = occ.stat.freqItems(["term"], support).collect()
    candidates = sorted(set(found[0][0])) if found else []
    if not candidates:
        return spark.createDataFrame([], "term string, cf_estimate bigint")
    # one pass: exact counts of the candidates (a hash-set test, at most
    # 1/support literals) and the total, from the non-candidate remainder
    tagged = occ.select(F.when(F.col("term").isin(candidates), F.col("term")).alias("term"))
    counted = tagged.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("cf_estimate")).persist()
    try:
        total = counted.agg(F.sum("cf_estimate")).first()[0] or 0
        rows = counted.where(F.col("term").isNotNull()).collect()
    finally:
        counted.unpersist()
    keep = [(r.term, r.cf_estimate) for r in rows if r.cf_estimate >= report_share * total]
    return spark.createDataFrame(keep, "term string, cf_estimate bigint")

"""Exact nearest neighbours of 64-bit codes, by incremental multi-index hashing.

Codes are cut into segments and indexed by each. If two codes differ in few bits,
they differ in very few in some segment, so a query looks up its own segments
first, then those one bit away, two bits away, and so on. Once all segments have
been searched up to radius r and the first j of them up to r + 1, no code within
``segments * (r + 1) + j - 1`` bits can be missing. A query stops as soon as its kth
best distance, verified on whole codes, lies within that bound.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.stored import stored

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
# Lookups per query after which bounds are checked again: few at first, since the
# best distances so far keep later steps from passing on codes that are too far away.
_FIRST_PROBES, _MOST_PROBES = 100, 10_000


def sign_code(vector: Column) -> Column:
    """Bit i of the code is set where element i of a vector is above 0.

    A vector of more than 64 elements raises an error, since its code would stand for a part of it.
    """
    bit = F.aggregate(F.sequence(F.lit(0), F.size(vector) - 1), F.lit(0).cast("bigint"),
                      lambda code, i: code.bitwiseOR(F.when(F.get(vector, i) > 0, F.call_function(
                          "shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint"))))
    too_long = F.raise_error(F.lit("sign codes hold vectors of up to 64 elements")).cast("bigint")
    return F.when(F.size(vector) > 64, too_long).when(F.size(vector) > 0, bit)


def _segment(code: Column, n: int) -> Column:
    return F.shiftrightunsigned(code, n * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int")


def _steps() -> list[tuple[list[tuple[int, int]], int]]:
    """Lookups ``(segment, flipped bits)`` of each step, with the distance covered after it."""
    steps, probes = [], []
    for radius in range(SEGMENT_BITS + 1):
        flips = [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)]
        for segment in range(SEGMENTS):
            most = min(_FIRST_PROBES * 8 ** len(steps), _MOST_PROBES)
            if probes and len(probes) + len(flips) > most:
                steps.append((probes, SEGMENTS * radius + segment - 1))
                probes = []
            probes = probes + [(segment, f) for f in flips]
    return [*steps, (probes, 64)]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id",
                  code_col: str = "code") -> DataFrame:
    """``(query_id, neighbour_id, distance, rank)``: the ``k`` nearest rows of each query.

    Ordered by Hamming distance, then by id; a row with the query's own id is not its
    neighbour. Exact: fewer than ``k`` rows come only where the table has no more.
    Rows without an id or code are left out, and repeated ids count once per code.
    """
    spark = codes.sparkSession
    known = codes.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")).dropna().distinct()
    asked = stored(queries.select(F.col(id_col).alias("query_id"), F.col(code_col).alias("query")).dropna()
                   .distinct()).frame
    # k + 1 rows of a code can matter at most, one of which may be the query itself
    per_code = Window.partitionBy("code").orderBy("id")
    rows = stored(known.withColumn("n", F.row_number().over(per_code)).where(F.col("n") <= k + 1)).frame
    lowest = rows.where("n = 1").select("code", F.col("id").alias("low"))
    total = lowest.count()
    index = stored(lowest.select("code", "low", F.posexplode(F.array(*[_segment(F.col("code"), n)
                                                                      for n in range(SEGMENTS)]))
                                 .alias("segment", "value"))).frame
    found = spark.createDataFrame([], "query bigint, code bigint, low bigint, distance int")
    waiting = asked.select("query").distinct().withColumn("worst", F.lit(64))
    segments = F.array(*[_segment(F.col("query"), n) for n in range(SEGMENTS)])
    best = Window.partitionBy("query").orderBy("distance", "low")
    differ = F.col("query").bitwiseXOR(F.col("code"))
    order = [F.bit_count(_segment(differ, n)) * SEGMENTS + n for n in range(SEGMENTS)]
    finished = []
    for probes, covered in _steps():
        flips = spark.createDataFrame(probes, "segment int, flips int")
        looked = (waiting.select("query", "worst", F.posexplode(segments).alias("segment", "own"))
                  .join(F.broadcast(flips), "segment")
                  .select("query", "worst", "segment", F.col("own").bitwiseXOR(F.col("flips")).alias("value")))
        # a code turns up in several segments; it counts where it was closest
        fresh = (looked.join(index, ["segment", "value"]).withColumn("distance", F.bit_count(differ))
                 .where(F.col("distance") <= F.col("worst"))
                 .where(F.least(*order) % SEGMENTS == F.col("segment"))
                 .select("query", "code", "low", "distance"))
        kept = stored(found.unionByName(fresh).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
                      .drop("n")).frame
        state = kept.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("worst"))
        done = (F.col("n") >= min(k + 1, total)) & ((F.col("worst") <= covered) | (F.col("n") >= total))
        finished.append(kept.join(state.where(done).select("query"), "query"))
        waiting = (waiting.select("query").join(state, "query", "left").where(~F.coalesce(done, F.lit(False)))
                   .select("query", F.when(F.col("n") > k, F.col("worst")).otherwise(64).alias("worst")))
        waiting = stored(waiting).frame
        found = kept.join(waiting.select("query"), "query", "left_semi")
        if waiting.isEmpty():
            break
    answers = finished[0]
    for part in finished[1:]:
        answers = answers.unionByName(part)
    ranked = Window.partitionBy("query").orderBy("distance", "id")
    nearest = (answers.select("query", "code", "distance").join(rows.select("code", "id"), "code")
               .withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1))
    own = Window.partitionBy("query_id").orderBy("distance", "id")
    return (asked.join(nearest, "query").where("id != query_id").withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k)
            .select("query_id", F.col("id").alias("neighbour_id"), "distance", "rank"))

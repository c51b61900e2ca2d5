"""Neighbouring rows of a sorted table, without sorting it in one task."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 4


def with_neighbours(df: DataFrame, keys: list[str], circular: bool = False) -> DataFrame:
    """``df`` cut into ranges of ``keys``, each with the rows next to it as guests.

    Adds ``_range`` (the range's number) and ``_guest``: 0 for a range's own rows, -1
    for the row before the range and 1 for the row after it. Sorted by ``_guest``
    and ``keys``, a range shows every own row between its true neighbours,
    wherever the ranges were cut. ``circular`` makes the first row follow the last.

    Keys are numbers or strings and should be unique; rows with equal keys travel
    together. Only the ranges' first and last keys reach the driver. A row finds its range
    by two short searches, among every so many ranges and then among those that follow.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    key = F.struct(*keys)
    ends = (df.select(*keys).repartitionByRange(parts, *keys).groupBy(F.spark_partition_id())
            .agg(F.min(key).alias("first"), F.max(key).alias("last")).orderBy("first").collect())
    if not ends:
        return df.withColumns({"_range": F.lit(0), "_guest": F.lit(0)})
    schema = df.select(key.alias("key")).schema["key"].dataType.simpleString()
    visits = [(e.last, n + 1, -1) for n, e in enumerate(ends[:-1])] + [
        (e.first, n, 1) for n, e in enumerate(ends[1:])]
    if circular:
        visits.append((ends[0].first, len(ends) - 1, 1))
    guests = (spark.createDataFrame(visits, f"_visitor {schema}, into int, side int").groupBy("_visitor")
              .agg(F.collect_list(F.struct(F.col("into").alias("range"), F.col("side").alias("guest"))).alias("_visits")))

    def constant(first_keys: list) -> Column:
        return F.from_json(F.lit(json.dumps([k.asDict() for k in first_keys])), f"array<{schema}>")

    def not_after(first_keys: Column) -> Column:
        return F.size(F.filter(first_keys, lambda first: first <= key))

    firsts, step = [e.first for e in ends], math.isqrt(len(ends))
    skipped = (F.greatest(not_after(constant(firsts[::step])), F.lit(1)) - 1) * step
    own = F.struct((F.col("_skipped") + not_after(F.slice(constant(firsts), F.col("_skipped") + 1, step)) - 1).alias("range"),
                   F.lit(0).alias("guest"))
    return (df.withColumn("_skipped", skipped).join(F.broadcast(guests), key == F.col("_visitor"), "left")
            .withColumn("_place", F.explode(F.concat(
                F.array(own), F.coalesce("_visits", F.array().cast("array<struct<range:int,guest:int>>")))))
            .select(*df.columns, F.col("_place.range").alias("_range"), F.col("_place.guest").alias("_guest")))

"""Mixing sources to target weights, with exact quotas for every output shard.

Each source's documents are put in a random order by a keyed hash, which also
deals them into blocks. A source's target becomes a quota: whole passes over the
source, then documents in its order as long as they fit into what is left; one that
is too long is passed over for shorter ones further on. A splitting tree deals the blocks out: at each node the blocks on hand
are split between the left and the right half of the shards by a multivariate
hypergeometric draw, so every shard gets an equal share of blocks, a random mix
of sources, and no block goes to two shards. Each shard is shuffled by itself.

The driver holds one row for each source, nothing for each document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.stored import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
SHARD_WORDS = 100_000_000  # words of a shard, of which there are at least LEAST_SHARDS
LEAST_SHARDS = 16
CLOSE = 0.005  # share of its target that a source may miss before further documents are looked for
SEED = 7
_ROUNDS = 20
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: list[int], weights: list[float], share: float = SHARE,
                   most: float = MOST_REPEATS) -> list[float]:
    """Targets that add up to ``share`` of all sizes, in proportion to ``weights``.

    A target stops at ``most`` times its source's size. What lies above goes to
    the others by weight, until none is above.
    """
    sizes_, weights_ = np.array(sizes, float), np.array(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.full(len(sizes), True)
    left = min(share, most) * sizes_.sum()
    while open_.any():
        offered = left * weights_ / weights_[open_].sum()
        above = open_ & (offered > most * sizes_)
        if not above.any():
            targets[open_] = offered[open_]
            break
        targets[above] = most * sizes_[above]
        left, open_ = left - targets[above].sum(), open_ & ~above
    return targets.tolist()


def splitting_tree(quotas: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source for each shard, as an array of sources by shards.

    Rows add up to ``quotas``; the shards' totals differ by one at most.
    """
    dealt = np.zeros((len(quotas), shards), np.int64)

    def split(own: np.ndarray, first: int, last: int) -> None:
        if not own.any():
            return
        if last - first == 1:
            dealt[:, first] = own
            return
        middle, total = (first + last) // 2, int(own.sum())
        draw = np.random.default_rng([seed, first, last])
        left = draw.multivariate_hypergeometric(own, total * (middle - first) // (last - first), method="marginals")
        split(left, first, middle)
        split(own - left, middle, last)

    split(np.array(quotas, np.int64), 0, shards)
    return dealt


@dataclass
class Mixture:
    """What to take: ``sources`` has a row for each source with its size, target, number of
    blocks, whole passes and the stretches of its order that give one more copy of their
    documents up to a certain size."""

    sources: DataFrame
    dealt: np.ndarray
    source_col: str
    text_col: str
    seed: int

    def draw(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``source_size``, ``target`` and ``shards``: a shard for each copy taken."""
        ends = self.dealt.cumsum(axis=1)

        @F.arrow_udf("array<int>")
        def shards(source: pa.Array, block: pa.Array, blocks: pa.Array, copies: pa.Array) -> pa.Array:
            source, block, blocks, copies = (x.to_numpy(zero_copy_only=False) for x in (source, block, blocks, copies))
            return pa.array([[int(np.searchsorted(ends[s], n * all_ + b, "right")) for n in range(c)]
                             for s, b, all_, c in zip(source, block, blocks, copies)], pa.list_(pa.int32()))

        kept = [c for c in docs.columns if c not in ("source_size", "target", "shards")]
        known = docs.select(*kept, _place(docs, self.seed).alias("_place"), size_of(self.text_col).alias("_words")).join(
            F.broadcast(self.sources), F.col(self.source_col).cast("string").eqNullSafe(F.col("_source")))
        copies = F.col("_passes") + F.exists("_picks", lambda pick: (F.col("_place") > pick.after) & (
            F.col("_place") < pick.before) & (F.col("_words") <= pick.most)).cast("int")
        block = _block(F.col("_place"), F.col("_blocks"))
        return known.select(*kept, F.col("_size").alias("source_size"), F.col("_target").alias("target"),
                            shards("_number", block, "_blocks", copies).alias("shards"))

    def mix(self, docs: DataFrame) -> DataFrame:
        """The mixed rows, with the columns of ``docs``: a partition holds whole shards, each shuffled."""
        copies = self.draw(docs).select(*docs.columns, F.posexplode("shards").alias("_copy", "_shard"))
        order = F.xxhash64(F.lit(self.seed + 1), "_copy", *_simple(docs))
        return (copies.repartitionById(self.dealt.shape[1], F.col("_shard")).withColumn("_order", order)
                .sortWithinPartitions("_shard", "_order").select(*docs.columns))


def size_of(text_col: str):
    """A document's size: its number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")


def _simple(docs: DataFrame) -> list[str]:
    return [f.name for f in docs.schema if f.dataType.simpleString() in ("bigint", "int", "string")]


def _place(docs: DataFrame, seed: int):
    """A row's place in its source's order, from 0 to 1. Rows alike in all plain columns share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *_simple(docs)), 11) / F.lit(float(1 << 53))


def _block(place, blocks):
    return F.least(F.floor(place * blocks), blocks - 1).cast("bigint")


def _next_picks(sized: DataFrame, open_: list[tuple]) -> dict[int, tuple]:
    """How far each source's order can be followed until a document does not fit.

    ``open_`` has the source, its number and number of blocks, the place to start after, the
    largest size to take and the words that are left. Returns, by number, the words taken
    and the first place that does not fit, 2 if all do. Blocks are summed
    first, so only one block of each source has to be put in order.
    """
    sources = sized.sparkSession.createDataFrame(
        open_, "_source string, _number int, _blocks bigint, _after double, _most bigint, _left double")
    rows = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("place") > F.col("_after")) & (F.col("size") <= F.col("_most")))
            .withColumn("_block", _block(F.col("place"), F.col("_blocks"))))
    order = Window.partitionBy("_number").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("_number", "_block", "_left").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0))))
    full = blocks.where("before <= _left and before + words > _left").select("_number", "_block", "before")
    upto = Window.partitionBy("_number").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    fits = F.col("upto") <= F.col("_left")
    inside = (rows.join(full, ["_number", "_block"]).withColumn("upto", F.col("before") + F.sum("size").over(upto))
              .groupBy("_number").agg(F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("before")).alias("taken"),
                                      F.min(F.when(~fits, F.col("place"))).alias("over")))
    found = {r["_number"]: (r["taken"], r["over"]) for r in inside.collect()}
    rest = blocks.groupBy("_number").agg(F.sum("words").alias("words")).collect()
    return {r["_number"]: (r["words"], 2.0) for r in rest} | found


def plan_mixture(docs: DataFrame, source_col: str = "source", text_col: str = "text", weights=WEIGHTS,
                 share: float = SHARE, most: int = MOST_REPEATS, shards: int | None = None, seed: int = SEED) -> Mixture:
    """Measure ``docs`` and set every source's quota; ``Mixture`` then draws the rows.

    A document's size is its number of words (0 for a null text). Sources take
    ``weights`` in turn, ordered by code point with null last. A source stays below its
    target by at most ``CLOSE`` of it, or by less than any document that is left. Without
    ``shards``, their number follows the size of the mixture. The same rows give the same
    mixture; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(F.col(source_col).cast("string").alias("source"), size_of(text_col).alias("size"),
                               _place(docs, seed).alias("place")))
    totals = sorted(sized.frame.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
                    .collect(), key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r["size"] for r in totals], [weights[k % len(weights)] for k in range(len(totals))],
                             share, most)
    passes = [min(int(target // row["size"]), most) if row["size"] else 0 for row, target in zip(totals, targets)]
    # as many blocks as rows in a block, so that neither grows with the rows alone
    blocks = [int(np.ceil(np.sqrt(row["rows"]))) for row in totals]
    picks: list[list[tuple]] = [[] for _ in totals]
    state = {k: (-1.0, target - passes[k] * row["size"]) for k, (row, target) in enumerate(zip(totals, targets))}
    for _ in range(_ROUNDS):
        state = {k: (after, left) for k, (after, left) in state.items() if left >= max(1.0, CLOSE * targets[k])}
        if not state:
            break
        found = _next_picks(sized.frame, [(totals[k].source, k, blocks[k], after, int(left), left)
                                          for k, (after, left) in state.items()])
        for k, (after, left) in list(state.items()):
            taken, over = found.get(k, (0, 2.0))
            if taken:
                picks[k].append((after, over, int(left)))
            state[k] = (over, left - taken if over < 1 else 0.0)
    sized.drop()

    def blocks_used(k: int) -> int:
        return max((min(int(before * blocks[k]), blocks[k] - 1) + 1 for _, before, _ in picks[k]), default=0)

    rows = [(row.source, k, row["size"], targets[k], blocks[k], passes[k], picks[k]) for k, row in enumerate(totals)]
    final = spark.createDataFrame(rows, "_source string, _number bigint, _size bigint, _target double, _blocks bigint, "
                                        "_passes int, _picks array<struct<after: double, before: double, most: bigint>>")
    count = shards or max(LEAST_SHARDS, int(sum(targets) // SHARD_WORDS))
    quotas = [passes[k] * blocks[k] + blocks_used(k) for k in range(len(totals))]
    return Mixture(final, splitting_tree(quotas, count, seed), source_col, text_col, seed)

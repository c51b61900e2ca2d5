"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A 64-bit fingerprint summarises a text's word shingles; similar texts differ in
few bits. Structured bit masks (Pagh 2016) then find every pair within the
radius: the 64 bits fall into classes numbered 1 to 2^(r+1) - 1, and table v
keeps the bits whose class shares an odd number of binary digits with v. Any r
classes leave some v that ignores them all, so two fingerprints that differ in
at most r bits agree on everything that table v keeps.

Documents with equal fingerprints count as one from the start. Within a table's
bucket no pairs are listed: each member visits the values next to it in the bits
that the table ignores, and members that meet at a value are linked to one of
them. A value is met by one member per visiting pattern at most, however large
the bucket is.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.stored import stored

BITS = 64
HASH_SEED = 42
_BLOCK = 1 << 16  # shingles hashed before their bits are counted


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned fingerprint of a text's lower-cased (A-Z) word shingles.

    Bit i is set if it is set in over half of the shingles' hashes, repeats
    included. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    spans = list(zip(starts, starts[min(shingle_words, len(words)):]))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in spans[at:at + _BLOCK]],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [simhash(t.as_py(), shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_tables(radius: int) -> list[tuple[int, list[int]]]:
    """For each table the mask of the bits it keeps and the bits it ignores."""
    classes = (1 << (radius + 1)) - 1
    tables = []
    for v in range(1, classes + 1):
        kept = [b for b in range(BITS) if ((b % classes + 1) & v).bit_count() % 2]
        tables.append((_signed(kept), sorted(set(range(BITS)) - set(kept))))
    return tables


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct non-null fingerprints. Each link joins two that
    differ in at most ``radius`` bits; pairs may be joined through others.
    """
    spark = prints.sparkSession
    tables = covering_tables(radius)
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask, _ in tables])).alias("table", "key"))
    shared = (keyed.groupBy("table", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low != high").select("table", "key"))
    members = keyed.join(shared, ["table", "key"]).select("table", "fingerprint")
    # two fingerprints r apart meet half way: one goes far, the other stays near
    far, near = (radius + 1) // 2, radius // 2
    steps = spark.createDataFrame(
        [(t, _signed(flips), n <= near) for t, (_, free) in enumerate(tables)
         for n in range(far + 1) for flips in combinations(free, n)], "table int, flips bigint, near boolean")
    visits = members.join(F.broadcast(steps), "table").select(
        "table", "fingerprint", "near", F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("value"))
    meeting = Window.partitionBy("table", "value")
    hub = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(meeting)
    return (visits.select(hub.alias("a"), F.col("fingerprint").alias("b")).where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _components(printed: DataFrame, lowest: Column, radius: int) -> DataFrame:
    """``(fingerprint, lowest, root)``: the aggregate ``lowest`` of each fingerprint's rows, and its component."""
    groups = stored(printed.groupBy("fingerprint").agg(lowest.alias("lowest"))).frame
    parts = connected_components(near_links(groups.select("fingerprint"), radius))
    return (groups.join(parts, groups.fingerprint == parts.node, "left")
            .select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links. Null and empty
    texts have fingerprint 0 and link like any other. Repeated rows stay and
    share a component; a null id counts only where a component has no other.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    printed = stored(fingerprints(narrow, "text", shingle_words).select("id", "fingerprint")).frame
    rooted = _components(printed, F.min("id"), radius)
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labels = rooted.join(named, "root").select("fingerprint", "component_id")
    return printed.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each component of ``near_duplicates``.

    The row with the smallest id stays, one without an id only where a component has
    no other. Rows are told apart by id and text, so different texts under one id, or
    without any, each stay unless they are near copies.
    """
    row_key = F.xxhash64(id_col, text_col)
    narrow = docs.select(F.col(id_col).alias("id"), row_key.alias("row_key"), F.col(text_col).alias("text"))
    printed = fingerprints(narrow, "text", shingle_words).select("id", "row_key", "fingerprint")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key"))
    kept = (_components(printed, first, radius).groupBy("root").agg(F.min("lowest").alias("lowest"))
            .select(F.col("lowest.row_key").alias("_kept")))
    keyed = docs.withColumn("_row_key", row_key)
    return keyed.join(kept, keyed["_row_key"] == kept["_kept"]).dropDuplicates(["_row_key"]).select(*docs.columns)

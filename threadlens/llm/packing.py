"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Pieces are placed in rounds, longest first. A round takes all pieces of one
length at once and sweeps them over the open gaps in order of size: the pieces
go to the smallest gaps that hold them, the lower rank to the earlier gap, the
gaps shrink, and pieces left over open new sequences. The next round does the
same with the next length.

Pieces of one length are interchangeable, and so are gaps of one size, so the
sweeps run over sorted runs (how many pieces have each length) instead of single
rows. There are at most ``capacity`` runs, whatever the number of documents.
Spark ranks the pieces within their length, in parallel also where a third of
them are equally long, and every piece looks its place up by length and rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.stored import stored
from threadlens.llm.tokens import ID_BYTES, token_ids, tokenizer_folder

CAPACITY = 2048
END_ID = 0
_STRANDS = 1024  # independent rankings per length

PIECE_COLUMNS = "piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, tokenizer_dir: str | None = None, id_bytes: int = ID_BYTES) -> DataFrame:
    """Token ids of each document and an end id, in pieces of at most ``capacity``.

    ``(id_col, piece, start, length, ids)``: only a document longer than
    ``capacity`` is cut, into full pieces after a first one that may be shorter. A
    null or empty text has the end id alone. ids are little-endian, of ``id_bytes`` bytes
    each (2 hold every id of the vocabulary); a special token that stands in a text, such
    as <|endoftext|>, is one id.
    """
    folder = tokenizer_folder(tokenizer_dir)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = token_ids(text.as_py(), folder, special=True) + end
                total = len(ids) // ID_BYTES
                start, stop = 0, total % capacity or min(total, capacity)
                while start < total:
                    rows.append((doc, start, ids[start * ID_BYTES:stop * ID_BYTES]))
                    start, stop = stop, stop + capacity
                if len(rows) >= 1000:
                    yield batch_of(rows, batch.schema.field(0).type)
                    rows = []
            if rows:
                yield batch_of(rows, batch.schema.field(0).type)

    def batch_of(rows, id_type):
        docs_, starts, ids = zip(*rows)
        starts = np.array(starts, np.int64)
        return pa.record_batch({
            id_col: pa.array([d.as_py() for d in docs_], id_type),
            "piece": pa.array((starts + capacity - 1) // capacity, pa.int32()),
            "start": starts, "length": pa.array([len(i) // ID_BYTES for i in ids], pa.int64()),
            "ids": pa.array([np.frombuffer(i, "<u4").astype(f"<u{id_bytes}").tobytes() for i in ids] if id_bytes != ID_BYTES
                            else ids, pa.binary())})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {id_type}, {PIECE_COLUMNS}")


def best_fit_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Place ``counts`` (pieces by length) into sequences of ``capacity``.

    Returns runs ``(length, first_rank, first_sequence, per_sequence, offset)``:
    from ``first_rank`` on, ``per_sequence`` pieces of this length at a time go
    side by side into one sequence, starting at ``offset``.
    """
    runs, sizes, gaps, opened = [], [], {}, 0

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in gaps:
                gaps[free] = []
                insort(sizes, free)
            gaps[free].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, count = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            else:
                free, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = min(free // length, left)
            filled = min(count, left // each)
            runs.append((length, rank, first, each, capacity - free))
            leave(free - each * length, first, filled)
            leave(free, first + filled, count - filled)
            rank, left = rank + each * filled, left - each * filled
    return runs


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, as few sequences as best fit finds.

    Every row needs a length from 1 to ``capacity``; others raise an error. Pieces
    stand in a sequence without gaps from offset 0. Repeated rows are packed as
    often as they occur. Columns of the two new names are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    strand = F.pmod(F.xxhash64(*kept), F.lit(_STRANDS)).cast("int")
    held = stored(pieces.select(*kept).withColumn("_strand", strand)).frame
    length = F.col(length_col)
    runs = held.groupBy(length.alias("_length"), "_strand").agg(F.count(F.lit(1)).alias("_rows"))
    counts = {r[0]: r[1] for r in runs.groupBy("_length").agg(F.sum("_rows")).collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = np.array(best_fit_runs(counts, capacity), np.int64).reshape(-1, 5)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    lengths, ranks, firsts, each, offsets = plan[order].T
    # one sorted key for both: the length in front, then the rank within it
    keys = lengths * (1 << 48) + ranks

    place = "struct<sequence_id: bigint, offset: bigint>"

    @F.arrow_udf(place)
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(keys, length * (1 << 48) + rank, "right") - 1
        past = rank - ranks[run]
        return pa.StructArray.from_arrays(
            [pa.array(firsts[run] + past // each[run]), pa.array(offsets[run] + past % each[run] * length)],
            ["sequence_id", "offset"])

    before = Window.partitionBy("_length").orderBy("_strand").rowsBetween(Window.unboundedPreceding, -1)
    begun = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = Window.partitionBy("_length", "_strand").orderBy(*[c for c in kept if c != length_col])
    ranked = (held.withColumn("_length", length.cast("bigint")).withColumn("_rank", F.row_number().over(within))
              .join(begun.withColumn("_length", F.col("_length").cast("bigint")), ["_length", "_strand"]))
    found = placed(F.col("_length"), F.col("_before") + F.col("_rank") - 1)
    return ranked.withColumn("_place", found).select(*kept, "_place.sequence_id", "_place.offset")


def whole_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every sequence of :func:`pack`, its pieces side by side."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(
        pieces, F.lit(b"").cast("binary"), lambda ids, piece: F.concat(ids, piece.ids)).alias("ids"))

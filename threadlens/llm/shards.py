"""Token shards written in training order, for sequential and resumable reads.

The corpus becomes one stream of token ids for each input partition, cut into
sequences of equal length. A keyed Feistel network permutes the sequence numbers:
it permutes a power of four that covers them, and numbers that fall outside walk
on through the permutation until they are inside. Every sequence thus gets its own
slot in the training order without any sort or table. Slots are dealt to shards in
ranges, and a shard is one file of records of a fixed number of bytes, so a reader
finds slot s by arithmetic and resumes anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.stored import stored
from threadlens.llm.tokens import ID_BYTES, token_ids, tokenizer_folder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
KEY = 20_240_229
END_ID = 50_256  # ends each document and fills the last sequence of a partition
SHARDS_PER_TASK = 16
_MODULUS = 2 ** 31 - 1
_ROUNDS = 4
_SEPARATOR = b"\n"  # the file writer ends each record with one byte


def training_slots(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """Slots of sequence ``numbers`` among ``total``: a keyed permutation of 0 to total - 1."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for turn in range(_ROUNDS):
            mixed = (right + np.uint64((key * 2654435761 + turn * 40503) % (1 << 62))) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    slots = permute(np.asarray(numbers, np.uint64))
    while (outside := slots >= total).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardSet:
    """Shards under ``path`` and their ``index``: a row for each sequence with its slot, shard,
    first byte, number of tokens, checksum and the ids of the documents in it."""

    index: DataFrame
    path: str
    sequences: int
    sequence_tokens: int
    shard_sequences: int

    @property
    def stride(self) -> int:
        """Bytes of a record: 16 bits for each token, and the separator."""
        return 2 * self.sequence_tokens + len(_SEPARATOR)

    def read(self, spark: SparkSession, first: int = 0) -> Iterator[np.ndarray]:
        """Token ids of the sequences from slot ``first`` on, in training order, a shard at a time."""
        for shard in range(first // self.shard_sequences, -(-self.sequences // self.shard_sequences)):
            content = spark.read.format("binaryFile").load(f"{self.path}/shard={shard}").first()["content"]
            records = np.frombuffer(content, np.uint8).reshape(-1, self.stride)
            skip = max(first - shard * self.shard_sequences, 0)
            yield from np.ascontiguousarray(records[skip:, :-len(_SEPARATOR)]).view("<u2")


def _sequences(batches, folder: str, length: int):
    """Sequences of a partition's token stream: ``(ids of its documents, tokens in use, 16-bit ids)``."""
    end = np.array([END_ID], "<u4").tobytes()
    buffer, held, docs = [], 0, []

    def narrow(ids: bytes) -> bytes:
        return np.frombuffer(ids, "<u4").astype("<u2").tobytes()

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = token_ids(text.as_py(), folder) + end
            docs.append(doc)
            buffer.append(ids)
            held += len(ids) // ID_BYTES
            if held >= length:
                stream, at = b"".join(buffer), 0
                while held >= length:
                    yield docs, length, narrow(stream[at:at + length * ID_BYTES])
                    at, held, docs = at + length * ID_BYTES, held - length, [doc]
                buffer, docs = [stream[at:]], docs if held else []
    if held:
        yield docs, held, narrow(b"".join(buffer) + end * (length - held))


def _grouped(sequences, size: int = 512):
    while group := list(islice(sequences, size)):
        yield group


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", key: int = KEY,
                 sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
                 tokenizer_dir: str | None = None) -> ShardSet:
    """Write the tokens of ``docs`` to ``path`` in training order.

    ``docs`` should come straight from files: it is read twice, first to number the
    sequences, then to write them, and a partition whose sequences differ in between, be it
    only in their order, raises an error. Null and empty texts give an end token alone; repeated rows are written as
    often as they occur. An empty table gives no shard.
    """
    spark, folder = docs.sparkSession, tokenizer_folder(tokenizer_dir)
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def number(batches):
        part, first = TaskContext.get().partitionId(), 0
        for group in _grouped(_sequences(batches, folder, sequence_tokens)):
            ids, used, tokens = zip(*group)
            yield pa.record_batch([pa.array([part] * len(group), pa.int32()),
                                   pa.array(range(first, first + len(group)), pa.int64()), pa.array(used, pa.int32()),
                                   pa.array(map(zlib.crc32, tokens), pa.int64()), pa.array(ids, pa.list_(pa.int64()))],
                                  ["part", "n", "tokens", "crc32", "doc_ids"])
            first += len(group)

    numbered = stored(source.mapInArrow(
        number, "part int, n bigint, tokens int, crc32 bigint, doc_ids array<bigint>")).frame
    checked = F.sum(F.col("crc32") * (F.col("n") % 1000 + 1) % _MODULUS).alias("check")
    parts = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("count"), checked).collect()
    sizes, checks = ({r["part"]: r[name] for r in parts} for name in ("count", "check"))
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part], total = total, total + sizes[part]

    def place(batches):
        part, first, check = TaskContext.get().partitionId(), 0, 0
        for group in _grouped(_sequences(batches, folder, sequence_tokens)):
            if first + len(group) > sizes.get(part, 0):
                raise ValueError(changed.format(part))
            slots = training_slots(np.arange(first, first + len(group)) + starts[part], total, key)
            yield pa.record_batch([pa.array(slots), pa.array((slots // shard_sequences).astype(np.int32)),
                                   pa.array([tokens for _, _, tokens in group], pa.binary())],
                                  ["slot", "shard", "tokens"])
            check += sum(zlib.crc32(tokens) * (n % 1000 + 1) % _MODULUS for n, (_, _, tokens) in enumerate(group, first))
            first += len(group)
        if (first, check) != (sizes.get(part, 0), checks.get(part, 0)):
            raise ValueError(changed.format(part))

    changed = "partition {} of the documents changed while its shards were written"
    shards = max(1, -(-total // shard_sequences))
    # a task writes one shard, or several where there are thousands
    per_task = min(SHARDS_PER_TASK, 1 + shards // 1000)
    (source.mapInArrow(place, "slot bigint, shard int, tokens binary")
     .repartitionById(-(-shards // per_task), F.floor(F.col("shard") / per_task).cast("int")).sortWithinPartitions("shard", "slot")
     .select("shard", F.col("tokens").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", _SEPARATOR.decode()).text(path))

    @F.arrow_udf("bigint")
    def slot_of(part: pa.Array, n: pa.Array) -> pa.Array:
        first = np.array([starts[p] for p in part.to_pylist()], np.int64)
        return pa.array(training_slots(first + n.to_numpy(zero_copy_only=False), total, key))

    stride = 2 * sequence_tokens + len(_SEPARATOR)
    index = (numbered.withColumn("slot", slot_of("part", "n")).select(
        "slot", F.floor(F.col("slot") / shard_sequences).alias("shard"),
        (F.col("slot") % shard_sequences * stride).alias("first_byte"), "tokens", "crc32", "doc_ids"))
    return ShardSet(index, path, total, sequence_tokens, shard_sequences)

import os
import zlib

import numpy as np
import pytest

from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import shards
from threadlens.llm.tokens import token_ids


def test_slots_are_a_keyed_permutation():
    for total in (1, 2, 3, 17, 1000, 4097):
        slots = shards.training_slots(np.arange(total), total)
        assert sorted(slots.tolist()) == list(range(total))
    a, b = (shards.training_slots(np.arange(1000), 1000, key) for key in (1, 2))
    assert (a != b).mean() > 0.9 and (a != np.arange(1000)).mean() > 0.9


def test_round_trip_and_resume(spark, tmp_path):
    source = str(tmp_path / "docs")
    documents(spark, [(n, prose(n, 30 + n)) for n in range(120)]).repartition(5).write.parquet(source)
    written = shards.write_shards(spark.read.parquet(source), str(tmp_path / "shards"), sequence_tokens=64, shard_sequences=50)
    index = {r.slot: r for r in written.index.collect()}
    assert sorted(index) == list(range(written.sequences)) and written.sequences > 150
    read = list(written.read(spark))
    assert [zlib.crc32(tokens.tobytes()) for tokens in read] == [index[s].crc32 for s in range(written.sequences)]
    assert all((a == b).all() for a, b in zip(written.read(spark, 77), read[77:], strict=True))
    assert {d for r in index.values() for d in r.doc_ids} == set(range(120))
    assert all(r.first_byte == r.slot % 50 * written.stride and r.shard == r.slot // 50 for r in index.values())


def test_reordered_documents_raise_an_error(spark, tmp_path):
    # the order of these rows differs each time they are read
    docs = documents(spark, [(n, prose(n, 40)) for n in range(60)]).coalesce(1)
    turned = docs.repartition(1).mapInPandas(_shuffled, docs.schema)
    with pytest.raises(Exception, match="changed while"):
        shards.write_shards(turned, str(tmp_path / "shards"), sequence_tokens=64)


def _shuffled(frames):
    for frame in frames:
        yield frame.sample(frac=1)


def test_sequences_equal_the_documents_read_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(n, prose(n, 30)) for n in range(40)]).coalesce(1)
    written = shards.write_shards(docs, str(tmp_path / "shards"), sequence_tokens=32, shard_sequences=7)
    end = (shards.END_ID).to_bytes(4, "little")
    ids = np.frombuffer(b"".join(token_ids(prose(n, 30), os.environ["TOKENIZER_DIR"]) + end for n in range(40)), "<u4")
    stream = np.append(ids, [shards.END_ID] * (-len(ids) % 32)).reshape(-1, 32)
    slots = shards.training_slots(np.arange(len(stream)), len(stream))
    assert (np.array(list(written.read(spark)))[slots] == stream).all()


def test_odd_rows_and_empty_table(spark, tmp_path):
    docs = odd_documents(spark)
    written = shards.write_shards(docs, str(tmp_path / "odd"))
    assert written.index.count() == written.sequences == len(list(written.read(spark)))
    empty = shards.write_shards(docs.limit(0), str(tmp_path / "empty"))
    assert empty.sequences == 0 and empty.index.count() == 0 and not list(empty.read(spark))

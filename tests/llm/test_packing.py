import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_documents
from threadlens.llm import packing
from threadlens.llm.tokens import token_ids


def test_ids_equal_the_tokenizers_library(spark, small_dir):
    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    draw = random.Random(3)
    texts += ["".join(draw.choices([" ", " ", "\n", "\t", " ", "ab", "'s", "9", "é", "!", "<|endoftext|>"], k=30))
              for _ in range(500)]
    for special in (False, True):
        known.encode_special_tokens = not special
        for text in texts:
            ids = known.encode(text, add_special_tokens=False).ids
            assert token_ids(text, folder, special) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_special_token_in_a_text_is_one_id(spark):
    # made-up text that names a special token
    row = packing.token_pieces(documents(spark, [(1, "one<|endoftext|>two")])).first()
    assert row.length == 4 and row.ids[4:8] == (50_256).to_bytes(4, "little")


def check_layout(rows, capacity):
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert ends[r.sequence_id] <= capacity
    return len(ends)


def test_packs_like_best_fit_decreasing(spark):
    draw = random.Random(5)
    lengths = [min(int(draw.expovariate(1 / 30)) + 1, 100) for _ in range(600)] + [37] * 300
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - length)
        else:
            gaps.append(100 - length)
    pieces = spark.createDataFrame([(n, x) for n, x in enumerate(lengths)], "id bigint, length bigint")
    rows = packing.pack(pieces, capacity=100).collect()
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    assert check_layout(rows, 100) == len(gaps)


def test_cuts_only_long_documents(spark):
    docs = documents(spark, [(1, "word " * 50), (2, "word"), (3, None)])
    rows = sorted(packing.token_pieces(docs, capacity=20).collect(), key=lambda r: (r.doc_id, r.piece))
    long = [r for r in rows if r.doc_id == 1]
    assert [r.piece for r in long] == list(range(len(long))) and all(r.length == 20 for r in long[1:])
    assert [r.start for r in long] == [0, *[sum(x.length for x in long[:n]) for n in range(1, len(long))]]
    assert b"".join(r.ids for r in long) == token_ids("word " * 50, os.environ["TOKENIZER_DIR"]) + bytes(4)
    assert [r.ids for r in rows if r.doc_id == 3] == [bytes(4)]


def test_odd_rows_and_empty_table(spark):
    pieces = packing.token_pieces(odd_documents(spark)).withColumn("offset", F.lit("clash"))
    assert pieces.where("piece = 0").count() == 11
    check_layout(packing.pack(pieces).collect(), packing.CAPACITY)
    assert packing.pack(pieces.limit(0)).count() == 0

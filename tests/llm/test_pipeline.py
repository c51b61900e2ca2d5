import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import packing


def test_stages_keep_the_columns_and_the_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, seen = docs.columns, set()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns and docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.where("piece = 0").count() == docs.count()


def test_packed_sequences_decode_to_their_documents(spark):
    texts = [prose(n, 30 + 200 * (n % 5)) for n in range(40)] + ["", "Grüße, 世界"]
    packed = corpus_pipeline.pack_sequences(spark, documents(spark, list(enumerate(texts))), "unused")
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {(r.doc_id, r.piece): (r.sequence_id, r.offset, r.length) for r in packed.drop("ids").collect()}
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u2") for r in packing.whole_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 2048 and len(sequences) < len(texts)
    for doc, text in enumerate(texts):
        own = [sequences[s][at:at + size] for (d, _), (s, at, size) in sorted(pieces.items()) if d == doc]
        *ids, end = np.concatenate(own).tolist()
        assert known.decode(ids) == text and end == packing.END_ID


def test_documents_without_an_id_or_with_a_shared_one_stay(spark):
    texts = [prose(n) for n in range(9)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(8, texts[7]), (9, texts[8])]
    copies = [(None, texts[0]), (None, texts[8]), (3, texts[7]), (7, texts[4]), (9, texts[1])]
    got = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows + copies), "unused").collect()
    want = [(9, texts[1]), (3, texts[7]), *((i, t) for i, t in rows if t not in (texts[1], texts[7]))]
    assert sorted((r.text, r.doc_id) for r in got) == sorted((t, i) for i, t in want)


def test_stages_take_odd_rows(spark):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, odd_documents(spark), "unused").count()
        stage(spark, odd_documents(spark).limit(0), "unused").count()

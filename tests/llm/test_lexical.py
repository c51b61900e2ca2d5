import math
import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id bigint, text string"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(docs, items, best=10):
    """Every document scored for every item, straight from the formula."""
    terms = [(i, words(t)) for i, t in docs]
    total, length = sum(1 for _, t in terms if t), sum(len(t) for _, t in terms)
    out = []
    for item, text in items:
        scores = []
        for doc, own in terms:
            score = 0
            for term in set(words(text)):
                held, tf = sum(1 for _, t in terms if term in t), own.count(term)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held + 1)))
                if tf:
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * len(own) * total // length)))
            if score:
                scores.append((-score, doc))
        out += [(item, n, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return out


def test_equals_scoring_every_document(spark):
    draw = random.Random(3)
    docs = [(n, " ".join(draw.choices(prose(n % 9, 60).split() + ["Ünï", "x-ray", "A\x85b", "日本 9"], k=draw.randint(0, 80))))
            for n in range(150)] + [(150 + n, "same words here") for n in range(30)]
    items = [(1, "same WORDS, here!"), (2, prose(3, 30)), (3, "ünï Ünï b"), (4, "X ray 9 日本"), (5, "absent"), (6, "..."), (7, None)]
    frame, wanted = documents(spark, docs).repartition(4), spark.createDataFrame(items, ITEMS)
    want = by_hand(docs, items)
    for terms_at_once in (lexical.TERMS_AT_ONCE, 5):
        got = lexical.search(frame, wanted, terms_at_once=terms_at_once).collect()
        assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got) == want


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).withColumns({"item": F.lit("clash"), "rank": F.lit("clash")})
    items = spark.createDataFrame([(1, "one"), (None, "wörd"), (None, "id"), (2, "")], ITEMS)
    got = lexical.search(docs, items).collect()
    assert [r.doc_id for r in sorted((r for r in got if r.item_id == 1), key=lambda r: r.rank)] == [4, 4, 5]
    assert {r.doc_id for r in got if r.item_id is None} == {None, 6}
    assert lexical.search(docs.limit(0), items).isEmpty() and lexical.search(docs, items.limit(0)).isEmpty()
    assert lexical.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]

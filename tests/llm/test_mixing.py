import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import mixing


def test_targets_share_by_weight_up_to_the_limit():
    targets = mixing.source_targets([100, 1000, 1000], [5, 2, 1])
    assert targets[0] == 200 and sum(targets) == pytest.approx(3150)
    assert targets[1] == pytest.approx(2 * targets[2]) or targets[1] == 2000


def test_tree_keeps_quotas_and_balances_shards():
    dealt = mixing.splitting_tree([1000, 37, 0, 411], 12)
    assert dealt.sum(axis=1).tolist() == [1000, 37, 0, 411]
    assert dealt.sum(axis=0).max() - dealt.sum(axis=0).min() <= 1
    assert (dealt == mixing.splitting_tree([1000, 37, 0, 411], 12)).all()


def test_mixture_meets_targets_and_repeats(spark):
    docs = documents(spark, [(n, prose(n, 20 + n % 50), f"s{n % 4}") for n in range(800)]).withColumn(
        "size", F.regexp_count("text", F.lit(mixing.WORD)))
    plan = mixing.plan_mixture(docs, shards=8)
    drawn = plan.draw(docs).withColumn("copies", F.size("shards"))
    for r in drawn.groupBy("source").agg(F.first("target").alias("target"), F.max("copies").alias("most"),
                                         F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert 0 <= r.target - r.taken <= max(0.005 * r.target, 20) and r.most <= 2
    want = {r.doc_id: r.copies for r in drawn.collect() if r.copies}
    mixed = plan.mix(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want
    again = {r.doc_id: tuple(r.shards) for r in mixing.plan_mixture(docs, shards=8).draw(docs).collect()}
    assert again == {r.doc_id: tuple(r.shards) for r in drawn.collect()}


def by_hand(docs, target, places):
    """Documents in the order of their places, each taken if it fits into what is left."""
    left, taken = target, []
    for _, doc, size in sorted((places[doc], doc, size) for doc, size in docs):
        if size <= left:
            taken.append(doc)
            left -= size
    return taken, left


@pytest.mark.parametrize("share", [0.1, 0.3, 0.5, 0.7, 0.95])
def test_short_documents_fill_what_a_long_one_leaves(spark, share):
    docs = documents(spark, [(n, "w " * (400 if n % 10 == 0 else 1 + n % 90), "s") for n in range(200)])
    plan = mixing.plan_mixture(docs, weights=(1.0,), share=share, shards=3)
    drawn = plan.draw(docs).withColumns({"copies": F.size("shards"), "place": mixing._place(docs, plan.seed)}).collect()
    size = {r.doc_id: len(r.text.split()) for r in drawn}
    taken = [r.doc_id for r in drawn if r.copies]
    want, left = by_hand(size.items(), drawn[0].target, {r.doc_id: r.place for r in drawn})
    gap = drawn[0].target - sum(size[d] for d in taken)
    assert set(taken) == set(want) or 0 <= gap < mixing.CLOSE * drawn[0].target and set(taken) <= set(want)
    assert left <= gap


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    drawn = mixing.plan_mixture(docs).draw(docs)
    assert drawn.count() == 11 and drawn.columns.count("target") == 1
    assert mixing.plan_mixture(docs).mix(docs).columns == docs.columns
    empty = docs.limit(0)
    assert mixing.plan_mixture(empty).mix(empty).count() == 0

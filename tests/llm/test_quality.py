import os

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import quality


def test_agrees_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_quality(docs).join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("keep").cast("int"))).collect()
    kept = dict(map(tuple, judged))
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_labellers_are_weighed_by_agreement():
    # two labellers that agree on 200 bad texts, one that cries wolf on a few good ones
    patterns = {1 + 3 + 9: 900, 2 + 6 + 9: 200, 1 + 3 + 18: 3, 0: 10}
    labels = quality.estimate_labels(patterns, 3)
    assert labels[13] > 0.95 and labels[17] < 0.05 and labels[0] > 0.6


def test_odd_rows_and_empty_table(spark):
    judged = {r.doc_id: r for r in quality.judge_quality(odd_documents(spark)).where("doc_id is not null").collect()}
    assert all(0 <= r.quality_score <= 1 for r in judged.values())
    assert not judged[1].keep and not judged[2].keep and not judged[3].keep
    assert quality.judge_quality(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_keeps_prose_when_nothing_is_bad(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(50)])
    assert quality.judge_quality(docs).where("keep").count() == 50

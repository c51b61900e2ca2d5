from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import sketches


def test_containment_of_a_short_text_in_a_long_one(spark):
    long = prose(1, 4000)
    part = " ".join(long.split()[500:1500])
    half = " ".join(long.split()[500:1000]) + " " + prose(2, 500)
    docs = documents(spark, [(1, long), (2, part), (3, half), (4, prose(3, 900))])
    sketched = sketches.add_sketch(docs, "text", "sketch").select("doc_id", "sketch")
    whole = sketched.where("doc_id = 1").select(F.col("sketch").alias("whole"))
    got = {r.doc_id: r.near for r in sketched.join(whole).select(
        "doc_id", sketches.containment(F.col("whole"), F.col("sketch")).alias("near")).collect()}
    assert got[1] == 1 and got[2] > 0.97 and abs(got[3] - 0.5) < 0.12 and got[4] < 0.03


def test_union_of_sketches_is_the_sketch_of_both(spark):
    a, b = prose(5, 400), prose(6, 300)
    rows = sketches.add_sketch(documents(spark, [(1, a), (2, b)]), "text", "sketch").orderBy("doc_id").collect()
    merged = spark.createDataFrame([(rows[0].sketch, rows[1].sketch)], "a array<bigint>, b array<bigint>").select(
        sketches.merge_sketches(F.col("a"), F.col("b"))).first()[0]
    joined = sketches.add_sketch(documents(spark, [(1, f"{a} {b}")]), "text", "sketch").first().sketch
    # only shingles across the seam can differ
    assert len(set(joined) ^ set(merged)) <= 4


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = sketches.add_sketch(docs, "text", "fingerprint").collect()
    by_text = {r.text: r.fingerprint for r in rows}
    assert all(r.fingerprint == by_text[r.text] and r.fingerprint for r in rows) and by_text[None] == by_text[""]
    assert sketches.add_sketch(docs.limit(0), "text", "sketch").count() == 0

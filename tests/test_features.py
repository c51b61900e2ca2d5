import math

import pytest
from pyspark.sql import functions as F

from threadlens.operators import features, heavy_terms
from threadlens.plans import jobs

DOCS = [
    ("1", "market bitcoin bitcoin etf"),
    ("2", "market bitcoin just etf"),
    ("3", "market fed rate"),
    ("4", "market the fed rate cut"),
    ("5", "market etf"),
    ("6", "market x"),
]


def _setup(spark):
    posts = spark.createDataFrame(DOCS, "post_id string, document string")
    stops = spark.createDataFrame([("the", "english"), ("just", "forum")], "word string, list string")
    tokens = features.tokenize(posts, stops)
    counts = features.ngram_terms(tokens)
    vocab = features.build_vocabulary(features.term_stats(counts), len(DOCS), min_df=2)
    return tokens, counts, vocab


def test_tokens_keep_order_and_drop_short_and_stop_words(spark):
    tokens, _, _ = _setup(spark)
    got = {r.post_id: r.tokens for r in tokens.collect()}
    assert got["4"] == ["market", "fed", "rate", "cut"]
    assert got["6"] == ["market"]
    empty = features.tokenize(spark.createDataFrame([("e", "")], "post_id string, document string"),
                              spark.createDataFrame([], "word string, list string"))
    assert empty.first().tokens == []


def test_bigrams_span_removed_stop_words(spark):
    _, counts, _ = _setup(spark)
    terms = {(r.post_id, r.term): r.tf for r in counts.collect()}
    assert terms[("2", "bitcoin etf")] == 1
    assert terms[("1", "bitcoin")] == 2
    assert ("6", "market") in terms and not any(p == "6" and " " in t for p, t in terms)


def test_tfidf_golden(spark):
    _, counts, vocab = _setup(spark)
    terms = {r.term_id: r.term for r in vocab.collect()}
    assert "market" not in terms.values()
    weights = {(r.post_id, terms[r.term_id]): r.weight
               for r in features.tfidf(counts, vocab, len(DOCS)).collect()}
    expected = {("1", "bitcoin"): 0.716796, ("1", "bitcoin etf"): 0.423351, ("1", "market bitcoin"): 0.423351,
                ("1", "etf"): 0.357422, ("2", "bitcoin"): 0.518979, ("2", "etf"): 0.438158,
                ("3", "fed"): 0.5, ("3", "market fed"): 0.5, ("4", "fed rate"): 0.5, ("5", "etf"): 1.0}
    for key, value in expected.items():
        assert math.isclose(weights[key], value, abs_tol=1e-6), key
    assert not any(p == "6" for p, _ in weights)
    per_post = {}
    for (p, _), w in weights.items():
        per_post[p] = per_post.get(p, 0.0) + w * w
    assert all(math.isclose(v, 1.0) for v in per_post.values())


def _steps(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_counts_equal_grouped_ones_without_a_shuffle(spark):
    rows = [("1", ["a", "b", "a", "b"]), ("2", []), (None, ["b"]), ("3", ["c", "c", "c"])]
    tokens = spark.createDataFrame(rows, "post_id string, tokens array<string>").coalesce(1)
    packed = features.ngram_terms(tokens, packed=True)
    assert [r.post_id for r in packed.collect()] == ["1", "2", None, "3"]
    counts = features.ngram_terms(tokens)
    assert sorted(map(str, features.unpack_terms(packed).collect())) == sorted(map(str, counts.collect()))
    assert sorted(features.term_stats(packed).collect()) == sorted(features.term_stats(counts).collect())
    assert "Aggregate" not in _steps(packed) and "Exchange" not in _steps(packed)


def test_tokens_are_counted_and_weighed_like_grouped_terms(spark):
    rows = [("1", ["a1", "b1", "a1", "b1"]), ("2", []), ("3", ["b1"]), ("4", ["b1", "a1"])]
    tokens = spark.createDataFrame(rows, "post_id string, tokens array<string>")
    counts = features.ngram_terms(tokens)
    stats = features.term_stats(tokens)
    assert sorted(stats.collect()) == sorted(features.term_stats(counts).collect())
    vocab = features.build_vocabulary(stats, 4, min_df=2, max_df=1.0)
    found = {(r.post_id, r.term_id): r.weight
             for r in features.unpack_rows(features.tfidf(tokens, vocab, 4)).collect()}
    assert found == pytest.approx({(r.post_id, r.term_id): r.weight
                                   for r in features.tfidf(counts, vocab, 4).collect()})


def test_packed_weights_equal_grouped_ones_without_a_shuffle(spark):
    tokens, counts, vocab = _setup(spark)
    packed = features.tfidf(features.ngram_terms(tokens, packed=True), vocab, len(DOCS))
    assert "Window" not in _steps(packed) and "Exchange" not in _steps(packed)
    grouped = {r.post_id: r for r in features.pack_rows(features.tfidf(counts, vocab, len(DOCS))).collect()}
    for row in features.pack_rows(packed).collect():
        same = grouped.get(row.post_id)
        assert row.term_ids == (same.term_ids if same else [])
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(row.weights, same.weights if same else []))
    assert packed.count() == len(DOCS)


def test_term_queries_count_posts_where_they_lie(spark, odd_dir):
    assert "Aggregate" not in _steps(jobs.ngram_terms(spark, odd_dir)).split("MapInArrow")[0]


def test_vocabulary_cap_ties_by_term(spark):
    stats = spark.createDataFrame([("b", 5, 10), ("a", 5, 10), ("c", 5, 11), ("d", 5, 9)],
                                  "term string, df bigint, cf bigint")
    vocab = features.build_vocabulary(stats, 10, min_df=1, max_df=1.0, max_features=2)
    assert [(r.term_id, r.term) for r in vocab.orderBy("term_id").collect()] == [(0, "a"), (1, "c")]


def test_heavy_terms_match_brute_force(spark):
    # made-up token lists with one dominant term and a long tail
    rows = [(str(i), ["hot"] * 5 + [f"w{i % 50}", f"v{i}"]) for i in range(400)]
    tokens = spark.createDataFrame(rows, "post_id string, tokens array<string>")
    got = {r.term: r.cf_estimate for r in heavy_terms.heavy_terms(tokens, report_share=0.01, support=0.005).collect()}
    from collections import Counter
    c = Counter()
    for _, t in rows:
        c.update(t)
        c.update(a + " " + b for a, b in zip(t, t[1:]))
    total = sum(c.values())
    expected = {t: n for t, n in c.items() if n >= 0.01 * total}
    assert got == expected


def test_checkpointed_tokens_equal_tokens(spark, odd_dir):
    from threadlens.plans import jobs

    cut = jobs.checkpointed_tokens(spark, odd_dir)
    plain = jobs.tokenize(spark, odd_dir)
    assert cut.exceptAll(plain).count() == 0 and plain.exceptAll(cut).count() == 0


def test_joined_stop_words_give_the_same_tokens(spark, odd_dir):
    posts = jobs.cleaned_posts(spark, odd_dir)
    stops = spark.read.parquet(f"{odd_dir}/stop_words.parquet")
    posts = posts.unionByName(posts.limit(3).withColumn("document", F.lit("")))
    in_place = features.tokenize(posts, stops)
    joined = features.tokenize(posts, stops, literal_words=5)
    assert in_place.exceptAll(joined).count() == 0 and joined.count() == in_place.count()

import math
import random

import pytest
from pyspark.sql import functions as F

from oracle import compare, duckdb_rows
from threadlens.operators import search
from threadlens.plans import insights
from threadlens.plans.insights_sql import COMMUNITY_OVERLAP_SQL, EMERGING_TERMS_SQL, INSIGHTS_SQL


@pytest.mark.parametrize("name", sorted(INSIGHTS_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert not compare(getattr(insights, name)(spark, tables), tables, INSIGHTS_SQL[name])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_emerging_terms_keep_the_share_of_false_ones(spark, request, which):
    tables = request.getfixturevalue(which)
    found = insights.emerging_terms(spark, tables).cache()
    assert not compare(found.drop("is_emerging"), tables, EMERGING_TERMS_SQL)
    rows = found.collect()
    n, m = (sum(r[0] for r in duckdb_rows(tables, EMERGING_TERMS_SQL.split("SELECT term, a AS")[0] + f"SELECT {c} FROM sizes")[1])
            for c in "nm")
    chance = {r.term: math.erfc(math.sqrt(r.strength / 2)) / 2 if r.new_posts * m > r.earlier_posts * n else 1.0 for r in rows}
    ordered = sorted(chance.values())
    k = max((i for i, p in enumerate(ordered, 1) if p <= 0.05 * i / len(ordered)), default=0)
    # strengths are rounded here, so terms at the very limit may go either way
    sure = [r for r in rows if not 0.98 < chance[r.term] * len(rows) / (0.05 * max(k, 1)) < 1.02]
    assert all(r.is_emerging == (k > 0 and chance[r.term] <= 0.05 * k / len(rows)) for r in sure)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_shared_authors_are_close_to_exact_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {row[:3]: row[3:] for row in duckdb_rows(tables, COMMUNITY_OVERLAP_SQL)[1]}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in insights.community_overlap(spark, tables).collect()}
    assert found.keys() == exact.keys()
    close = [abs(found[k][0] - exact[k][0]) <= 0.03 * exact[k][0] and abs(found[k][1] - exact[k][1]) <= 0.03 * exact[k][0]
             for k in exact]
    assert sum(close) >= 0.95 * len(close)


def test_words_that_cannot_decide_are_skipped_without_changing_the_result(spark):
    draw = random.Random(5)
    posts = [(f"p{n}", ["common"] * draw.randint(1, 3) + ["rare"] * (n % 9 == 0) * draw.randint(1, 4)
              + draw.choices("abcdefgh", k=draw.randint(0, 20))) for n in range(300)] + [("empty", [])]
    tokens = spark.createDataFrame(posts, "post_id string, tokens array<string>")
    index = {name: table.cache() for name, table in search.build_index(tokens, best=5).items()}
    wanted = spark.createDataFrame([(1, "common"), (1, "rare"), (2, "common"), (3, "absent")], "query_no int, word string")
    got = search.search_posts(wanted, *index.values(), best=5).collect()
    mean = sum(len(t) for _, t in posts) / len(posts)

    def relevance(words, own):
        total = 0
        for word in words:
            df, tf = sum(word in t for _, t in posts), own.count(word)
            if tf:
                total += math.log(1 + (len(posts) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(own) / mean))
        return round(total, 6)

    for number, words in ((1, ["common", "rare"]), (2, ["common"]), (3, ["absent"])):
        scores = sorted(((-relevance(words, t), p) for p, t in posts if relevance(words, t)))[:5]
        found = [(-r.relevance, r.post_id) for r in sorted(got, key=lambda r: r.rank) if r.query_no == number]
        assert [p for _, p in found] == [p for _, p in scores]


def test_an_index_answers_new_queries_without_the_posts(spark, small_dir, tmp_path):
    root = str(tmp_path / "index")
    insights.index_posts(spark, small_dir, root)
    stops = spark.createDataFrame([("the",)], "word string")
    one = insights.search_index(spark, {7: "WALLET", 8: "the"}, stops, root)
    plan = one._jdf.queryExecution().optimizedPlan().toString()
    assert "submissions" not in plan and {r.query_no for r in one.collect()} == {7}
    again = insights.search_index(spark, {7: "**wallet**, wallet"}, stops, root)
    assert again.exceptAll(one.where(F.col("query_no") == 7)).isEmpty()

from pyspark.sql import functions as F

from threadlens import schema
from threadlens.operators import cleaning
from threadlens.plans import jobs
from threadlens.sources import defects
from threadlens.sources.landing import ingest_posts

A60, A59, A30, B29, A80, B80 = "a" * 60, "a" * 59, "a" * 30, "b" * 29, "a" * 80, "b" * 80


def _raw(spark):
    rows = [
        (1, "p1", "u", A60, None),
        (2, "p1", "u", B80, ""),
        (3, "p2", "AutoModerator", A80, ""),
        (4, "p2", "u", A80, ""),
        (5, "p3", None, A30, B29),
        (6, "p4", "automoderator", A60, ""),
        (7, "p5", "u", A59, "https://x.io/long"),
    ]
    records = spark.createDataFrame(
        [(pid, "c", title, body, author, 1, 0, 1717286400.0, "hot", 1, None, seq)
         for seq, pid, author, title, body in rows], schema.SUBMISSIONS)
    return ingest_posts(records)


def _blocked(spark):
    return spark.createDataFrame([("AutoModerator", "bot"), ("[deleted]", "gone"), ("VisualMod", "bot")],
                                 "author string, reason string")


def test_cleaning_rules_in_order(spark):
    raw = _raw(spark)
    tagged = cleaning.tag_cleaning_reason(raw, _blocked(spark))
    reasons = {r.post_id: r.reason for r in tagged.collect()}
    # p3's null author became "[deleted]", which is blocked
    assert reasons == {"p1": "kept", "p2": "bot", "p3": "bot", "p4": "kept", "p5": "short"}
    outcomes = cleaning.cleaning_outcomes(raw, _blocked(spark))
    assert {r.post_id: r.reason for r in outcomes.collect()} == reasons
    report = cleaning.cleaning_report(raw, outcomes).first()
    assert (report.n_input, report.n_duplicate, report.n_bot, report.n_short, report.n_kept) == (7, 2, 2, 1, 2)
    assert abs(report.pct_kept - 100 * 2 / 7) < 1e-12


def test_first_copy_decides_and_null_author_survives_blocklist(spark):
    raw = _raw(spark)
    kept = cleaning.drop_bot_authors(raw.where(F.col("post_id") == "p1"), _blocked(spark))
    assert kept.count() == 2
    nulls = spark.createDataFrame([(None,), ("VisualMod",), ("visualmod",)], "author string")
    assert sorted(r.author or "-" for r in cleaning.drop_bot_authors(nulls, _blocked(spark)).collect()) == \
        ["-", "visualmod"]


def test_boundary_lengths(spark):
    raw = _raw(spark)
    docs = {r.ingest_seq: len(r.document) for r in cleaning.build_document(raw).collect()}
    assert docs[1] == 60 and docs[7] == 59
    p3 = cleaning.build_document(raw.where(F.col("post_id") == "p3")).first().document
    assert p3 == A30 + " " + B29


def test_report_on_empty_input(spark):
    raw = _raw(spark).where(F.lit(False))
    tagged = cleaning.tag_cleaning_reason(raw, _blocked(spark))
    r = cleaning.cleaning_report(raw, tagged).first()
    assert (r.n_input, r.n_kept, r.pct_kept) == (0, 0, None)


def test_report_by_community_sums_to_report(spark, small_dir):
    from threadlens.plans import jobs
    total = jobs.cleaning_report(spark, small_dir).first()
    per = jobs.cleaning_report_by_community(spark, small_dir).agg(
        *[F.sum(c).alias(c) for c in ["n_input", "n_duplicate", "n_bot", "n_short", "n_kept"]]).first()
    assert tuple(per) == (total.n_input, total.n_duplicate, total.n_bot, total.n_short, total.n_kept)


def test_require_min_corpus(spark):
    import pytest
    raw = _raw(spark)
    with pytest.raises(RuntimeError, match="only 2 posts"):
        cleaning.require_min_corpus(cleaning.clean_posts(raw, _blocked(spark)), 50)
    assert cleaning.require_min_corpus(cleaning.clean_posts(raw, _blocked(spark)), 2).count() == 2


def test_dedup_plan_limits_before_shuffle(spark, small_dir):
    from threadlens.plans import jobs
    plan = jobs.dedup_posts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fetch_times_do_not_depend_on_the_session_zone(spark, small_dir):
    got = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            merged = jobs.merge_listings(spark, small_dir)
            got.append(sorted((r.post_id, r.at) for r in merged.select(
                "post_id", F.unix_micros("fetched_at").alias("at")).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == got[1]


def test_counting_jobs_shuffle_no_texts(spark, small_dir):
    for counted in (jobs.cleaning_report, jobs.cleaning_report_by_community):
        plan = counted(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window" in line or "Aggregate" in line]
        assert windows and not any("title" in line or "body" in line or "selftext" in line for line in windows)
    outcomes = jobs.post_outcomes(spark, small_dir)
    plan = outcomes._jdf.queryExecution().executedPlan().toString().splitlines()
    measured = next(n for n, line in enumerate(plan) if "selftext" in line)
    assert any("Exchange" in line for line in plan[:measured])  # texts are measured below the shuffle
    assert not any("selftext" in line for line in plan[:next(n for n, line in enumerate(plan) if "Exchange" in line)])


def test_injected_defects_blank_their_share_and_repeat_the_first_posts(spark):
    raw = spark.range(20_000).select(F.concat(F.lit("p"), "id").alias("post_id"), F.lit("text").alias("body"),
                                     (20_000 - F.col("id")).alias("ingest_seq"))
    found = defects.inject_defects(raw)
    assert found.count() == 20_020
    posts = found.dropDuplicates()
    assert posts.count() == 20_000
    assert 0.025 < posts.where("body = ''").count() / 20_000 < 0.035
    repeated = found.groupBy("post_id").count().where("count = 2").collect()
    assert {r.post_id for r in repeated} == {f"p{n}" for n in range(19_980, 20_000)}
    assert found.repartition(7).exceptAll(defects.inject_defects(raw.repartition(3))).isEmpty()

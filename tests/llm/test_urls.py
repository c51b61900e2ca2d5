import math
import random

import pytest
from pyspark.sql import functions as F

from threadlens.llm import urls

RULES = [urls.Rule("com", "/", True), urls.Rule("shop.com", "/sale/", False), urls.Rule("www.shop.com", "/sale/", True),
         urls.Rule("net", "/bad/", False)]


def judged(spark, rows, **more):
    df = spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string").withColumns(more)
    return {r.page_id: r for r in urls.judge_urls(df, RULES).collect()}


def test_longest_rule_decides(spark):
    cases = {
        "HTTP://WWW.Shop.COM/sale/1": ("www.shop.com", "/sale/1", "www.shop.com/sale/", "allow"),
        "http://m.shop.com/sale/?a=/b": ("m.shop.com", "/sale/", "shop.com/sale/", "block"),
        "http://myshop.com/sale/": ("myshop.com", "/sale/", "com/", "allow"),
        "https://shop.com/Sale/#x": ("shop.com", "/Sale/", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://shop.com?x=/sale/": ("shop.com", "", None, None),
        "http://a.net/bad": ("a.net", "/bad", None, None),
        "x://y://z.com/": ("y:", "//z.com/", None, None),
        "//shop.com/sale/": ("", "", None, None), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://İ.com:80/a\nb": ("İ.com:80", "/a\nb", None, None),
    }
    got = judged(spark, list(cases))
    for n, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[n].host, got[n].path, got[n].rule) == (host, path, rule)
        assert verdict in (None, got[n].verdict)


def test_unseen_urls_are_judged_by_their_wording(spark):
    draw = random.Random(8)
    good, bad = ["news", "garden", "history", "recipes"], ["casino", "pills", "jackpot", "xbets"]

    def url(words, end):
        return f"http://{draw.choice(words)}{draw.choice(words)}.{end}{draw.randint(1, 9999)}"

    rows = [url(good, "com/") for _ in range(400)] + [url(bad, "net/bad/") for _ in range(100)]
    unseen = [url(good, "org/bad/") for _ in range(50)] + [url(bad, "org/") for _ in range(50)]
    got = judged(spark, rows + unseen)
    verdicts = [got[len(rows) + n].verdict for n in range(100)]
    assert verdicts[:50].count("allow") >= 45 and verdicts[50:].count("block") >= 45


def test_probabilities_add_up_and_follow_the_counts():
    counts = {"a": 6, "b": 4, "ab": 4, "aa": 2, "ba": 3, "aab": 2}
    model = urls.CharacterModel(counts)
    letters = [chr(n) for n in range(256)]  # the alphabet that unseen characters are taken from
    for context in ("", "a", "b", "aa", "ba"):
        total = sum(math.exp(model.log_probability(context, c)) for c in letters)
        assert total == pytest.approx(1, abs=0.02)
    assert model.log_probability("a", "b") > model.log_probability("a", "a") > model.log_probability("a", "z")


def test_margin_weighs_both_kinds_alike():
    assert urls.best_margin({(0, True): 100, (-30, False): 1}) == pytest.approx(-0.145)
    assert urls.best_margin({(5, True): 3}) == 0.0
    counts = {(0, True): 10, (1, True): 90, (0, False): 9, (3, False): 1}
    assert 0 < urls.best_margin(counts) <= 0.01


def test_odd_rows_and_empty_table(spark):
    rows = [None, "", "http://a.com/", "http://a.com/", "http://a.net/bad/", "http://b.org/" + "x" * 50_000, "\x00\x02 ://?#"]
    got = judged(spark, rows, host=F.lit("clash"), verdict=F.lit("clash"), _rule=F.lit("clash"), allow=F.lit("clash"))
    assert len(got) == len(rows) and {r.verdict for r in got.values()} <= {"allow", "block"}
    assert all(r.verdict == "allow" for r in judged(spark, ["http://a.org/", "http://a.com/"]).values())
    empty = spark.createDataFrame([], "page_id bigint, url string")
    assert urls.judge_urls(empty, RULES).count() == 0

import pytest
from pyspark.sql import functions as F

from threadlens.functions.text import normalize_text, strip_markup, strip_urls

NBSP = " "

NORMALIZE_CASES = [
    ("**BTC** hits $100K!!", "btc hits k"),
    ("See [docs](https://x.io/a) now", "see docs now"),
    ("AT&amp;T &gt; rest &quot;ok&quot;", "at t rest quot ok quot"),
    ("&AMP; &amp;amp;", "amp"),
    ("Don't panic", "don t panic"),
    ("Café über", "caf ber"),
    ("WWW.Site.com/x rocks", "rocks"),
    ("httpd and http alone", "and http alone"),
    ("seehttp://a.b next", "see next"),
    (f"http://a.b{NBSP}kept", "kept"),
    ("🚀 123", ""),
    (None, None),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", fn("s").alias("out")).orderBy("i").collect()]


def test_normalize_text_cases(spark):
    got = _apply(spark, normalize_text, [c[0] for c in NORMALIZE_CASES])
    assert got == [c[1] for c in NORMALIZE_CASES]


def test_normalize_is_idempotent_and_ascii(spark):
    got = _apply(spark, normalize_text, [c[0] for c in NORMALIZE_CASES if c[0]])
    again = _apply(spark, normalize_text, got)
    assert got == again
    assert all(set(s) <= set("abcdefghijklmnopqrstuvwxyz ") for s in got)


def test_strip_urls_keeps_spaces(spark):
    assert _apply(spark, strip_urls, ["See https://x.io/a now", "seehttp://a.b next",
                                      "bare http", "x\u001chttpz y"]) == \
        ["see   now", "see  next", "bare http", "x\u001c  y"]


def test_strip_markup_only_three_entities(spark):
    assert _apply(spark, strip_markup, ["**see** [link](u) &amp; more", "&quot; &AMP; &#x200B;"]) == \
        ["  see    link  u    more", "&quot; &AMP; & x200B;"]


def test_unicode_dotted_capital_i_lowercases_fully(spark):
    assert _apply(spark, strip_urls, ["İ"]) == ["i̇"]
    assert _apply(spark, normalize_text, ["İstanbul"]) == ["i stanbul"]


@pytest.mark.parametrize("epoch,expected", [(1717286399.0, "2024-06-01"), (1717286400.0, "2024-06-02")])
def test_post_date_midnight(spark, epoch, expected):
    from threadlens.functions.dates import post_date
    df = spark.createDataFrame([(epoch,)], "e double")
    assert str(df.select(post_date("e")).first()[0]) == expected
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert str(df.select(post_date("e")).first()[0]) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

import pytest

from threadlens.operators.sentiment import Rules, score_text, sentiment_label, sentiment_score

GOLDEN = [
    ("good", 0.4588), ("not good", -0.3570), ("very good", 0.5095), ("slightly good", 0.4033),
    ("GOOD day", 0.5766), ("good!!", 0.5550), ("good!!!!!", 0.6331), ("bad??", -0.5940),
    ("good but bad", -0.5789), ("table!!", 0.0),
    ("no good", -0.3570), ("to the moon", 0.5423), ("without doubt good", 0.4588),
    (":) 🚀", 0.4588), ("", 0.0), (None, 0.0),
]


@pytest.fixture(scope="module")
def rules(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.5), ("no", -1.2), ("moon", 1.2), (":)", 2.0)],
                                    "token string, valence double")
    modifiers = spark.createDataFrame([
        ("not", "negator", -0.74), ("no", "negator", -0.74), ("without", "negator", -0.74),
        ("very", "booster", 0.293), ("slightly", "dampener", -0.293), ("but", "contrast", 1.5),
        ("to the moon", "idiom", 2.5), ("without doubt", "idiom", 0.0), ("kind of", "idiom", 0.0)],
        "phrase string, kind string, value double")
    emoji = spark.createDataFrame([("🚀", "rocket")], "emoji string, description string")
    return lexicon, modifiers, emoji


def test_golden_scores(spark, rules):
    posts = spark.createDataFrame([(str(i), t, None) for i, (t, _) in enumerate(GOLDEN)],
                                  "post_id string, title string, body string")
    got = {r.post_id: r.sentiment_score for r in sentiment_score(posts, *rules).collect()}
    assert len(got) == len(GOLDEN)
    for i, (text, expected) in enumerate(GOLDEN):
        assert got[str(i)] == pytest.approx(expected, abs=1e-4), text


def test_phrases_of_any_length_merge():
    rules = Rules({"good": 2.0, "moon": 1.2}, {"to the moon": ("idiom", 2.5), "moon": ("idiom", 1.0),
                                               "not in a million years": ("negator", -1.0)}, {"🚀🚀": "to the moon", "🚀": "good"})
    assert rules.tokens("up🚀🚀!") == ["up", "to the moon", "!"]
    assert score_text("not in a million years good", rules) == -score_text("good", rules) != 0
    assert score_text("to the moon", rules) == pytest.approx(2.5 / (2.5 ** 2 + 15) ** 0.5, abs=1e-4)


def test_scores_are_bounded_on_real_posts(spark, small_dir):
    from threadlens.plans import corpus
    scores = corpus.sentiment_score(spark, small_dir)
    stats = scores.agg({"sentiment_score": "min"}).first()[0], scores.agg({"sentiment_score": "max"}).first()[0]
    assert -1.0 <= stats[0] <= stats[1] <= 1.0
    from threadlens.plans import jobs
    assert scores.count() == jobs.cleaned_posts(spark, small_dir).count()


def test_labels_right_closed(spark):
    values = [-1.0, -0.05, -0.0499, 0.0, 0.05, 0.0501, 1.0, None]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(sentiment_label("s")).collect()]
    assert got == ["negative", "negative", "neutral", "neutral", "neutral", "positive", "positive", None]

"""Topic, sentiment and whole-run jobs over a folder of tables."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import cleaning, enrich, features, reports, sentiment, timeseries, word_moods
from threadlens.plans import jobs, topics
from threadlens.sources import landing, store
from threadlens.session import checkpoint_dir, warehouse_root
from threadlens.sources.landing import read_table

log = logging.getLogger(__name__)

RESULT_TABLES = ("posts", "topics", "topic_volume")


def _sentiment_tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "lexicon"),
            read_table(spark, tables_dir, "polarity_modifiers"),
            read_table(spark, tables_dir, "emoji_glossary"))


def score_posts(spark: SparkSession, tables_dir: str, posts: DataFrame) -> DataFrame:
    """``(post_id, sentiment_score)`` of the raw title and body of each post."""
    return sentiment.sentiment_score(posts, *_sentiment_tables(spark, tables_dir))


def _with_sentiment(spark: SparkSession, tables_dir: str, posts: DataFrame) -> DataFrame:
    """``posts`` with the score and label of their raw title and body, scored where they lie."""
    score = sentiment.score_column(F.concat_ws(" ", "title", "body"), *_sentiment_tables(spark, tables_dir))
    return (posts.withColumn("sentiment_score", score)
            .withColumn("sentiment_label", sentiment.sentiment_label("sentiment_score")))


def _model(spark: SparkSession, tables_dir: str, posts: DataFrame | None = None) -> topics.TopicModel:
    posts = jobs.cleaned_posts(spark, tables_dir) if posts is None else posts
    return topics.fit_topic_model(posts, read_table(spark, tables_dir, "stop_words"))


# ---------------------------------------------------------------- topic model queries

def nndsvd_init(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """NNDSVD starting factors of the cleaned posts' TF-IDF matrix."""
    from threadlens.operators import nmf

    vocab, matrix, _ = topics.build_matrix(jobs.cleaned_posts(spark, tables_dir),
                                           read_table(spark, tables_dir, "stop_words"))
    start = nmf.nndsvd_start(matrix, vocab.count(), k)
    return topics.start_table(spark, start)


def fit_nmf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted topic-term factors ``(topic_id, term_id, term, weight)``."""
    model = _model(spark, tables_dir)
    return model.factors.join(F.broadcast(model.vocabulary.select("term_id", "term")), "term_id") \
        .select("topic_id", "term_id", "term", "weight")


def nmf_error_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruction error after each factorisation iteration."""
    from threadlens.operators import nmf

    return nmf.trace_table(spark, _model(spark, tables_dir).fit)


def fit_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic model job: one topic per post with the topic's label."""
    model = _model(spark, tables_dir)
    return model.assignments.join(F.broadcast(model.labels), "topic_id", "left") \
        .select("post_id", "topic_id", "topic_weight", "top_terms")


def topic_model_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and reconstruction error of the fitted factorisation."""
    return topics.diagnostics(_model(spark, tables_dir))


def topic_count_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, balance and coherence of models with 5, 10, 15 and 20 topics, to choose the number."""
    return topics.compare_topic_counts(jobs.cleaned_posts(spark, tables_dir),
                                       read_table(spark, tables_dir, "stop_words"), (5, 10, 15, 20))


def topic_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the fitted topics share posts, which one topic per post hides."""
    return topics.overlap_table(_model(spark, tables_dir))


def nmf_reconstruction_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close the fitted model comes to the best possible reconstruction."""
    return topics.bound_fit(jobs.cleaned_posts(spark, tables_dir), read_table(spark, tables_dir, "stop_words"))


# ---------------------------------------------------------------- sentiment queries

def sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based sentiment of every cleaned post."""
    return score_posts(spark, tables_dir, jobs.cleaned_posts(spark, tables_dir))


def sentiment_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the short texts in ``sentiment_cases``, each of which tries a rule or two."""
    score = sentiment.score_column(F.col("text"), *_sentiment_tables(spark, tables_dir))
    return read_table(spark, tables_dir, "sentiment_cases").select("case_id", score.alias("sentiment_score"))


def community_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean sentiment and label counts per community of the cleaned posts."""
    return reports.community_sentiment_daily(
        _with_sentiment(spark, tables_dir, jobs.cleaned_posts(spark, tables_dir)))


def community_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the lexicon lacks, with the mood of the posts that use them in each community."""
    checkpoint_dir(spark)
    scored = _with_sentiment(spark, tables_dir, jobs.cleaned_posts(spark, tables_dir))
    post = F.struct("post_id", "subreddit", "sentiment_score").alias("post")
    tokens = features.tokenize(scored.select(post, "document"), read_table(spark, tables_dir, "stop_words"),
                               "post").select("post.*", "tokens").checkpoint()
    vocabulary = topics.local_vocabulary(spark, features.build_vocabulary(
        features.term_stats(tokens), tokens.count()), features.MAX_FEATURES)
    known = read_table(spark, tables_dir, "lexicon").select(F.col("token").alias("word"))
    words = vocabulary.select(F.col("term").alias("word")).where(~F.contains("word", F.lit(" ")))
    return word_moods.word_moods(tokens, F.broadcast(words.join(known, "word", "left_anti")))


def topic_volume(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Daily volume and spikes of the fitted topics, without scoring sentiment.

    Stored as ``topic_volume``; readers of all result tables still get the last whole run.
    """
    posts = jobs.cleaned_posts(spark, tables_dir)
    dated = posts.select("post_id", "post_date").join(_model(spark, tables_dir, posts).assignments, "post_id")
    counts = timeseries.checkpointed_daily_counts(dated, key="topic_id")
    with store.new_run(spark, store_root or warehouse_root(spark)) as run:
        return run.write("topic_volume", timeseries.spike_series_of_counts(counts, key="topic_id"))


# ---------------------------------------------------------------- the whole run

def _summarise(run: store.Run, labels: DataFrame) -> None:
    """Write ``topics`` and ``topic_volume`` from the posts table of the same run."""
    posts = run.read("posts")
    run.write("topics", reports.topic_summary(reports.topic_sizes(posts, labels), reports.topic_sentiment(posts)))
    counts = timeseries.checkpointed_daily_counts(posts, key="topic_id")
    volume = run.write("topic_volume", timeseries.spike_series_of_counts(counts, key="topic_id"))
    log.info("%s topics, %s spike topic-days", run.rows("topics"), volume.where("is_spike").count())


def analyze_records(spark: SparkSession, records: DataFrame, tables_dir: str, root: str,
                    n_topics: int = 10, keep_ids: bool = False) -> None:
    """Land ``records``, clean, guard, fit topics, score sentiment, detect spikes, and
    replace all stored tables at once.

    With ``keep_ids``, the new topics take over the ids of the stored ones that they
    continue, and ``topic_alignment`` tells how many posts moved from which to which.

    The cleaned posts are stored, read back and hash-partitioned by post id
    once, so joining the topics moves no text again. The topics and
    topic_volume tables are aggregated from the written posts table, so a lost
    executor re-reads stored rows instead of repeating the model's work. Too few
    cleaned posts, or any other error, leaves every stored table as it was.
    """
    with store.new_run(spark, root) as run:
        landed = jobs.land_into(run, records)
        cleaned = jobs.clean_into(run, landed, read_table(spark, tables_dir, "blocked_authors"))
        cleaning.require_min_corpus(cleaned)
        posts = cleaned.repartition("post_id").persist(StorageLevel.MEMORY_AND_DISK)
        model = topics.fit_topic_model(posts, read_table(spark, tables_dir, "stop_words"), k=n_topics)
        if keep_ids:
            model, moved = topics.continue_topics(model, store.load_tables(spark, root, *RESULT_TABLES)[0])
            run.write("topic_alignment", moved)
        run.write("posts", enrich.publish_posts(
            _with_sentiment(spark, tables_dir, posts).join(model.assignments, "post_id", "left")))
        posts.unpersist()
        run.write("topic_model", topics.model_table(model))
        _summarise(run, model.labels)


def analyze_corpus(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                   n_topics: int = 10) -> DataFrame:
    """The scheduled run over all landed submissions. Returns the stored topics table."""
    root = store_root or warehouse_root(spark)
    analyze_records(spark, jobs.submissions(spark, tables_dir), tables_dir, root, n_topics)
    return store.load_table(spark, root, "topics")


def analyze_listings(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     n_topics: int = 10) -> DataFrame:
    """The scheduled run over the monitored communities' listings. Returns the stored posts."""
    root = store_root or warehouse_root(spark)
    chosen = jobs.select_listing(spark, tables_dir).withColumnRenamed("post_id", "id")
    analyze_records(spark, chosen, tables_dir, root, n_topics)
    return store.load_table(spark, root, "posts")


def refit_topics(spark: SparkSession, records: DataFrame, tables_dir: str, store_root: str | None = None,
                 n_topics: int = 10) -> DataFrame:
    """Analyse ``records`` anew, with topic ids that keep the meaning they have in the stored tables.

    Returns the number of posts for each pair of stored and new topic id.
    """
    root = store_root or warehouse_root(spark)
    analyze_records(spark, records, tables_dir, root, n_topics, keep_ids=True)
    return store.load_table(spark, root, "topic_alignment")


def update_analysis(spark: SparkSession, records: DataFrame, tables_dir: str,
                    store_root: str | None = None) -> DataFrame:
    """Add newly landed ``records`` to the stored analysis without fitting topics again.

    Ids that have landed before are left out, also where cleaning dropped them. The
    others are cleaned and get their topics from the stored model, so topic ids keep
    their meaning. Returns the posts added; the same records a second time add none.
    """
    raw, _ = landing.land_submissions(records)
    checkpoint_dir(spark)
    with store.new_run(spark, store_root or warehouse_root(spark)) as run:
        run.extend("raw_posts", "clean_posts", "topic_model", *RESULT_TABLES)
        fresh = raw.join(run.read("raw_posts").select("post_id"), "post_id", "left_anti")
        posts = cleaning.clean_posts(fresh, read_table(spark, tables_dir, "blocked_authors")).checkpoint()
        model = run.read("topic_model")
        assigned = topics.assign_stored_topics(posts, model, read_table(spark, tables_dir, "stop_words"))
        added = enrich.publish_posts(
            _with_sentiment(spark, tables_dir, posts).join(assigned, "post_id", "left")).checkpoint()
        run.append("raw_posts", fresh)
        run.append("clean_posts", posts)
        if run.append("posts", added):
            _summarise(run, topics.stored_labels(model))
    return added


def dashboard(spark: SparkSession, store_root: str | None = None) -> DataFrame:
    """Every dashboard panel, read from the stored result tables alone."""
    return reports.dashboard(*store.load_tables(spark, store_root or warehouse_root(spark), *RESULT_TABLES))


def dashboard_for_topics(spark: SparkSession, picked: list[int], detail: int,
                         store_root: str | None = None) -> DataFrame:
    """The volume, spike and detail panels for the topics a user picks, from the stored result tables alone."""
    tables = store.load_tables(spark, store_root or warehouse_root(spark), *RESULT_TABLES)
    return reports.dashboard_for_topics(*tables, picked, detail)

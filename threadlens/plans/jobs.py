"""Jobs over a folder of tables.

Every job takes the session and the folder holding the landed tables
(``submissions.parquet``, ``blocked_authors.parquet`` ...) and returns a
DataFrame. Jobs that store results take a ``store_root`` and default to the
session's warehouse folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.dates import post_date as post_date_expr
from threadlens.functions.text import normalize_text as normalize_expr
from threadlens.functions.text import strip_markup as strip_markup_expr
from threadlens.functions.text import strip_urls as strip_urls_expr
from threadlens.operators import cleaning, features, heavy_terms, timeseries
from threadlens.session import checkpoint_dir, warehouse_root
from threadlens.sources import defects, listings, store
from threadlens.sources.landing import land_submissions as land_records
from threadlens.sources.landing import ingest_posts as ingest_records
from threadlens.sources.landing import read_submissions, read_table

log = logging.getLogger(__name__)


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed submission records."""
    return read_submissions(spark, f"{tables_dir.rstrip('/')}/submissions.parquet")


def _root(spark: SparkSession, store_root: str | None) -> str:
    return store_root or warehouse_root(spark)


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw posts of the dated submission records."""
    return land_records(submissions(spark, tables_dir))[0]


def cleaned_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned posts, computed lazily (nothing stored)."""
    return cleaning.clean_posts(raw_posts(spark, tables_dir), read_table(spark, tables_dir, "blocked_authors"))


def post_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning does with each post id, without the texts."""
    return cleaning.cleaning_outcomes(raw_posts(spark, tables_dir), read_table(spark, tables_dir, "blocked_authors"))


def community_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily volume per community with the trailing baseline and spike flag."""
    kept = post_outcomes(spark, tables_dir).where(F.col("reason") == "kept")
    return timeseries.spike_series_of_counts(timeseries.checkpointed_daily_counts(kept, key="subreddit"),
                                             key="subreddit")


# ---------------------------------------------------------------- text columns

def _per_record(spark: SparkSession, tables_dir: str, expr) -> DataFrame:
    """One row per distinct arrival number; copies share it and every column."""
    records = submissions(spark, tables_dir)
    return records.select("ingest_seq", expr.alias("text")).distinct()


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body lower-cased with web addresses blanked."""
    return _per_record(spark, tables_dir, strip_urls_expr("selftext"))


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body with markdown punctuation and three HTML entities blanked."""
    return _per_record(spark, tables_dir, strip_markup_expr("selftext"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title reduced to lower-case ASCII words."""
    return _per_record(spark, tables_dir, normalize_expr("title"))


def post_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar day of each record."""
    records = submissions(spark, tables_dir)
    return records.select("ingest_seq", post_date_expr("created_utc").alias("post_date")).distinct()


def build_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's topic document: normalised title, a space and the body."""
    records = submissions(spark, tables_dir)
    doc = cleaning.document_expr("title", "selftext")
    return records.select("ingest_seq", doc.alias("document")).distinct()


def drop_short_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of at least 60 characters."""
    return cleaning.drop_short_documents(build_document(spark, tables_dir))


# ---------------------------------------------------------------- cleaning

def dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrived raw row of every post id."""
    return cleaning.dedup_posts(raw_posts(spark, tables_dir))


def drop_bot_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission rows not written by a blocked account."""
    records = submissions(spark, tables_dir)
    blocked = read_table(spark, tables_dir, "blocked_authors")
    kept = cleaning.drop_bot_authors(records, blocked)
    return kept.select("ingest_seq", F.col("id").alias("post_id"), "author")


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts removed by each cleaning rule, kept, and the percentage kept."""
    raw = raw_posts(spark, tables_dir)
    return cleaning.cleaning_report(raw, post_outcomes(spark, tables_dir))


def cleaning_report_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning report per community."""
    raw = raw_posts(spark, tables_dir)
    return cleaning.cleaning_report_by_community(raw, post_outcomes(spark, tables_dir))


def clean_into(run: store.Run, raw: DataFrame, blocked_authors: DataFrame) -> DataFrame:
    """Write the cleaned posts table and log how many posts each rule removed.

    The reason-tagged rows are observed while the cleaned rows are written, so the
    document regexes run once for both the table and the report.
    """
    seen = Observation("cleaning")
    observed = cleaning.tag_cleaning_reason(raw, blocked_authors).observe(
        seen, F.count(F.lit(1)).alias("n_unique"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in cleaning.REASONS])
    posts = run.write("clean_posts", cleaning.kept_posts(observed))
    n_input, m = raw.count(), seen.get
    log.info("cleaning: %s in, %s duplicate, %s bot, %s short, %s kept",
             n_input, n_input - m["n_unique"], m["n_bot"], m["n_short"], m["n_kept"])
    return posts


def clean_posts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Cleaning job: store the cleaned posts table and log the per-rule counts."""
    with store.new_run(spark, _root(spark, store_root)) as run:
        return clean_into(run, raw_posts(spark, tables_dir), read_table(spark, tables_dir, "blocked_authors"))


def require_min_corpus(spark: SparkSession, tables_dir: str, minimum: int = cleaning.MIN_CORPUS) -> DataFrame:
    """Cleaned posts' ids, or an error when fewer than ``minimum`` survive."""
    posts = cleaning.require_min_corpus(cleaned_posts(spark, tables_dir), minimum)
    return posts.select("post_id", "ingest_seq")


# ---------------------------------------------------------------- landing and collection

def ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission record as a raw post row, repeats and undated rows kept."""
    return ingest_records(submissions(spark, tables_dir))


def land_into(run: store.Run, records: DataFrame) -> DataFrame:
    """Write dated records as the raw posts table and undated ones to a quarantine table."""
    raw, quarantine = land_records(records)
    run.write("raw_quarantine", quarantine)
    log.info("landing: %s records quarantined for a null created_utc", run.rows("raw_quarantine"))
    return run.write("raw_posts", raw)


def land_submissions(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Landing job: store raw posts and quarantine; return the stored raw posts."""
    with store.new_run(spark, _root(spark, store_root)) as run:
        return land_into(run, submissions(spark, tables_dir))


def select_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first listing_limit posts of each monitored community."""
    return listings.select_listing(submissions(spark, tables_dir),
                                   read_table(spark, tables_dir, "communities"))


def merge_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot, new and top deliveries merged to one record per post id."""
    merged = listings.merge_listings(*listings.listing_deliveries(submissions(spark, tables_dir)))
    log.info("merge_listings: %s unique posts collected", merged.count())
    return merged


def collect_posts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Collection job: the monitored listings as raw posts, stored as the raw table."""
    communities = read_table(spark, tables_dir, "communities")
    posts = listings.collected_posts(submissions(spark, tables_dir), communities)
    with store.new_run(spark, _root(spark, store_root)) as run:
        stored = run.write("raw_posts", posts)
    log.info("raw posts stored: %s, from %s monitored communities", run.rows("raw_posts"),
             communities.where(F.col("monitored")).count())
    return stored


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts with about 3% of bodies blanked and the first 20 posts re-delivered."""
    return defects.inject_defects(raw_posts(spark, tables_dir))


# ---------------------------------------------------------------- text features

def _tokens(spark: SparkSession, tables_dir: str, posts: DataFrame | None = None) -> DataFrame:
    posts = cleaned_posts(spark, tables_dir) if posts is None else posts
    return features.tokenize(posts, read_table(spark, tables_dir, "stop_words"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every cleaned post."""
    return _tokens(spark, tables_dir)


def ngram_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram and bigram counts of every cleaned post."""
    return features.unpack_terms(features.ngram_terms(_tokens(spark, tables_dir), packed=True))


def term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and corpus frequency of every term."""
    return features.term_stats(_tokens(spark, tables_dir))


def checkpointed_tokens(spark: SparkSession, tables_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """Tokens of every cleaned post, written to the session's shared checkpoint folder.

    Jobs that read the tokens more than once (corpus statistics, then weights)
    read this copy instead of running the cleaning and tokenising again. It holds
    a post's words as one text, which takes a third of the space of a list.
    """
    checkpoint_dir(spark)
    words = _tokens(spark, tables_dir, posts).select("post_id", F.array_join("tokens", " ").alias("words")).checkpoint()
    return words.select("post_id", F.when(F.col("words") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("words", " ")).alias("tokens"))


def vocabulary_and_tokens(spark: SparkSession, tables_dir: str, posts: DataFrame | None = None):
    """The posts' tokens, the modelling vocabulary and the number of posts.

    The tokens (one row per cleaned post, none dropped) are checkpointed once;
    the number of posts is counted from them and used as a literal, and both the
    statistics and the weights count the terms of each post where they lie.
    """
    from threadlens.plans.topics import local_vocabulary

    tokens = checkpointed_tokens(spark, tables_dir, posts)
    n_docs = tokens.count()
    vocab = local_vocabulary(spark, features.build_vocabulary(features.term_stats(tokens), n_docs),
                             features.MAX_FEATURES)
    return tokens, vocab, n_docs


def build_vocabulary(spark: SparkSession, tables_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """The modelling vocabulary, of ``posts`` where a job has cleaned them already."""
    return vocabulary_and_tokens(spark, tables_dir, posts)[1]


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sublinear TF-IDF weights of the cleaned posts."""
    tokens, vocab, n_docs = vocabulary_and_tokens(spark, tables_dir)
    return features.unpack_rows(features.tfidf(tokens, vocab, n_docs))


def approx_heavy_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent terms of the cleaned posts, found without counting every term."""
    return heavy_terms.heavy_terms(checkpointed_tokens(spark, tables_dir))


# ---------------------------------------------------------------- volume and spikes

def community_spike_report(spark: SparkSession, tables_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Community volume job: zero-filled daily volume per community with the
    trailing baseline and spike flag, stored as ``community_volume``."""
    with store.new_run(spark, _root(spark, store_root)) as run:
        stored = run.write("community_volume", community_volume(spark, tables_dir))
    log.info("community spikes: %s spike rows", stored.where("is_spike").count())
    return stored


def approx_community_day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct posts per community and day."""
    return timeseries.approx_daily_volume(submissions(spark, tables_dir))


def save_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store posts, topics and topic_volume by community and return each table's row count.

    They lie in a folder of their own, apart from the tables of the fitted topics.
    """
    tables = {"posts": cleaned_posts(spark, tables_dir), "topics": read_table(spark, tables_dir, "communities"),
              "topic_volume": community_volume(spark, tables_dir)}
    return store.save_tables(tables, community_tables(spark, store_root))


def community_tables(spark: SparkSession, store_root: str | None = None) -> str:
    """The folder of the tables that :func:`save_tables` stores."""
    return _root(spark, store_root) + "/community_tables"


def load_tables(spark: SparkSession, store_root: str | None = None, name: str = "topic_volume") -> DataFrame:
    """One of the tables that :func:`save_tables` has stored, types intact."""
    return store.load_table(spark, community_tables(spark, store_root), name)

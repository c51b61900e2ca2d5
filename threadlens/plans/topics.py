"""Topic model job: TF-IDF of the cleaned posts, NMF topics, labels, assignments."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import alignment, features, nmf, topic_quality

log = logging.getLogger(__name__)


@dataclass
class TopicModel:
    """A fitted topic model and the tables derived from it."""

    vocabulary: DataFrame      # (term_id, term, df, cf)
    matrix: DataFrame          # (post_id, term_ids, weights), checkpointed
    fit: nmf.Fit
    n_documents: int
    n_terms: int
    n_topics: int
    doc_topics: DataFrame      # (post_id, weights) for every post
    assignments: DataFrame     # (post_id, topic_id, topic_weight)
    labels: DataFrame          # (topic_id, top_terms)
    factors: DataFrame         # (topic_id, term_id, weight)


def local_vocabulary(spark: SparkSession, vocabulary: DataFrame, cap: int) -> DataFrame:
    """Materialise the capped vocabulary once, so later joins do not re-run the
    corpus statistics. It has at most ``cap`` rows by construction, so joins
    broadcast it and leave the posts' terms where they are."""
    return F.broadcast(spark.createDataFrame(vocabulary.limit(cap).toArrow(),
                                             "term_id int, term string, df bigint, cf bigint"))


def build_matrix(posts: DataFrame, stop_words: DataFrame,
                 max_features: int = features.MAX_FEATURES, min_df: int = features.MIN_DF,
                 max_df: float = features.MAX_DF):
    """Vocabulary, checkpointed sparse TF-IDF rows and the number of posts.

    Every post gets a row, an empty one when it has no vocabulary term, so the
    fitted model assigns every post without going back to the posts table. The
    posts are cached only while the matrix is built; afterwards everything
    reads the checkpoint.
    """
    spark = posts.sparkSession
    posts = posts.select("post_id", "document").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tokens = features.tokenize(posts, stop_words)
        n_docs = posts.count()
        vocab = local_vocabulary(
            spark, features.build_vocabulary(features.term_stats(tokens), n_docs, min_df, max_df,
                                             max_features), max_features)
        matrix = nmf.prepare_matrix(features.pack_rows(features.tfidf(tokens, vocab, n_docs)))
    finally:
        posts.unpersist()
    return vocab, matrix, n_docs


def fit_topic_model(posts: DataFrame, stop_words: DataFrame, k: int = nmf.N_TOPICS,
                    max_iter: int = nmf.MAX_ITER, tol: float = nmf.TOL,
                    seed: int = nmf.SEED, top_terms: int = nmf.TOP_TERMS) -> TopicModel:
    """TF-IDF, ``k``-topic NMF, ``top_terms``-term labels and one topic per post."""
    spark = posts.sparkSession
    vocab, matrix, n_docs = build_matrix(posts, stop_words)
    n_terms = vocab.count()
    log.info("tf-idf matrix: %s documents x %s terms", n_docs, n_terms)
    fit = nmf.fit_nmf(matrix, n_terms, k, max_iter, tol, seed)
    log.info("nmf: %s topics, %s iterations, error %.4f", k, fit.n_iter,
             fit.trace[-1][1] if fit.trace else float("nan"))
    doc_topics = nmf.document_topics(matrix, fit.h)
    factors = nmf.factor_table(spark, fit.h)
    labels = nmf.topic_top_terms(factors, vocab, top_terms)
    return TopicModel(vocabulary=vocab, matrix=matrix, fit=fit, n_documents=n_docs,
                      n_terms=n_terms, n_topics=k, doc_topics=doc_topics,
                      assignments=nmf.assign_topics(doc_topics), labels=labels,
                      factors=factors)


def continue_topics(model: TopicModel, previous: DataFrame) -> tuple[TopicModel, DataFrame]:
    """``model`` with the ids of the ``previous`` topics that its own continue.

    ``previous`` has ``post_id``, ``topic_id`` and ``topic_weight`` of an earlier model with
    as many topics. No other numbering leaves more posts with the id they had. Also returns
    ``(previous_topic_id, topic_id, post_count)`` for all pairs of ids.
    """
    spark = previous.sparkSession
    weights = model.doc_topics.checkpoint()
    shared = alignment.shared_posts(previous, nmf.assign_topics(weights), model.n_topics)
    if len(shared) != model.n_topics:
        raise ValueError(f"the previous model has {len(shared)} topics, the new one {model.n_topics}")
    order = alignment.best_assignment(shared)
    h, shared = model.fit.h[order], shared[:, order]
    log.info("%s of %s posts keep their topic", np.trace(shared), shared.sum())
    doc_topics = weights.withColumn("weights", F.array(*[F.get("weights", F.lit(topic)) for topic in order]))
    factors = nmf.factor_table(spark, h)
    pairs = [(old, new, int(n)) for (old, new), n in np.ndenumerate(shared)]
    return (replace(model, fit=replace(model.fit, h=h), doc_topics=doc_topics, assignments=nmf.assign_topics(doc_topics),
                    factors=factors, labels=nmf.topic_top_terms(factors, model.vocabulary)),
            spark.createDataFrame(pairs, "previous_topic_id int, topic_id int, post_count bigint"))


def model_table(model: TopicModel) -> DataFrame:
    """The fitted model as a table: a row for each vocabulary term with its weight in every topic."""
    spark = model.vocabulary.sparkSession
    weights = spark.createDataFrame([(j, [float(w) for w in column]) for j, column in enumerate(model.fit.h.T)],
                                    "term_id int, weights array<double>")
    return model.vocabulary.join(weights, "term_id").withColumn("n_documents", F.lit(model.n_documents).cast("long"))


def assign_stored_topics(posts: DataFrame, model: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(post_id, topic_id, topic_weight)`` of ``posts`` under the topics of a :func:`model_table`.

    TF-IDF weights use the model's vocabulary, document frequencies and number of
    documents. Posts without a vocabulary term get topic 0 with weight 0.
    """
    rows = model.orderBy("term_id").collect()  # a vocabulary, so capped when it was built
    if not rows:
        raise ValueError("the stored topic model has no terms")
    tokens = features.tokenize(posts, stop_words)
    packed = features.pack_rows(features.tfidf(tokens, model, rows[0].n_documents))
    return nmf.assign_topics(nmf.document_topics(packed, np.array([r.weights for r in rows]).T))


def stored_labels(model: DataFrame, top_terms: int = nmf.TOP_TERMS) -> DataFrame:
    """``(topic_id, top_terms)`` of a :func:`model_table`."""
    factors = model.select("term_id", F.posexplode("weights").alias("topic_id", "weight")).where("weight > 0")
    return nmf.topic_top_terms(factors, model, top_terms)


def start_table(spark: SparkSession, start: nmf.Start) -> DataFrame:
    """The NNDSVD starting factors as ``(topic_id, singular_value, term_id, weight)``."""
    h = nmf.factor_table(spark, start.h)
    sv = spark.createDataFrame([(i, float(s)) for i, s in enumerate(start.singular_values)],
                               "topic_id int, singular_value double")
    return h.join(F.broadcast(sv), "topic_id").select("topic_id", "singular_value", "term_id", "weight")


def diagnostics(model: TopicModel) -> DataFrame:
    """Size of the fitted factorisation and its reconstruction error."""
    h_cols = nmf.term_topic_columns(model.factors, model.n_topics)
    return nmf.model_diagnostics(model.matrix, model.doc_topics, h_cols, model.n_documents,
                                 model.n_terms, model.n_topics)


def overlap_table(model: TopicModel) -> DataFrame:
    """``(topic_a, topic_b, overlap)`` for all ordered pairs of the model's topics."""
    found = topic_quality.topic_overlap(model.matrix, model.fit.h)
    return model.vocabulary.sparkSession.createDataFrame(
        [(a, b, float(overlap)) for (a, b), overlap in np.ndenumerate(found)], "topic_a int, topic_b int, overlap double")


def singular_values(model: TopicModel) -> np.ndarray:
    return model.fit.start.singular_values if model.fit.start else np.array([])


def compare_topic_counts(posts: DataFrame, stop_words: DataFrame, counts: tuple[int, ...]) -> DataFrame:
    """One row per number of topics: how well a model with that many fits ``posts``.

    ``explained`` is the share of the matrix's squares that the model reproduces,
    ``largest_share`` the share of posts in the largest topic, and ``coherence`` tells
    how often a topic's heaviest terms occur together (higher is better).
    """
    spark = posts.sparkSession
    vocab, matrix, n_docs = build_matrix(posts, stop_words)
    n_terms = vocab.count()
    blocks = nmf.matrix_blocks(matrix).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = [nmf.fit_nmf(blocks, n_terms, k).h for k in counts]
        found = [topic_quality.fit_quality(blocks, h) for h in fits]
        tops = [topic_quality.top_term_ids(h) for h in fits]
        terms = sorted({term for topics in tops for topic in topics for term in topic})
        both = topic_quality.shared_posts(blocks, terms, n_terms)
    finally:
        blocks.unpersist()
    return spark.createDataFrame(
        [(k, q.error, float(q.explained), int((q.posts > 0).sum()), float(q.posts.max() / n_docs),
          topic_quality.coherence(top, terms, both)) for k, q, top in zip(counts, found, tops)],
        "n_topics int, reconstruction_error double, explained double, n_used int, largest_share double, "
        "coherence double")


def bound_fit(posts: DataFrame, stop_words: DataFrame, k: int = nmf.N_TOPICS) -> DataFrame:
    """One row that places the fitted model's error between its start and the best possible.

    No ``k`` topics, not even with negative weights, have less than ``best_error``.
    ``gap_closed`` is the share of the way from the start that the fit has gone, in squares.
    """
    vocab, matrix, n_docs = build_matrix(posts, stop_words)
    n_terms = vocab.count()
    blocks = nmf.matrix_blocks(matrix).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = topic_quality.exact_start(blocks, n_terms, k)
        begun = topic_quality.start_error(blocks, start)
        fitted = topic_quality.fit_quality(blocks, nmf.fit_nmf(blocks, n_terms, k, start=start).h).error
    finally:
        blocks.unpersist()
    best2 = max(start.x_norm2 - float(np.sum(start.singular_values ** 2)), 0.0)
    gap = begun ** 2 - best2
    return posts.sparkSession.createDataFrame(
        [(n_docs, n_terms, float(np.sqrt(best2)), begun, fitted, (begun ** 2 - fitted ** 2) / gap if gap else None)],
        "n_documents bigint, n_terms bigint, best_error double, start_error double, fitted_error double, "
        "gap_closed double")

"""Cleaning: deduplicate, drop blocked authors and short documents, report counts.

Rules run in this order and a raw row counts under the first rule it fails:

1. duplicate: not the one row kept per post id (the one with least ``ingest_seq``),
2. bot: the author is exactly, case-sensitively, a blocked account,
3. short: the normalised document has fewer than ``min_chars`` characters,
4. kept.

Deduplication comes first, so a post whose first copy was written by a bot is
removed entirely even if a later copy has another author.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens import schema
from threadlens.functions.dates import utc_date_of_timestamp
from threadlens.functions.text import normalize_text

MIN_DOC_CHARS = 60
MIN_CORPUS = 50

REASONS = ("bot", "short", "kept")


def dedup_first(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """Keep the first row of each ``key`` under ``order``.

    Planned as a partial ``WindowGroupLimit`` before the shuffle and a final one
    after it, so a key with a huge number of copies is reduced to one row per
    input partition before anything moves.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_posts(raw: DataFrame, key: str = "post_id", order: str = "ingest_seq") -> DataFrame:
    """One row per post id: the first-arrived one (least ``ingest_seq``)."""
    return dedup_first(raw, key, [F.col(order).asc()])


def _blocked_names(blocked_authors: DataFrame) -> DataFrame:
    names = blocked_authors.select(F.col("author").alias("_blocked")).where(
        F.col("_blocked").isNotNull()).distinct()
    return names


def flag_blocked(df: DataFrame, blocked_authors: DataFrame, author: str = "author") -> DataFrame:
    """Add ``_is_bot``: the author equals a blocked name exactly (null is never blocked)."""
    names = _blocked_names(blocked_authors)
    joined = df.join(names, F.col(author) == F.col("_blocked"), "left")
    return joined.withColumn("_is_bot", F.col("_blocked").isNotNull()).drop("_blocked")


def drop_bot_authors(df: DataFrame, blocked_authors: DataFrame, author: str = "author") -> DataFrame:
    """Drop rows whose author is exactly a blocked name; null authors stay.

    A broadcast anti join: a null author never matches, so it is kept, unlike a
    bare ``NOT IN`` which would evaluate to null and drop it.
    """
    names = _blocked_names(blocked_authors)
    return df.join(names, F.col(author) == F.col("_blocked"), "left_anti")


def document_expr(title: str = "title", body: str = "body") -> Column:
    """Normalised ``title + " " + body``, nulls read as empty strings."""
    joined = F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                      F.coalesce(F.col(body), F.lit("")))
    return normalize_text(joined)


def build_document(df: DataFrame, title: str = "title", body: str = "body") -> DataFrame:
    """Add ``document``, the topic-model text of each post."""
    return df.withColumn("document", document_expr(title, body))


def drop_short_documents(df: DataFrame, min_chars: int = MIN_DOC_CHARS,
                         document: str = "document") -> DataFrame:
    """Keep rows whose document has at least ``min_chars`` characters, spaces included."""
    if min_chars < 0:
        raise ValueError("min_chars must be non-negative")
    return df.where(F.length(document) >= min_chars)


def tag_reasons(deduped: DataFrame, blocked_authors: DataFrame,
                min_chars: int = MIN_DOC_CHARS) -> DataFrame:
    """Add ``document``, ``post_date`` and ``reason`` (``bot``, ``short`` or
    ``kept``) to raw posts that already hold one row per post id."""
    if min_chars < 0:
        raise ValueError("min_chars must be non-negative")
    flagged = flag_blocked(deduped, blocked_authors)
    with_doc = flagged.withColumn("document", document_expr())
    reason = (F.when(F.col("_is_bot"), F.lit("bot"))
              .when(F.length("document") < min_chars, F.lit("short"))
              .otherwise(F.lit("kept")))
    return (with_doc
            .withColumn("post_date", utc_date_of_timestamp("created_utc"))
            .withColumn("reason", reason)
            .drop("_is_bot"))


def tag_cleaning_reason(raw: DataFrame, blocked_authors: DataFrame,
                        min_chars: int = MIN_DOC_CHARS) -> DataFrame:
    """Deduplicated raw posts with ``document``, ``post_date`` and ``reason``.

    ``reason`` is ``bot``, ``short`` or ``kept``. Rows removed as duplicates are
    not present; their number is the raw count minus this frame's count.
    The document regexes run once here, so the cleaned posts and the report are
    derived from the same expression.
    """
    return tag_reasons(dedup_posts(raw), blocked_authors, min_chars)


def cleaning_outcomes(raw: DataFrame, blocked_authors: DataFrame,
                      min_chars: int = MIN_DOC_CHARS) -> DataFrame:
    """``(post_id, subreddit, post_date, reason)`` of every post id, without any text.

    For jobs that count posts: documents are measured where the records lie, so only
    their lengths take part in the deduplication's shuffle.
    """
    if min_chars < 0:
        raise ValueError("min_chars must be non-negative")
    narrow = raw.select("post_id", "subreddit", "author", "ingest_seq", F.length(document_expr()).alias("_chars"),
                        utc_date_of_timestamp("created_utc").alias("post_date"))
    reason = F.when(F.col("_is_bot"), "bot").when(F.col("_chars") < min_chars, "short").otherwise("kept")
    return flag_blocked(dedup_posts(narrow), blocked_authors).select(
        "post_id", "subreddit", "post_date", reason.alias("reason"))


def kept_posts(tagged: DataFrame) -> DataFrame:
    """The cleaned posts: raw columns, ``document`` and ``post_date`` of kept rows."""
    return tagged.where(F.col("reason") == "kept").select(*schema.CLEAN_POST_COLUMNS)


def clean_posts(raw: DataFrame, blocked_authors: DataFrame,
                min_chars: int = MIN_DOC_CHARS) -> DataFrame:
    """Apply every cleaning rule and return the cleaned posts."""
    return kept_posts(tag_cleaning_reason(raw, blocked_authors, min_chars))


def _reason_counts() -> list[Column]:
    return [F.count_if(F.col("reason") == r).cast("long").alias(f"n_{r}") for r in REASONS]


def _pct(kept: Column, total: Column) -> Column:
    return F.when(total > 0, F.lit(100.0) * kept / total)


def cleaning_report(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """One row: input, duplicate, bot, short and kept counts and the percentage kept.

    ``tagged`` is the output of :func:`cleaning_outcomes` for ``raw``. The four
    counts sum to the input; the percentage is null on empty input.
    """
    n_input = raw.select(F.count(F.lit(1))).scalar()
    counts = tagged.agg(F.count(F.lit(1)).alias("_n_unique"), *_reason_counts())
    with_input = counts.select(n_input.cast("long").alias("n_input"), "*")
    return with_input.select(
        "n_input",
        (F.col("n_input") - F.col("_n_unique")).cast("long").alias("n_duplicate"),
        "n_bot", "n_short", "n_kept",
        _pct(F.col("n_kept"), F.col("n_input")).alias("pct_kept"),
    )


def cleaning_report_by_community(raw: DataFrame, tagged: DataFrame,
                                 key: str = "subreddit") -> DataFrame:
    """The cleaning report per community, so a rule suddenly removing most of one
    source's posts shows up. Counts per community sum to the overall report."""
    inputs = raw.groupBy(key).agg(F.count(F.lit(1)).alias("n_input"))
    tags = tagged.groupBy(key).agg(F.count(F.lit(1)).alias("_n_unique"), *_reason_counts())
    joined = inputs.join(tags, key, "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        key,
        F.col("n_input").cast("long").alias("n_input"),
        (F.col("n_input") - F.coalesce("_n_unique", zero)).cast("long").alias("n_duplicate"),
        *[F.coalesce(f"n_{r}", zero).alias(f"n_{r}") for r in REASONS],
        _pct(F.coalesce("n_kept", zero), F.col("n_input")).alias("pct_kept"),
    )


def require_min_corpus(posts: DataFrame, minimum: int = MIN_CORPUS) -> DataFrame:
    """Stop the run when fewer than ``minimum`` posts survive cleaning.

    Counts at most ``minimum`` rows, so on a large corpus the check stops early.
    Returns the input unchanged when it passes.
    """
    if minimum < 0:
        raise ValueError("minimum must be non-negative")
    n = posts.limit(minimum).count()
    if n < minimum:
        raise RuntimeError(f"only {n} posts survived cleaning; at least {minimum} are needed to model")
    return posts

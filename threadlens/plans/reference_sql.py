"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs.py`` return.

The tables are registered as views under their names (``submissions``,
``blocked_authors``, ``stop_words``, ``communities``). The tests run each
statement in DuckDB and compare it with the Spark job. Where DuckDB's
functions differ from Spark's, the SQL spells out the Spark meaning: DuckDB
lower-cases U+0130 to a plain ``i`` while Spark (and full Unicode lower-casing)
gives ``i`` plus U+0307, so the SQL replaces it first.
"""

# Unicode white space as Python's str.split sees it, for "http\S+" style runs.
_NOT_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"
_URL = rf"http{_NOT_SPACE}+|www\.{_NOT_SPACE}+"
_MARKUP = r"[*_~`>#\[\]()]|&amp;|&gt;|&lt;"


def _lower(x: str) -> str:
    return f"lower(replace({x}, chr(304), 'i' || chr(775)))"


def strip_urls_expr(x: str) -> str:
    return f"regexp_replace({_lower(x)}, '{_URL}', ' ', 'g')"


def strip_markup_expr(x: str) -> str:
    return f"regexp_replace({x}, '{_MARKUP}', ' ', 'g')"


def normalize_expr(x: str) -> str:
    return f"trim(regexp_replace({strip_markup_expr(strip_urls_expr(x))}, '[^a-z]+', ' ', 'g'))"


def document_expr(title: str, body: str) -> str:
    return normalize_expr(f"(coalesce({title}, '') || ' ' || coalesce({body}, ''))")


POST_DATE_EXPR = "(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER))"

# Raw posts, deduplicated posts with reasons, and cleaned posts.
CLEANING_CTES = f"""
raw AS (
  SELECT id AS post_id, subreddit, title, coalesce(selftext, '') AS body,
         coalesce(author, '[deleted]') AS author, score, num_comments,
         make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_utc,
         ingest_seq, {POST_DATE_EXPR} AS post_date
  FROM submissions WHERE created_utc IS NOT NULL),
deduped AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingest_seq) = 1),
tagged AS (
  SELECT d.*, {document_expr('d.title', 'd.body')} AS document,
         CASE WHEN d.author IN (SELECT author FROM blocked_authors WHERE author IS NOT NULL) THEN 'bot'
              WHEN length({document_expr('d.title', 'd.body')}) < 60 THEN 'short'
              ELSE 'kept' END AS reason
  FROM deduped d),
clean AS (
  SELECT post_id, subreddit, title, body, author, score, num_comments, created_utc,
         ingest_seq, document, post_date
  FROM tagged WHERE reason = 'kept')"""

FEATURE_CTES = CLEANING_CTES + """,
sw AS (SELECT list(word) AS words FROM stop_words WHERE word IS NOT NULL),
toks AS (
  SELECT c.post_id,
         list_filter(string_split(c.document, ' '),
                     lambda w: length(w) >= 2 AND NOT list_contains(sw.words, w)) AS tokens
  FROM clean c, sw),
terms AS (
  SELECT post_id, unnest(list_concat(tokens,
           list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS term
  FROM toks),
tf AS (SELECT post_id, term, CAST(count(*) AS BIGINT) AS tf FROM terms GROUP BY post_id, term),
stats AS (SELECT term, CAST(count(*) AS BIGINT) AS df, CAST(sum(tf) AS BIGINT) AS cf FROM tf GROUP BY term),
n_docs AS (SELECT count(*) AS n FROM clean),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, term, df, cf
  FROM (SELECT s.* FROM stats s, n_docs WHERE s.df >= 3 AND s.df <= 0.85 * n_docs.n
        ORDER BY s.cf DESC, s.term LIMIT 5000)),
raw_w AS (
  SELECT tf.post_id, v.term_id,
         (1 + ln(tf.tf)) * (ln((1 + n_docs.n) / (1 + v.df)) + 1) AS w
  FROM tf JOIN vocab v USING (term), n_docs),
tfidf AS (
  SELECT post_id, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY post_id)) AS weight FROM raw_w)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


_PER_RECORD = "SELECT DISTINCT ingest_seq, {expr} AS {name} FROM submissions"

STRIP_URLS_SQL = _PER_RECORD.format(expr=strip_urls_expr("selftext"), name="text")
STRIP_MARKUP_SQL = _PER_RECORD.format(expr=strip_markup_expr("selftext"), name="text")
NORMALIZE_TEXT_SQL = _PER_RECORD.format(expr=normalize_expr("title"), name="text")
BUILD_DOCUMENT_SQL = _PER_RECORD.format(expr=document_expr("title", "selftext"), name="document")
DROP_SHORT_DOCUMENTS_SQL = (f"SELECT * FROM ({BUILD_DOCUMENT_SQL}) WHERE length(document) >= 60")
POST_DATE_SQL = f"SELECT DISTINCT ingest_seq, {POST_DATE_EXPR} AS post_date FROM submissions"

INGEST_POSTS_SQL = """
SELECT id AS post_id, subreddit, title, coalesce(selftext, '') AS body,
       coalesce(author, '[deleted]') AS author, score, num_comments,
       CASE WHEN created_utc IS NULL THEN NULL
            ELSE make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) END AS created_utc,
       ingest_seq
FROM submissions"""

LAND_SUBMISSIONS_SQL = INGEST_POSTS_SQL + "\nWHERE created_utc IS NOT NULL"

_RAW_COLS = "post_id, subreddit, title, body, author, score, num_comments, created_utc, ingest_seq"

DEDUP_POSTS_SQL = _with(CLEANING_CTES, f"SELECT {_RAW_COLS} FROM deduped")

DROP_BOT_AUTHORS_SQL = """
SELECT ingest_seq, id AS post_id, author FROM submissions
WHERE author IS NULL OR author NOT IN (SELECT author FROM blocked_authors WHERE author IS NOT NULL)"""

CLEAN_POSTS_SQL = _with(CLEANING_CTES, "SELECT * FROM clean")

REQUIRE_MIN_CORPUS_SQL = _with(CLEANING_CTES, "SELECT post_id, ingest_seq FROM clean")

CLEANING_REPORT_SQL = _with(CLEANING_CTES, """
SELECT CAST(i.n AS BIGINT) AS n_input, CAST(i.n - t.n_unique AS BIGINT) AS n_duplicate,
       t.n_bot, t.n_short, t.n_kept,
       CASE WHEN i.n > 0 THEN 100.0 * t.n_kept / i.n END AS pct_kept
FROM (SELECT count(*) AS n FROM raw) i,
     (SELECT count(*) AS n_unique,
             CAST(count(*) FILTER (WHERE reason = 'bot') AS BIGINT) AS n_bot,
             CAST(count(*) FILTER (WHERE reason = 'short') AS BIGINT) AS n_short,
             CAST(count(*) FILTER (WHERE reason = 'kept') AS BIGINT) AS n_kept FROM tagged) t""")

CLEANING_REPORT_BY_COMMUNITY_SQL = _with(CLEANING_CTES, """
SELECT i.subreddit, CAST(i.n AS BIGINT) AS n_input,
       CAST(i.n - coalesce(t.n_unique, 0) AS BIGINT) AS n_duplicate,
       CAST(coalesce(t.n_bot, 0) AS BIGINT) AS n_bot, CAST(coalesce(t.n_short, 0) AS BIGINT) AS n_short,
       CAST(coalesce(t.n_kept, 0) AS BIGINT) AS n_kept,
       100.0 * coalesce(t.n_kept, 0) / i.n AS pct_kept
FROM (SELECT subreddit, count(*) AS n FROM raw GROUP BY subreddit) i
LEFT JOIN (SELECT subreddit, count(*) AS n_unique,
                  count(*) FILTER (WHERE reason = 'bot') AS n_bot,
                  count(*) FILTER (WHERE reason = 'short') AS n_short,
                  count(*) FILTER (WHERE reason = 'kept') AS n_kept
           FROM tagged GROUP BY subreddit) t USING (subreddit)""")

_FIRST_RECORDS = """
first_rec AS (SELECT * EXCLUDE (rn) FROM (
                SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq) AS rn FROM submissions)
              WHERE rn = 1),
listed AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY sort_key ASC NULLS LAST, id ASC) AS listing_rank
  FROM (SELECT f.* EXCLUDE (listing_rank), c.listing_limit,
               CASE c.listing_sort WHEN 'hot' THEN CAST(f.ingest_seq AS DOUBLE)
                                   WHEN 'new' THEN -f.created_utc
                                   WHEN 'top' THEN -CAST(f.score AS DOUBLE) END AS sort_key
        FROM first_rec f JOIN communities c ON c.subreddit = f.subreddit AND c.monitored))"""

SELECT_LISTING_SQL = f"""WITH {_FIRST_RECORDS}
SELECT subreddit, id AS post_id, CAST(listing_rank AS INTEGER) AS listing_rank, title, selftext,
       author, score, num_comments, created_utc, ingest_seq
FROM listed WHERE listing_rank <= listing_limit"""

COLLECT_POSTS_SQL = f"""WITH {_FIRST_RECORDS}
SELECT id AS post_id, subreddit, title, coalesce(selftext, '') AS body,
       coalesce(author, '[deleted]') AS author, score, num_comments,
       CASE WHEN created_utc IS NULL THEN NULL
            ELSE make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) END AS created_utc,
       ingest_seq
FROM listed WHERE listing_rank <= listing_limit"""

MERGE_LISTINGS_SQL = """
SELECT id AS post_id, subreddit, listing, fetched_at, score, num_comments, ingest_seq
FROM submissions WHERE listing IN ('hot', 'new', 'top')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, ingest_seq) = 1"""

TOKENIZE_SQL = _with(FEATURE_CTES, "SELECT post_id, tokens FROM toks")
NGRAM_TERMS_SQL = _with(FEATURE_CTES, "SELECT post_id, term, tf FROM tf")
TERM_STATS_SQL = _with(FEATURE_CTES, "SELECT term, df, cf FROM stats")
BUILD_VOCABULARY_SQL = _with(FEATURE_CTES, "SELECT term_id, term, df, cf FROM vocab")
TFIDF_SQL = _with(FEATURE_CTES, "SELECT post_id, term_id, weight FROM tfidf")
APPROX_HEAVY_TERMS_SQL = _with(FEATURE_CTES, """
SELECT term, cf AS cf_estimate FROM stats
WHERE cf >= 0.001 * (SELECT sum(cf) FROM stats)""")

APPROX_COMMUNITY_DAY_VOLUME_SQL = f"""
SELECT subreddit, {POST_DATE_EXPR} AS post_date, CAST(count(DISTINCT id) AS BIGINT) AS post_count_estimate
FROM submissions WHERE created_utc IS NOT NULL GROUP BY 1, 2"""


def spike_series_sql(source: str, key: str) -> str:
    """Zero-filled daily volume with trailing baseline, z-score and exact spike test.

    ``source`` is a query returning (``key``, post_date) rows, one per post.
    """
    return f"""
src AS ({source}),
counts AS (SELECT {key}, post_date, count(*) AS n FROM src GROUP BY 1, 2),
days AS (SELECT unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY))::DATE AS post_date
         FROM counts),
grid AS (SELECT k.{key}, d.post_date FROM (SELECT DISTINCT {key} FROM counts) k, days d),
vol AS (SELECT g.{key}, g.post_date, CAST(coalesce(c.n, 0) AS BIGINT) AS post_count
        FROM grid g LEFT JOIN counts c USING ({key}, post_date)),
win AS (
  SELECT *, count(post_count) OVER w AS n, sum(post_count) OVER w AS s,
         sum(CAST(post_count AS HUGEINT) * post_count) OVER w AS q,
         avg(post_count) OVER w AS m, stddev_samp(post_count) OVER w AS sd
  FROM vol WINDOW w AS (PARTITION BY {key} ORDER BY post_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
spikes AS (
  SELECT {key}, post_date, post_count,
         CASE WHEN n >= 3 THEN m END AS rolling_mean,
         CASE WHEN n >= 3 THEN sd END AS rolling_std,
         CASE WHEN n >= 3 AND sd > 0 THEN (post_count - m) / sd END AS zscore,
         coalesce(n >= 3 AND (n * q - s * s) > 0 AND (n * post_count - s) > 0
                  AND CAST(n * post_count - s AS HUGEINT) * (n * post_count - s) * (n - 1)
                      > 4 * n * (n * q - s * s), false) AS is_spike
  FROM win)"""


COMMUNITY_SPIKE_REPORT_SQL = "WITH " + CLEANING_CTES + "," + spike_series_sql(
    "SELECT subreddit, post_date FROM clean", "subreddit") + "\nSELECT * FROM spikes"

SAVE_TABLES_SQL = "WITH " + CLEANING_CTES + "," + spike_series_sql(
    "SELECT subreddit, post_date FROM clean", "subreddit") + """
SELECT 'posts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'topics', CAST(count(*) AS BIGINT) FROM communities
UNION ALL SELECT 'topic_volume', CAST(count(*) AS BIGINT) FROM spikes"""

REFERENCE_SQL = {
    "strip_urls": STRIP_URLS_SQL,
    "strip_markup": STRIP_MARKUP_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "build_document": BUILD_DOCUMENT_SQL,
    "drop_short_documents": DROP_SHORT_DOCUMENTS_SQL,
    "post_date": POST_DATE_SQL,
    "ingest_posts": INGEST_POSTS_SQL,
    "land_submissions": LAND_SUBMISSIONS_SQL,
    "dedup_posts": DEDUP_POSTS_SQL,
    "drop_bot_authors": DROP_BOT_AUTHORS_SQL,
    "clean_posts": CLEAN_POSTS_SQL,
    "require_min_corpus": REQUIRE_MIN_CORPUS_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "cleaning_report_by_community": CLEANING_REPORT_BY_COMMUNITY_SQL,
    "select_listing": SELECT_LISTING_SQL,
    "collect_posts": COLLECT_POSTS_SQL,
    "merge_listings": MERGE_LISTINGS_SQL,
    "tokenize": TOKENIZE_SQL,
    "ngram_terms": NGRAM_TERMS_SQL,
    "term_stats": TERM_STATS_SQL,
    "build_vocabulary": BUILD_VOCABULARY_SQL,
    "tfidf": TFIDF_SQL,
    "approx_heavy_terms": APPROX_HEAVY_TERMS_SQL,
    "approx_community_day_volume": APPROX_COMMUNITY_DAY_VOLUME_SQL,
    "community_spike_report": COMMUNITY_SPIKE_REPORT_SQL,
    "save_tables": SAVE_TABLES_SQL,
}

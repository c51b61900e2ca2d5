"""Reference SQL (DuckDB dialect) stating what the jobs in ``insights.py`` return.

The statements follow the definitions, not the jobs' ways: the search scores every post,
and the back-test computes a whole report for each day.
"""

from threadlens.plans.insights import EXAMPLE_QUERIES
from threadlens.plans.reference_sql import (CLEANING_CTES, FEATURE_CTES, POST_DATE_EXPR, document_expr, normalize_expr,
                                            spike_series_sql)

_QUERIES = ", ".join(f"({number}, '{text}')" for number, text in EXAMPLE_QUERIES.items())

POST_SEARCH_SQL = f"""WITH {FEATURE_CTES},
wanted AS (
  SELECT DISTINCT query_no, unnest(list_filter(string_split({normalize_expr('text')}, ' '),
                                               lambda w: length(w) >= 2 AND NOT list_contains(sw.words, w))) AS word
  FROM (VALUES {_QUERIES}) q(query_no, text), sw),
words AS (SELECT post_id, len(tokens) AS size, unnest(tokens) AS word FROM toks),
counts AS (SELECT post_id, size, word, count(*) AS tf FROM words GROUP BY ALL),
held AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
totals AS (SELECT count(*) AS n, avg(len(tokens)) AS mean FROM toks),
scores AS (
  SELECT query_no, post_id,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS relevance
  FROM wanted JOIN counts USING (word) JOIN held USING (word), totals GROUP BY ALL)
SELECT query_no, CAST(row_number() OVER (PARTITION BY query_no ORDER BY relevance DESC, post_id) AS INTEGER) AS rank,
       post_id, relevance
FROM scores QUALIFY rank <= 20"""

AUTHOR_SESSIONS_SQL = f"""WITH {CLEANING_CTES},
known AS (
  SELECT author, subreddit, created_utc, post_id,
         created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc, post_id) AS pause
  FROM deduped WHERE author <> '[deleted]'),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause >= INTERVAL 6 HOUR)
            OVER (PARTITION BY author ORDER BY created_utc, post_id) AS stretch FROM known)
SELECT author, min(created_utc) AS started_at, max(created_utc) AS ended_at, count(*) AS n_posts,
       count(DISTINCT subreddit) AS n_communities
FROM numbered GROUP BY author, stretch"""


def _strength(a: str, b: str, n: str, m: str) -> str:
    share = f"(({a} + {b}) / ({n} + {m}))"
    parts = [(a, f"{n} * {share}"), (b, f"{m} * {share}"), (f"({n} - {a})", f"({n} * (1 - {share}))"),
             (f"({m} - {b})", f"({m} * (1 - {share}))")]
    return "2 * (" + " + ".join(f"CASE WHEN {o} > 0 THEN {o} * ln({o} / ({e})) ELSE 0 END" for o, e in parts) + ")"


# is_emerging is left out: it needs the normal distribution
EMERGING_TERMS_SQL = f"""WITH {FEATURE_CTES},
aged AS (SELECT post_id, (SELECT max(post_date) FROM clean) - post_date AS age FROM clean),
sizes AS (SELECT count(*) FILTER (WHERE age < 7) AS n, count(*) FILTER (WHERE age BETWEEN 7 AND 34) AS m FROM aged),
found AS (
  SELECT term, count(*) FILTER (WHERE age < 7) AS a, count(*) FILTER (WHERE age >= 7) AS b
  FROM tf JOIN aged USING (post_id) WHERE age < 35 GROUP BY term HAVING count(*) >= 3)
SELECT term, a AS new_posts, b AS earlier_posts, round({_strength('a', 'b', 'n', 'm')}, 4) AS strength FROM found, sizes"""

EXPLAIN_SPIKES_SQL = f"""WITH {FEATURE_CTES},{spike_series_sql("SELECT subreddit, post_date FROM clean", "subreddit")},
near AS (
  SELECT s.subreddit, s.post_date AS day, c.post_date = s.post_date AS own, c.post_id, c.score
  FROM spikes s JOIN clean c ON c.subreddit = s.subreddit AND c.post_date BETWEEN s.post_date - 7 AND s.post_date
  WHERE s.is_spike),
sizes AS (SELECT subreddit, day, count(*) FILTER (WHERE own) AS n, count(*) FILTER (WHERE NOT own) AS m,
                 first(post_id ORDER BY score DESC, post_id) FILTER (WHERE own) AS top_post_id FROM near GROUP BY ALL),
found AS (SELECT subreddit, day, term, count(*) FILTER (WHERE own) AS a, count(*) FILTER (WHERE NOT own) AS b
          FROM near JOIN tf USING (post_id) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit, day ORDER BY {_strength('a', 'b', 'n', 'm')} DESC, term) AS place
  FROM found JOIN sizes USING (subreddit, day) WHERE a >= 3 AND a * m > b * n),
best AS (SELECT subreddit, day, list(term ORDER BY place) AS terms FROM ranked WHERE place <= 5 GROUP BY ALL)
SELECT s.subreddit, s.post_date, s.post_count, s.zscore, coalesce(b.terms, []) AS terms, z.top_post_id
FROM spikes s JOIN sizes z ON z.subreddit = s.subreddit AND z.day = s.post_date
LEFT JOIN best b ON b.subreddit = s.subreddit AND b.day = s.post_date WHERE s.is_spike"""

SPIKE_BACKTEST_SQL = f"""WITH {CLEANING_CTES},{spike_series_sql("SELECT subreddit, post_date FROM clean", "subreddit")},
records AS (
  SELECT id, subreddit, ingest_seq, fetched_at, {POST_DATE_EXPR} AS post_date,
         coalesce(author, '[deleted]') NOT IN (SELECT author FROM blocked_authors)
           AND length({document_expr('title', 'selftext')}) >= 60 AS kept
  FROM submissions WHERE created_utc IS NOT NULL),
known AS (
  SELECT d.post_date AS day, r.* FROM days d JOIN records r ON r.fetched_at < d.post_date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.post_date, r.id ORDER BY r.ingest_seq) = 1),
daily AS (SELECT day, subreddit, post_date, count(*) AS n FROM known WHERE kept GROUP BY ALL),
spans AS (SELECT day, min(post_date) AS lo, max(post_date) AS hi FROM daily GROUP BY day),
cells AS (SELECT k.day, k.subreddit, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS post_date
          FROM (SELECT DISTINCT day, subreddit FROM daily) k JOIN spans USING (day)),
series AS (SELECT day, subreddit, post_date, coalesce(n, 0) AS x FROM cells LEFT JOIN daily USING (day, subreddit, post_date)),
sums AS (SELECT *, count(x) OVER w AS c, sum(x) OVER w AS s, sum(x * x) OVER w AS q FROM series
         WINDOW w AS (PARTITION BY day, subreddit ORDER BY post_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
alerts AS (SELECT subreddit, day, x, coalesce(c >= 3 AND c * q > s * s AND c * x > s
                  AND (c * x - s) * (c * x - s) * (c - 1) > 4 * c * (c * q - s * s), false) AS spike
           FROM sums WHERE post_date = day)
SELECT s.subreddit, s.post_date, s.post_count, s.is_spike, CAST(coalesce(a.x, 0) AS BIGINT) AS known_count,
       coalesce(a.spike, false) AS was_spike
FROM spikes s LEFT JOIN alerts a ON a.subreddit = s.subreddit AND a.day = s.post_date"""

# exact counts; the job's are estimates
COMMUNITY_OVERLAP_SQL = f"""WITH {CLEANING_CTES},
authors AS (
  SELECT DISTINCT unnest([strftime(post_date, '%Y-%m'), 'all']) AS period, subreddit, author FROM tagged
  WHERE reason <> 'bot' AND author <> '[deleted]'),
sizes AS (SELECT period, subreddit, count(*) AS n FROM authors GROUP BY ALL),
both_ AS (SELECT a.period, a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS n
          FROM authors a JOIN authors b ON a.period = b.period AND a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL)
SELECT a.period, a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, a.n + b.n - coalesce(x.n, 0) AS n_either,
       coalesce(x.n, 0) AS n_both
FROM sizes a JOIN sizes b ON a.period = b.period AND a.subreddit < b.subreddit
LEFT JOIN both_ x ON x.period = a.period AND x.subreddit_a = a.subreddit AND x.subreddit_b = b.subreddit"""

# the scores themselves, from which exact ranks follow; the job's percentiles are estimates
COMMUNITY_SCORES_SQL = f"""WITH {CLEANING_CTES}
SELECT unnest([strftime(created_utc, '%Y-%m'), 'all']) AS period, subreddit, score FROM deduped"""

INSIGHTS_SQL = {
    "post_search": POST_SEARCH_SQL,
    "author_sessions": AUTHOR_SESSIONS_SQL,
    "explain_spikes": EXPLAIN_SPIKES_SQL,
    "spike_backtest": SPIKE_BACKTEST_SQL,
}

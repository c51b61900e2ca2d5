"""Text search over posts: an inverted index and BM25 ranking.

The index is three tables. ``postings`` has a row for each post and word, sorted by word,
so that a search reads only the row groups of its own words. ``words`` keeps each word's
number of posts, its best value in any post and the value that ``BEST`` posts reach.
``totals`` is one row about the corpus.

The value that ``BEST`` posts reach is a score that a result must have at least. Words
whose best values together stay below it cannot bring a post into the result: posts with
no other word are left out before anything is added up. Results are those of a full scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.text import normalize_text
from threadlens.operators import features

BEST = 20
SATURATION = 1.2
LENGTH_SHARE = 0.75
DIGITS = 6
_ROUNDING = 1e-5  # far above the error that rounding a score can make


def build_index(tokens: DataFrame, best: int = BEST) -> dict[str, DataFrame]:
    """The index tables of ``(post_id, tokens)``, which should be stored: they are read three times.

    A search finds up to ``best`` posts. Postings are dealt by word and post, so a word
    that a third of all posts have is spread over many tasks.
    """
    size = F.size("tokens")
    totals = tokens.agg(F.count(F.lit(1)).alias("n_posts"), F.coalesce(F.avg(size), F.lit(0.0)).alias("mean_tokens"))
    counts = (tokens.select("post_id", size.alias("n_tokens"), F.explode("tokens").alias("word"))
              .groupBy("word", "post_id", "n_tokens").agg(F.count(F.lit(1)).alias("tf")))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("n_tokens") / F.col("mean_tokens"))
    valued = counts.crossJoin(F.broadcast(totals)).select(
        "word", "post_id", ((SATURATION + 1) * F.col("tf") / (F.col("tf") + damping)).alias("value"))
    postings = valued.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id")
    rank = Window.partitionBy("word").orderBy(F.desc("value"))
    reached = (valued.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= best)
               .groupBy("word").agg(F.max("value").alias("best_value"),
                                    F.max(F.when(F.col("_rank") == best, F.col("value"))).alias("reached_value")))
    words = valued.groupBy("word").agg(F.count(F.lit(1)).alias("df")).join(reached, "word")
    return {"search_postings": postings, "search_words": words.repartitionByRange("word").sortWithinPartitions("word"),
            "search_totals": totals}


def query_words(spark: SparkSession, queries: dict[int, str], stop_words: DataFrame) -> DataFrame:
    """``(query_no, word)``: each query's different words, made like a post's tokens."""
    texts = spark.createDataFrame(list(queries.items()), "query_no int, text string")
    documents = texts.select("query_no", normalize_text("text").alias("document"))
    return (features.tokenize(documents, stop_words, "query_no")
            .select("query_no", F.explode("tokens").alias("word")).distinct())


def search_posts(wanted: DataFrame, postings: DataFrame, words: DataFrame, totals: DataFrame,
                 best: int = BEST) -> DataFrame:
    """``(query_no, rank, post_id, relevance)``: the ``best`` posts for each query of ``wanted``.

    ``wanted`` comes from :func:`query_words`: a handful of rows. ``best`` is at most the
    number that the index was built for. Equal relevances go by ascending post id.
    """
    listed = sorted({r.word for r in wanted.select("word").distinct().collect()})
    n, df = F.col("n_posts"), F.col("df")
    weighed = (words.where(F.col("word").isin(listed)).join(F.broadcast(wanted), "word").crossJoin(F.broadcast(totals))
               .withColumn("idf", F.log(1 + (n - df + 0.5) / (df + 0.5))))
    query = Window.partitionBy("query_no")
    weakest_first = query.orderBy(F.col("idf") * F.col("best_value"), "word")
    needed = F.coalesce(F.max(F.col("idf") * F.col("reached_value")).over(query), F.lit(0.0))
    together = F.sum(F.col("idf") * F.col("best_value")).over(weakest_first)
    terms = F.broadcast(weighed.select("query_no", "word", "idf", (together >= needed - _ROUNDING).alias("decides")))
    parts = (postings.where(F.col("word").isin(listed)).join(terms, "word")
             .select("query_no", "post_id", "word", "decides", (F.col("idf") * F.col("value")).alias("part")))
    scored = (parts.groupBy("query_no", "post_id").agg(
        F.bool_or("decides").alias("decides"), F.round(F.sum("part"), DIGITS).alias("relevance")).where("decides"))
    order = query.orderBy(F.desc("relevance"), F.col("post_id").asc())
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_no", "rank", "post_id", "relevance"))

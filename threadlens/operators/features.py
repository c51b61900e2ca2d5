"""Text features for the topic model: tokens, n-gram counts, vocabulary, TF-IDF.

Cleaned posts have one row each, so their terms are counted and weighted post by post
where the tokens lie, in Arrow batches: no shuffle, and no memory beyond a batch. Only the
corpus statistics per term shuffle, and their map-side combine collapses a hot term before
it moves. Everything else is built-in Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


MIN_DF = 3
MAX_DF = 0.85
MAX_FEATURES = 5_000
LITERAL_STOP_WORDS = 100_000  # beyond these, stop words are joined instead


def tokens_expr(document: Column, stop_words: list[str]) -> Column:
    """Words of two or more letters of a normalised document, stop words removed.

    The stop-word test becomes a hash-set lookup (``InSet``) inside the filter.
    """
    words = F.split(document, " ")

    def keep(w: Column) -> Column:
        long_enough = F.length(w) >= 2
        return long_enough & ~w.isin(stop_words) if stop_words else long_enough

    return F.filter(words, keep)


def tokenize(posts: DataFrame, stop_words: DataFrame, id_col: str = "post_id",
             document: str = "document", literal_words: int = LITERAL_STOP_WORDS) -> DataFrame:
    """``(post_id, tokens)``: order and repeats kept; no words gives an empty list.

    Up to ``literal_words`` stop words are tested in place; a larger table is joined
    with the words, which gives the same tokens.
    """
    stops = stop_words.select(F.col("word").alias("_word")).where(F.col("_word").isNotNull()).distinct()
    listed = [r[0] for r in stops.limit(literal_words + 1).collect()]
    text = F.coalesce(F.col(document), F.lit(""))
    if len(listed) <= literal_words:
        return posts.select(id_col, tokens_expr(text, sorted(listed)).alias("tokens"))
    words = (posts.select(id_col, F.monotonically_increasing_id().alias("_row"), tokens_expr(text, []).alias("_all"))
             .select(id_col, "_row", F.posexplode_outer("_all").alias("_at", "_token")))
    kept = F.when(F.col("_word").isNull() & F.col("_token").isNotNull(), F.struct("_at", "_token"))
    return (words.join(stops, F.col("_token") == F.col("_word"), "left").groupBy(id_col, "_row")
            .agg(F.array_sort(F.collect_list(kept)).alias("_kept"))
            .select(id_col, F.col("_kept._token").alias("tokens")))


def ngrams_expr(tokens: Column) -> Column:
    """Unigrams followed by bigrams of adjacent tokens joined by one space.

    Bigrams are formed after stop-word removal, so they can span a removed word.
    Safe for zero and one token.
    """
    n_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    firsts = F.slice(tokens, 1, n_pairs)
    seconds = F.slice(tokens, 2, n_pairs)
    bigrams = F.zip_with(firsts, seconds, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, bigrams)


def ngram_terms(tokens: DataFrame, id_col: str = "post_id", packed: bool = False) -> DataFrame:
    """``(post_id, term, tf)``: each post's distinct terms and their counts.

    Rows with the same post id count as one post. Where every post has one row, as after
    cleaning, ``packed`` is the cheaper way: it counts each row's terms where they lie and
    gives one row for each, ``(post_id, terms, tfs)``, also for those without terms.
    """
    if packed:
        return _packed_terms(tokens, id_col)
    terms = tokens.select(id_col, F.explode(ngrams_expr(F.col("tokens"))).alias("term"))
    return terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("long").alias("tf"))


def _lists(rows: np.ndarray, n: int, *values: pa.Array) -> list[pa.Array]:
    """``values`` as lists, one for each of ``n`` rows; ``rows`` holds each value's row, ascending."""
    offsets = np.zeros(n + 1, np.int32)
    np.cumsum(np.bincount(rows, minlength=n), out=offsets[1:])
    return [pa.ListArray.from_arrays(pa.array(offsets), v) for v in values]


def _count_terms(tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row, place and count of each row's distinct terms; a place points into the last array, the terms.

    Words and pairs of words are counted as numbers, so each term becomes a text only once.
    """
    words = pc.list_flatten(tokens).dictionary_encode()
    known, size = words.dictionary, max(len(words.dictionary), 1)
    word, row = words.indices.to_numpy().astype(np.int64), pc.list_parent_indices(tokens).to_numpy().astype(np.int64)
    pair = row[1:] == row[:-1]
    terms = pa.array(np.concatenate([word, (word[:-1][pair] + 1) * size + word[1:][pair]])).dictionary_encode()
    first, last = np.divmod(terms.dictionary.to_numpy(), size)
    n_terms = max(len(first), 1)
    found, counts = np.unique(np.concatenate([row, row[:-1][pair]]) * n_terms + terms.indices.to_numpy(),
                              return_counts=True)
    texts = known.take(pa.array(last))
    pairs = pc.binary_join_element_wise(known.take(pa.array(np.maximum(first - 1, 0))), texts, " ")
    return *np.divmod(found, n_terms), counts, pc.if_else(pa.array(first == 0), texts, pairs)


def _terms_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """What :func:`_count_terms` gives, of a batch of tokens or of packed counts."""
    if "tokens" in batch.schema.names:
        return _count_terms(batch.column("tokens"))
    terms = pc.list_flatten(batch.column("terms"))
    return (pc.list_parent_indices(batch.column("terms")).to_numpy(), np.arange(len(terms)),
            pc.list_flatten(batch.column("tfs")).to_numpy(), terms)


def _term_columns(df: DataFrame) -> list[str]:
    """The columns that hold the terms of one post in each row; none if ``df`` has a row for each term."""
    return next((names for names in (["tokens"], ["terms", "tfs"]) if set(names) <= set(df.columns)), [])


def _packed_terms(tokens: DataFrame, id_col: str) -> DataFrame:
    def count(batches):
        for batch in batches:
            rows, places, tfs, terms = _terms_of(batch)
            packed = _lists(rows, batch.num_rows, terms.take(pa.array(places)), pa.array(tfs))
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], names=[id_col, "terms", "tfs"])

    schema = T.StructType([tokens.schema[id_col], T.StructField("terms", T.ArrayType(T.StringType())),
                           T.StructField("tfs", T.ArrayType(T.LongType()))])
    return tokens.select(id_col, "tokens").mapInArrow(count, schema)


def unpack_terms(counts: DataFrame, id_col: str = "post_id") -> DataFrame:
    """``(post_id, term, tf)`` from packed counts."""
    return counts.select(id_col, F.inline(F.arrays_zip("terms", "tfs")).alias("term", "tf"))


def term_stats(counts: DataFrame) -> DataFrame:
    """``(term, df, cf)``: posts containing each term and its total count.

    ``counts`` may be packed, or hold the tokens themselves where every post has one row.
    Each batch of posts is then summed up before Spark sees its terms.
    """
    columns = _term_columns(counts)
    if not columns:
        return counts.groupBy("term").agg(
            F.count(F.lit(1)).cast("long").alias("df"), F.sum("tf").cast("long").alias("cf"))

    def total(batches):
        for batch in batches:
            _, places, tfs, terms = _terms_of(batch)
            yield pa.RecordBatch.from_arrays(
                [terms, pa.array(np.bincount(places, minlength=len(terms)).astype(np.int64)),
                 pa.array(np.bincount(places, tfs, len(terms)).astype(np.int64))], names=["term", "df", "cf"])

    sums = counts.select(*columns).mapInArrow(total, "term string, df long, cf long")
    return sums.groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))


def build_vocabulary(stats: DataFrame, n_docs: Column | int, min_df: int = MIN_DF,
                     max_df: float = MAX_DF, max_features: int = MAX_FEATURES) -> DataFrame:
    """``(term_id, term, df, cf)``: the modelling vocabulary.

    Keeps terms with ``min_df <= df <= max_df * n_docs``, then the
    ``max_features`` with the largest corpus count (ties by term), and numbers
    the kept terms from 0 in byte order. The cap bounds the table, so it can be
    broadcast and the unpartitioned numbering window stays small.
    """
    if min_df < 1 or not 0.0 < max_df <= 1.0 or max_features < 1:
        raise ValueError("need min_df >= 1, 0 < max_df <= 1 and max_features >= 1")
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    bounded = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n))
    capped = bounded.orderBy(F.desc("cf"), F.col("term").asc()).limit(max_features)
    numbered = capped.withColumn(
        "term_id", (F.row_number().over(Window.orderBy(F.col("term").asc())) - 1).cast("int"))
    return numbered.select("term_id", "term", "df", "cf")


def tfidf(counts: DataFrame, vocabulary: DataFrame, n_docs: Column | int,
          id_col: str = "post_id") -> DataFrame:
    """``(post_id, term_id, weight)``: sublinear TF-IDF, unit length per post.

    raw = (1 + ln tf) * (ln((1 + N) / (1 + df)) + 1) with N counting every post,
    including those with no vocabulary term; each post's weights are divided
    by their Euclidean norm. Posts without vocabulary terms give no rows.

    Packed counts, or tokens where every post has one row, give packed rows as :func:`pack_rows`
    does, but with empty lists for posts without vocabulary terms. The vocabulary, capped when it was built, then goes to every
    executor.
    """
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    vocab = vocabulary.select("term", "term_id", idf.alias("_idf"))
    if _term_columns(counts):
        return _packed_tfidf(counts, vocab, id_col)
    joined = counts.join(vocab, "term")
    raw = (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("_idf")
    weighted = joined.select(id_col, "term_id", raw.alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term_id", (F.col("_raw") / norm).alias("weight"))


def _packed_tfidf(counts: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    known = vocab.orderBy("term_id").toArrow().combine_chunks()
    shared = counts.sparkSession.sparkContext.broadcast(
        (known["term"].combine_chunks(), known["term_id"].to_numpy(), known["_idf"].to_numpy()))

    def weigh(batches):
        vocabulary, term_ids, idf = shared.value
        for batch in batches:
            ids = batch.column(0)
            rows, places, tfs, terms = _terms_of(batch)
            place = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy()[places]
            kept = place >= 0
            rows, place = rows[kept], place[kept]
            raw = (1.0 + np.log(tfs[kept])) * idf[place]
            norm = np.sqrt(np.bincount(rows, raw * raw, len(ids)))
            order = np.argsort(rows.astype(np.int64) * len(vocabulary) + place)
            packed = _lists(rows, len(ids), pa.array(term_ids[place[order]], pa.int32()),
                            pa.array((raw / norm[rows])[order]))
            yield pa.RecordBatch.from_arrays([ids, *packed], names=[id_col, "term_ids", "weights"])

    schema = T.StructType([counts.schema[id_col], T.StructField("term_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return counts.select(id_col, *_term_columns(counts)).mapInArrow(weigh, schema)


def unpack_rows(packed: DataFrame, id_col: str = "post_id") -> DataFrame:
    """``(post_id, term_id, weight)`` from packed rows."""
    return packed.select(id_col, F.inline(F.arrays_zip("term_ids", "weights")).alias("term_id", "weight"))


def pack_rows(weights: DataFrame, id_col: str = "post_id") -> DataFrame:
    """One sparse row per post: ``(post_id, term_ids, weights)`` sorted by term id.

    Rows that are packed already stay as they are.
    """
    if "term_ids" in weights.columns:
        return weights
    grouped = weights.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_e"))
    return grouped.select(id_col, F.col("_e.term_id").alias("term_ids"),
                          F.col("_e.weight").alias("weights"))

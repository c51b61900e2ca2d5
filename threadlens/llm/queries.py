"""The operators applied to a folder of tables, with the parameters used in production.

Every function takes the session and the folder and reads its whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import binary_codes, covering, lexical, licenses, mixing, packing, pages, quality, shards, urls, whitening
from threadlens.session import warehouse_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    return (quality.judge_quality(_table(spark, tables_dir, "documents"))
            .select("doc_id", "quality_score", "keep"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = covering.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go when packed into sequences of 2,048."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture of the sources by weight takes, and the shards they go to."""
    docs = _table(spark, tables_dir, "documents")
    return (mixing.plan_mixture(docs).draw(docs)
            .select("doc_id", mixing.size_of("text").alias("size"), "source_size", "target", "shards")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or grants, and where it names them word for word."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s.phrase)

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s.first_word)).cast("bigint").alias("first_word"),
        F.array_max(F.transform(base, lambda s: s.first_word)).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.cover)), F.lit(0.0)).alias("score"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's tokens as shards in training order; returns their index."""
    path = f"{warehouse_root(spark)}/token_shards/{uuid.uuid4().hex}"
    return shards.write_shards(_table(spark, tables_dir, "documents"), path).index


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (pages.extract_pages(_table(spark, tables_dir, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign bits, of every vector whose id is divisible by 50."""
    codes = (_table(spark, tables_dir, "embeddings")
             .select(F.col("vec_id").alias("id"), binary_codes.sign_code(F.col("embedding")).alias("code")))
    return binary_codes.nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all embeddings, scaled to unit variance.

    Entries become whole numbers first, so that sums are exact. ``deviation`` is the
    squared distance from the mean times the squared number of vectors, exact too, and
    null where it does not fit in 64 bits.
    """
    entry = F.col("embedding")
    whole = F.transform(entry, lambda c: F.try_add(F.floor(c.cast("double") * 1024), F.lit(100_000).cast("bigint")))
    rows = (_table(spark, tables_dir, "embeddings").where(whitening.usable(entry))
            .select("vec_id", whole.alias("vector")))
    fitted = whitening.fit_whitening(rows, "vector")
    found = fitted.whiten(rows, "vector")
    sums = F.array(*[F.lit(int(s)).cast("bigint") for s in fitted.sums]).cast("array<bigint>")
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.count).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(share) for share in fitted.explained]).cast("array<double>")
    return (found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error(found)).alias("identity_error")))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by the words they share."""
    return lexical.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


URL_RULES = [urls.Rule("com", "/", True), urls.Rule("example.com", "/en/", False), urls.Rule("www.example.com", "/en/", True),
             urls.Rule("net", "/es/", False), urls.Rule("net", "/fr/", False)]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page may be used, by its address."""
    pages_ = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages_, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")

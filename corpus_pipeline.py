"""From raw documents to packed training sequences, in four stages.

``STAGES`` lists the stages in order. Each is a function of the session, the
documents that the stage before kept, and the folder of tables; ``run`` writes
every stage's result to the shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import covering, mixing, packing, quality
from threadlens.llm.stored import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier, fitted on them, judges good."""
    return quality.judge_quality(docs).where("keep").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has one."""
    return covering.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources mixed by weight; a document of a favoured source may come twice."""
    return mixing.plan_mixture(docs).mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens, as 16-bit ids, and their place in sequences of 2,048."""
    return packing.pack(packing.token_pieces(docs, id_bytes=2))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir)).frame
    return docs

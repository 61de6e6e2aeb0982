"""From raw documents to encoded training data, stage by stage.

Each stage is ``(spark, docs, sf_dir) -> DataFrame`` and works on all documents that the
stage before it kept; its result is written as Parquet before the next one reads it. All
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import bpe, exact_dedup, quality, queries, simhash, source_mix
from linework.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, model, queries.MIN_QUALITY)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=2)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return source_mix.mixed_documents(docs, source_mix.cycle_weights([5, 2, 1]), max_repeats=3)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``[doc_id, source, lang, n_tokens, ids]``, ids packed as unsigned 32-bit integers."""
    encoded = queries.byte_tokenizer(spark).encode_rows(docs, keep=["doc_id", "source", "lang"])
    return encoded.select("doc_id", "source", "lang", bpe.token_count(F.col("ids")).alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", different_documents),
    ("near-copy dedup", dissimilar_documents),
    ("source mix", mixed_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

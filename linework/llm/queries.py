"""The operators applied to whole tables: ``(spark, root) -> DataFrame``.

``root`` is the folder that holds the tables, ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    language_mix,
    license_scan,
    page_template,
    quality,
    simhash,
    source_audit,
    source_mix,
    token_histogram,
)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def byte_tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    """The 50k byte-level vocabulary of the folder that ``TOKENIZER_DIR`` names."""
    return bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """``[doc_id, keep_id, group_size, kept, text_sha256]``: which row stands for each text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    marked = exact_dedup.mark_copies(documents(spark, root), carry=[digest])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """``[doc_id, size, source_size, target, taken]``: sources mixed at 5 : 2 : 1, repeating."""
    return source_mix.mix_sources(documents(spark, root), source_mix.cycle_weights([5, 2, 1]), max_repeats=3)


def encoded_digests(spark: SparkSession, root: str) -> DataFrame:
    """``[doc_id, n_tokens, ids_sha256, decoded_sha256]``: every text encoded and decoded again."""
    encoded = byte_tokenizer(spark).encode_rows(documents(spark, root), keep=["doc_id"], decode=True)
    return encoded.select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens within, over and cut at every context limit."""
    lengths = byte_tokenizer(spark).count(F.col("text"))
    return token_histogram.context_totals(token_histogram.length_histogram(documents(spark, root), lengths))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """``[doc_id, fingerprint, component_id]``: documents linked within 2 of 64 fingerprint bits."""
    found = simhash.near_copies(documents(spark, root), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """``[doc_id, held_out, lang_pred, score, mixture]``.

    A fifth of the documents, chosen by a checksum of their id, is kept out of training.
    """
    docs = documents(spark, root)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = language_mix.fit_languages(docs, training=~held_out)
    found = language_mix.language_mixtures(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")


#: Phrases that name a license by themselves.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """``[doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score]``.

    ``n_base`` counts the places of license phrases, ``labels`` adds the licenses whose
    notices were found, and ``score`` is the best containment.
    """
    found = license_scan.scan_licenses(documents(spark, root), LICENSE_PHRASES)
    all_found = F.concat("places", "notices")

    def joined(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.col("places.start")).alias("first_word"),
        F.array_max(F.col("places.start")).alias("last_word"),
        joined(F.col("places")).alias("base_labels"),
        joined(all_found).alias("labels"),
        F.coalesce(F.array_max(F.transform(all_found, lambda p: p["containment"])), F.lit(0.0)).alias("score"),
    )


#: Documents that score less are rejected: four to one against them.
MIN_QUALITY = 0.2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """``[doc_id, score, text_score, page_score, kept]``: every document's quality."""
    docs = documents(spark, root)
    model = quality.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score_quality(docs, model).withColumn("kept", F.col("score") >= MIN_QUALITY)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """``[page_id, url, text, n_chars]``: the article of every page."""
    found = page_template.extract_articles(spark.read.parquet(f"{root}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def source_gaps(spark: SparkSession, root: str) -> DataFrame:
    """``[lang, source, part, item, value, rank]``: how far sources are apart, and by which terms."""
    return source_audit.source_divergence(documents(spark, root), min_docs=10, top_terms=10)


def unfit_texts() -> list[Column]:
    """Texts to remove: under 100 words; under 80% different words; over 10% capitals; signs of code or tables."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        capitals * 100 > F.char_length(text) * 10,
        text.rlike("[#$%&*|]"),
    ]


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove in each order: A to D as above, and E, repeated texts."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return filter_audit.filter_interactions(documents(spark, root), labels, "ABCDE", unfit_texts())

"""The seven classic jobs from folders of text files to tab-separated folders.

These read their input the way the classic jobs do, as every line of every
file in a folder (hidden ``_`` and ``.`` files skipped), and write the same
``key<TAB>value`` output as the table jobs in :mod:`linework.plans.jobs`.
Malformed lines go to a Parquet quarantine folder with the file name, the
line and the reason; they do not stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import ingest, ordering, text
from linework.operators.relational import distinct_lines, equi_join, group_int_average, two_hop_join
from linework.sources.fs import refuse_existing
from linework.sources.sinks import kv_text_sink
from linework.sources.text_files import text_scan, text_scan_with_file


def _quarantine(bad: DataFrame, path: str) -> None:
    bad.select("doc", "line", "reason").write.mode("errorifexists").parquet(path)


def word_count_from_text(spark: SparkSession, input_dir: str, output: str) -> None:
    refuse_existing(spark, output)
    counts = text.word_count(text_scan(spark, input_dir), "line")
    kv_text_sink(counts, output, "word", "n", order_by=["word"])


def dedup_from_text(spark: SparkSession, input_dir: str, output: str) -> None:
    refuse_existing(spark, output)
    lines = distinct_lines(text_scan(spark, input_dir))
    kv_text_sink(lines, output, "line", F.lit(""), order_by=["line"])


def sort_from_text(spark: SparkSession, input_dir: str, output: str, quarantine: str) -> None:
    refuse_existing(spark, output, quarantine)
    classified = ingest.classify_integer_lines(text_scan_with_file(spark, input_dir))
    _quarantine(classified.filter(F.col("reason").isNotNull()), quarantine)
    values = classified.filter(F.col("reason").isNull()).select("value")
    kv_text_sink(ordering.sort_and_number(values, "value"), output, "row_num", "value")


def score_average_from_text(spark: SparkSession, input_dir: str, output: str, quarantine: str) -> None:
    refuse_existing(spark, output, quarantine)
    classified = ingest.classify_score_lines(text_scan_with_file(spark, input_dir))
    _quarantine(classified.filter(F.col("reason").isNotNull()), quarantine)
    scores = classified.filter(F.col("score").isNotNull())
    kv_text_sink(group_int_average(scores, "name", "score"), output, "name", "average", order_by=["name"])


def grandparent_from_text(spark: SparkSession, input_dir: str, output: str, quarantine: str) -> None:
    refuse_existing(spark, output, quarantine)
    classified = ingest.classify_edge_lines(text_scan_with_file(spark, input_dir))
    _quarantine(classified.filter(F.col("kind") == "reject"), quarantine)
    edges = classified.filter(F.col("kind") == "edge").select("child", "parent")
    kv_text_sink(two_hop_join(edges), output, "grandchild", "grandparent", header=("grandchild", "grandparent"))


def factory_address_from_text(spark: SparkSession, input_dir: str, output: str) -> None:
    refuse_existing(spark, output)
    rel = ingest.split_relations(text_scan(spark, input_dir))
    factories = rel.filter(F.col("side") == "factory").select("key", F.col("name").alias("factoryname"))
    addresses = rel.filter(F.col("side") == "address").select("key", F.col("name").alias("addressname"))
    pairs = equi_join(factories, addresses, "key")
    kv_text_sink(pairs, output, "factoryname", "addressname", header=("factoryname", "addressname"))


def inverted_index_from_text(spark: SparkSession, input_dir: str, output: str) -> None:
    refuse_existing(spark, output)
    index = text.inverted_index(text_scan_with_file(spark, input_dir), "doc", "line", as_text=True)
    kv_text_sink(index, output, "word", "postings", order_by=["word"])

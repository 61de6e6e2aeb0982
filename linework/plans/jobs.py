"""The seven classic batch jobs, from line tables to tab-separated text folders.

Each ``run_*`` function reads its table from ``input_root``, refuses an
existing output folder before doing any work, and writes ``key<TAB>value``
lines. Jobs that parse lines write malformed ones to a quarantine table
(Parquet, with ``line_id``, ``path``, ``byte_offset``, ``line`` and
``reason``) instead of stopping. Each ``*_job`` function runs its job into a
new folder under the checkpoint folder and reads the text back as a typed
table, which is how the output is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.relational import two_hop_join
from linework.plans import corpus, kin, numbers, scores, sites
from linework.session import scratch_path
from linework.sources.fs import refuse_existing
from linework.sources.sinks import kv_text_sink, read_kv_text

REJECT_COLUMNS = ("line_id", "path", "byte_offset", "line", "reason")


def _quarantine(df: DataFrame, path: str) -> None:
    df.select(*REJECT_COLUMNS).write.mode("errorifexists").parquet(path)


# ------------------------------------------------------------------ writers

def run_word_count_job(spark: SparkSession, input_root: str, output: str) -> None:
    """``word<TAB>n`` lines in word byte order."""
    refuse_existing(spark, output)
    kv_text_sink(corpus.word_count(spark, input_root), output, "word", "n", order_by=["word"])


def run_dedup_job(spark: SparkSession, input_root: str, output: str) -> None:
    """Each distinct line once, followed by a tab, in line byte order."""
    refuse_existing(spark, output)
    kv_text_sink(corpus.distinct_lines(spark, input_root), output, "line", F.lit(""), order_by=["line"])


def run_sort_job(spark: SparkSession, input_root: str, output: str, quarantine: str) -> None:
    """``row_num<TAB>value`` lines numbering all valid integers ascending."""
    refuse_existing(spark, output, quarantine)
    _quarantine(numbers.integer_line_rejects(spark, input_root), quarantine)
    rows = numbers.sorted_numbers(spark, input_root)
    # The numbered rows come out in row order already; no sort is needed.
    kv_text_sink(rows, output, "row_num", "value")


def run_score_average_job(spark: SparkSession, input_root: str, output: str, quarantine: str) -> None:
    """``name<TAB>average`` lines in name byte order."""
    refuse_existing(spark, output, quarantine)
    _quarantine(scores.score_line_rejects(spark, input_root), quarantine)
    kv_text_sink(scores.score_average(spark, input_root), output, "name", "average", order_by=["name"])


def run_grandparent_job(spark: SparkSession, input_root: str, output: str, quarantine: str) -> None:
    """A ``grandchild<TAB>grandparent`` header, then one line per two-step path."""
    refuse_existing(spark, output, quarantine)
    _quarantine(kin.edge_line_rejects(spark, input_root), quarantine)
    pairs = two_hop_join(kin.parsed_edges(spark, input_root))
    kv_text_sink(pairs, output, "grandchild", "grandparent", header=("grandchild", "grandparent"))


def run_factory_address_job(spark: SparkSession, input_root: str, output: str) -> None:
    """A ``factoryname<TAB>addressname`` header, then one line per joined pair."""
    refuse_existing(spark, output)
    pairs = sites.factory_addresses(spark, input_root)
    kv_text_sink(pairs, output, "factoryname", "addressname", header=("factoryname", "addressname"))


def run_inverted_index_job(spark: SparkSession, input_root: str, output: str) -> None:
    """``word<TAB>doc:tf;doc:tf;…`` lines in word byte order."""
    refuse_existing(spark, output)
    index = corpus.inverted_index(spark, input_root, as_text=True)
    kv_text_sink(index, output, "word", "postings", order_by=["word"])


# ------------------------------------------------------------------ run and read back

def _out(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/output", f"{base}/quarantine"


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    out, _ = _out(spark, "word-count-job")
    run_word_count_job(spark, root, out)
    kv = read_kv_text(spark, out)
    return kv.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("n"))


def dedup_job(spark: SparkSession, root: str) -> DataFrame:
    out, _ = _out(spark, "dedup-job")
    run_dedup_job(spark, root, out)
    return read_kv_text(spark, out).select(F.col("key").alias("line"))


def sort_job(spark: SparkSession, root: str) -> DataFrame:
    out, q = _out(spark, "sort-job")
    run_sort_job(spark, root, out, q)
    kv = read_kv_text(spark, out)
    return kv.select(F.col("key").cast("bigint").alias("row_num"), F.col("value").cast("int").alias("value"))


def score_average_job(spark: SparkSession, root: str) -> DataFrame:
    out, q = _out(spark, "score-average-job")
    run_score_average_job(spark, root, out, q)
    kv = read_kv_text(spark, out)
    return kv.select(F.col("key").alias("name"), F.col("value").cast("int").alias("average"))


def grandparent_job(spark: SparkSession, root: str) -> DataFrame:
    out, q = _out(spark, "grandparent-job")
    run_grandparent_job(spark, root, out, q)
    kv = read_kv_text(spark, out, skip_header=True)
    return kv.select(F.col("key").alias("grandchild"), F.col("value").alias("grandparent"))


def factory_address_job(spark: SparkSession, root: str) -> DataFrame:
    out, _ = _out(spark, "factory-address-job")
    run_factory_address_job(spark, root, out)
    kv = read_kv_text(spark, out, skip_header=True)
    return kv.select(F.col("key").alias("factoryname"), F.col("value").alias("addressname"))


def inverted_index_job(spark: SparkSession, root: str) -> DataFrame:
    out, _ = _out(spark, "inverted-index-job")
    run_inverted_index_job(spark, root, out)
    return read_kv_text(spark, out).select(F.col("key").alias("word"), F.col("value").alias("postings"))


# ------------------------------------------------------------------ the sink on its own

def kv_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per-name score averages through the tab-separated sink, read back as raw lines: ``[line]``."""
    out, _ = _out(spark, "kv-text")
    refuse_existing(spark, out)
    kv_text_sink(scores.score_average(spark, root), out, "name", "average", order_by=["name"])
    return spark.read.text(out).select(F.col("value").alias("line"))


def kv_text_lines_with_header(spark: SparkSession, root: str) -> DataFrame:
    """Factory-address pairs through the sink with a title line, read back raw: ``[line]``."""
    out, _ = _out(spark, "kv-text-header")
    refuse_existing(spark, out)
    pairs = sites.factory_addresses(spark, root)
    kv_text_sink(pairs, out, "factoryname", "addressname", header=("factoryname", "addressname"))
    return spark.read.text(out).select(F.col("value").alias("line"))


# ------------------------------------------------------------------ DuckDB statements of the results

KV_TEXT_LINES_SQL = f"SELECT name || chr(9) || CAST(average AS VARCHAR) AS line FROM ({scores.SCORE_AVERAGE_SQL})"

KV_TEXT_LINES_WITH_HEADER_SQL = f"""
SELECT 'factoryname' || chr(9) || 'addressname' AS line
UNION ALL SELECT factoryname || chr(9) || addressname FROM ({sites.FACTORY_ADDRESSES_SQL})
"""

"""Text folders read as tables of lines.

Spark's text reader splits at LF, CR and CRLF and skips hidden files whose
names start with '_' or '.', as the classic line reader does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def text_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of every file under ``paths``: ``[line]``."""
    return spark.read.text(_paths(paths)).select(F.col("value").alias("line"))


def text_scan_with_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line labelled with the name of its file: ``[doc, line]``.

    The file name comes from the hidden ``_metadata`` column, which Spark
    percent-encodes; '+' is protected before decoding so that it survives.
    """
    df = spark.read.text(_paths(paths))
    raw = F.col("_metadata.file_name")
    doc = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return df.select(doc.alias("doc"), F.col("value").alias("line"))

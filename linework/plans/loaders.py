"""Loaders that turn the raw line tables into typed tables.

Each writes the good rows to ``<out>/table`` and the malformed lines, with
``line_id``, ``path``, ``byte_offset``, ``line`` and ``reason``, to
``<out>/quarantine``, and returns the typed table read back. Both outputs
come from the same classification, so together they hold every line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.plans import kin, numbers, scores
from linework.session import scratch_path
from linework.sources.fs import refuse_existing

REJECT_COLUMNS = ("line_id", "path", "byte_offset", "line", "reason")


def _load(spark: SparkSession, classified: DataFrame, good, columns, out: str) -> DataFrame:
    table, quarantine = f"{out}/table", f"{out}/quarantine"
    refuse_existing(spark, table, quarantine)
    classified.filter(good).select(*columns).write.parquet(table)
    classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.parquet(quarantine)
    return spark.read.parquet(table)


def parse_integer_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed ``[line_id, value]`` for valid 32-bit integer lines."""
    out = out or scratch_path(spark, "integer-lines")
    c = numbers.classified(spark, root)
    return _load(spark, c, F.col("reason").isNull(), ("line_id", "value"), out)


def parse_score_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed ``[line_id, name, score]``; the exactly empty line is skipped, not rejected."""
    out = out or scratch_path(spark, "score-lines")
    c = scores.classified(spark, root)
    return _load(spark, c, F.col("score").isNotNull(), ("line_id", "name", "score"), out)


def parse_edge_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed ``[line_id, child, parent]``; headers give no row and are not rejects."""
    out = out or scratch_path(spark, "edge-lines")
    c = kin.classified(spark, root)
    return _load(spark, c, F.col("kind") == "edge", ("line_id", "child", "parent"), out)

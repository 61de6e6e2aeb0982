"""Queries over ``number_lines``: one decimal 32-bit integer per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import ingest, ordering
from linework.sources.tables import read_table

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def number_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "number_lines")


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every line with ``value`` and ``reason`` (null for a valid line)."""
    return ingest.classify_integer_lines(number_lines(spark, root))


def valid_values(spark: SparkSession, root: str) -> DataFrame:
    """``[line_id, value]`` for every valid line."""
    return classified(spark, root).filter(F.col("reason").isNull()).select("line_id", "value")


def integer_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed line with its reason: ``[line_id, path, byte_offset, line, reason]``."""
    return classified(spark, root).filter(F.col("reason").isNotNull()).select(
        "line_id", "path", "byte_offset", "line", "reason"
    )


def integer_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row: valid and malformed counts, distinct values, extremes and the exact total."""
    c = classified(spark, root)
    per_value = c.groupBy("value").agg(F.count(F.lit(1)).alias("k"))
    ok = F.col("value").isNotNull()
    return per_value.agg(
        F.coalesce(F.sum(F.when(ok, F.col("k"))), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.sum(F.when(~ok, F.col("k"))), F.lit(0)).cast("bigint").alias("malformed"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.col("value").cast("decimal(38,0)") * F.col("k")).cast("bigint").alias("total"),
    )


def value_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct valid value: count and first/last row number in ascending order."""
    return ordering.value_positions(valid_values(spark, root).select("value"), "value")


def sorted_numbers(spark: SparkSession, root: str) -> DataFrame:
    """All valid values numbered 1..N ascending: ``[row_num, value]``."""
    return ordering.expand_positions(value_positions(spark, root), "value", out="row_num")


def integer_quantiles(spark: SparkSession, root: str, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the valid values: ``[p, value]``.

    ``percentile_approx`` keeps a mergeable summary per task, so this is one
    pass with a tiny shuffle; its rank error is at most N / ``accuracy``.
    """
    qs = valid_values(spark, root).agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("q")
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return qs.select(F.posexplode(ps).alias("i", "p"), "q").select(
        "p", F.col("q")[F.col("i")].cast("int").alias("value")
    )


# ------------------------------------------------------------------ DuckDB statements of the results

_VALID = r"""(SELECT line_id, TRY_CAST(line AS INTEGER) AS value FROM number_lines
  WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)"""

VALID_VALUES_SQL = f"SELECT line_id, value FROM {_VALID}"

INTEGER_LINE_REJECTS_SQL = r"""
SELECT line_id, path, byte_offset, line,
  CASE WHEN line IS NULL THEN 'null' WHEN line = '' THEN 'empty'
       WHEN NOT regexp_full_match(line, '[+-]?[0-9]+') THEN 'format'
       WHEN TRY_CAST(line AS INTEGER) IS NULL THEN 'range' END AS reason
FROM number_lines
WHERE line IS NULL OR NOT regexp_full_match(line, '[+-]?[0-9]+') OR TRY_CAST(line AS INTEGER) IS NULL
"""

SORTED_NUMBERS_SQL = f"SELECT row_number() OVER (ORDER BY value) AS row_num, value FROM {_VALID}"

VALUE_POSITIONS_SQL = f"""
SELECT value, n, CAST(sum(n) OVER (ORDER BY value) - n + 1 AS BIGINT) AS first_row,
       CAST(sum(n) OVER (ORDER BY value) AS BIGINT) AS last_row
FROM (SELECT value, count(*) AS n FROM {_VALID} GROUP BY value)
"""

INTEGER_STATS_SQL = f"""
SELECT (SELECT count(*) FROM {_VALID}) AS valid,
       (SELECT count(*) FROM number_lines) - (SELECT count(*) FROM {_VALID}) AS malformed,
       (SELECT count(DISTINCT value) FROM {_VALID}) AS distinct_values,
       (SELECT min(value) FROM {_VALID}) AS min_value,
       (SELECT max(value) FROM {_VALID}) AS max_value,
       (SELECT CAST(sum(value) AS BIGINT) FROM {_VALID}) AS total
"""


def sorted_values(spark: SparkSession, root: str) -> DataFrame:
    """The valid values in ascending order, duplicates kept: ``[value]`` (a range exchange)."""
    return ordering.global_sort(valid_values(spark, root).select("value"), "value")


SORTED_VALUES_SQL = f"SELECT value FROM {_VALID} ORDER BY value"

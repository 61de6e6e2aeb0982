"""Queries over ``score_lines``: ``name score [more words]`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import ingest, ordering
from linework.operators.relational import int_mean, truncated_div
from linework.sources.tables import read_table


def score_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_lines")


def classified(spark: SparkSession, root: str) -> DataFrame:
    return ingest.classify_score_lines(score_lines(spark, root))


def valid_scores(spark: SparkSession, root: str) -> DataFrame:
    """``[line_id, path, name, score]`` for every line giving a name and a score."""
    return classified(spark, root).filter(F.col("score").isNotNull()).select("line_id", "path", "name", "score")


def score_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty line without a name and a 32-bit score, with the reason."""
    return classified(spark, root).filter(F.col("reason").isNotNull()).select(
        "line_id", "path", "byte_offset", "line", "reason"
    )


def score_average(spark: SparkSession, root: str) -> DataFrame:
    """Per name, the mean score truncated toward zero: ``[name, average]``."""
    return valid_scores(spark, root).groupBy("name").agg(int_mean("score").alias("average"))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per name: lines, lowest, highest, exact total and truncated average."""
    agg = valid_scores(spark, root).groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum(F.col("score").cast("bigint")).alias("total"),
    )
    return agg.select("name", "lines", "min_score", "max_score", "total",
                      truncated_div("total", "lines").alias("average"))


def score_rank(spark: SparkSession, root: str) -> DataFrame:
    """Names by average, highest first, dense rank: ``[name, average, rank]``.

    A dense rank is the position of the average among the distinct averages
    in descending order, so it comes from the distributed numbering of the
    distinct (negated) averages rather than a one-partition window.
    """
    avg = score_average(spark, root)
    levels = avg.select((-F.col("average").cast("bigint")).alias("neg")).distinct()
    ranked = ordering.value_positions(levels, "neg").select(
        (-F.col("neg")).cast("int").alias("average"), F.col("first_row").cast("int").alias("rank")
    )
    return avg.join(ranked, "average").select("name", "average", "rank")


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of valid scores in bands of ten: ``[band, lines]``."""
    band = (F.floor(F.col("score") / 10) * 10).cast("int").alias("band")
    return valid_scores(spark, root).groupBy(band).agg(F.count(F.lit(1)).alias("lines"))


def score_average_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per score file: valid lines and their truncated average: ``[path, lines, average]``."""
    agg = valid_scores(spark, root).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("score").cast("bigint")).alias("total")
    )
    return agg.select("path", "lines", truncated_div("total", "lines").alias("average"))


def median_score(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median score per name: ``[name, median]``.

    ``percentile_approx`` merges per-task summaries, so a very frequent name
    is summarised in every task instead of being gathered in one.
    """
    return valid_scores(spark, root).groupBy("name").agg(
        F.percentile_approx("score", 0.5, accuracy).cast("int").alias("median")
    )


# ------------------------------------------------------------------ DuckDB statements of the results

_VALID = r"""(SELECT line_id, path, w[1] AS name, TRY_CAST(w[2] AS INTEGER) AS score
  FROM (SELECT line_id, path, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM score_lines)
  WHERE len(w) >= 2 AND regexp_full_match(w[2], '[+-]?[0-9]+') AND TRY_CAST(w[2] AS INTEGER) IS NOT NULL)"""

SCORE_AVERAGE_SQL = f"SELECT name, CAST(sum(score) // count(*) AS INTEGER) AS average FROM {_VALID} GROUP BY name"

SCORE_SUMMARY_SQL = f"""
SELECT name, count(*) AS lines, min(score) AS min_score, max(score) AS max_score,
       CAST(sum(score) AS BIGINT) AS total, CAST(sum(score) // count(*) AS INTEGER) AS average
FROM {_VALID} GROUP BY name
"""

SCORE_RANK_SQL = f"""
SELECT name, average, CAST(dense_rank() OVER (ORDER BY average DESC) AS INTEGER) AS rank
FROM ({SCORE_AVERAGE_SQL})
"""

SCORE_BANDS_SQL = f"""
SELECT CAST(floor(score / 10) * 10 AS INTEGER) AS band, count(*) AS lines FROM {_VALID} GROUP BY band
"""

SCORE_AVERAGE_BY_FILE_SQL = f"""
SELECT path, count(*) AS lines, CAST(sum(score) // count(*) AS INTEGER) AS average FROM {_VALID} GROUP BY path
"""

SCORE_LINE_REJECTS_SQL = r"""
SELECT line_id, path, byte_offset, line,
  CASE WHEN len(w) = 0 THEN 'blank' WHEN len(w) = 1 THEN 'one_word'
       WHEN NOT regexp_full_match(w[2], '[+-]?[0-9]+') THEN 'format' ELSE 'range' END AS reason
FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM score_lines)
WHERE line <> '' AND (len(w) < 2 OR NOT regexp_full_match(w[2], '[+-]?[0-9]+') OR TRY_CAST(w[2] AS INTEGER) IS NULL)
"""

VALID_SCORES_SQL = f"SELECT line_id, name, score FROM {_VALID}"


def loaded_scores(spark: SparkSession, root: str) -> DataFrame:
    """``[line_id, name, score]`` through the loader, leaving malformed lines out."""
    return ingest.load_scores(score_lines(spark, root), keep=("line_id",), on_error="drop")

"""Queries that treat several line tables as one set of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import ingest
from linework.operators.relational import union_distinct as _union_distinct
from linework.sources.tables import read_table

LINE_TABLES = ("number_lines", "score_lines", "kin_lines", "site_lines")


def union_distinct(spark: SparkSession, root: str, tables=LINE_TABLES) -> DataFrame:
    """Every distinct non-null line over the given tables: ``[line]``."""
    frames = [read_table(spark, root, t).select("line").filter(F.col("line").isNotNull()) for t in tables]
    return _union_distinct(*frames)


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kin and site lines without their headers: ``[source, line_id, line]``.

    A kin header's first word is 'child'; a site header contains
    'factoryname' or 'addressed'.
    """
    kin = ingest.drop_header_rows(read_table(spark, root, "kin_lines"), first_token="child")
    site = ingest.drop_header_rows(read_table(spark, root, "site_lines"), contains=ingest.SITE_HEADER_MARKERS)
    return kin.select(F.lit("kin").alias("source"), "line_id", "line").unionByName(
        site.select(F.lit("site").alias("source"), "line_id", "line")
    )


# ------------------------------------------------------------------ DuckDB statements of the results

UNION_DISTINCT_SQL = """
SELECT line FROM number_lines WHERE line IS NOT NULL UNION SELECT line FROM score_lines
UNION SELECT line FROM kin_lines UNION SELECT line FROM site_lines
"""

DROP_HEADER_ROWS_SQL = r"""
SELECT 'kin' AS source, line_id, line FROM kin_lines
WHERE coalesce(regexp_extract_all(line, '[^ \t\n\r\f]+')[1], '') <> 'child'
UNION ALL
SELECT 'site', line_id, line FROM site_lines WHERE NOT contains(line, 'factoryname') AND NOT contains(line, 'addressed')
"""

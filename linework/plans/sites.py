"""Queries over ``site_lines``: mixed factory and address lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import ingest
from linework.operators.relational import equi_join
from linework.sources.tables import read_table


def site_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_lines")


def split_relations(spark: SparkSession, root: str) -> DataFrame:
    """``[line_id, side, key, name]``: each keyed line routed to 'factory' or 'address'."""
    return ingest.split_relations(site_lines(spark, root), keep=("line_id",))


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rel = split_relations(spark, root)
    factories = rel.filter(F.col("side") == "factory").select("line_id", "key", F.col("name").alias("factoryname"))
    addresses = rel.filter(F.col("side") == "address").select("key", F.col("name").alias("addressname"))
    return factories, addresses


def factory_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every factory paired with every address of the same key: ``[factoryname, addressname]``."""
    factories, addresses = _sides(spark, root)
    return equi_join(factories.drop("line_id"), addresses, "key")


def unmatched_factories(spark: SparkSession, root: str) -> DataFrame:
    """Factory lines whose key has no address line: ``[line_id, key, factoryname]``."""
    factories, addresses = _sides(spark, root)
    return factories.join(addresses.select("key").distinct(), "key", "left_anti").select(
        "line_id", "key", "factoryname"
    )


def site_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per key: factory and address lines and the joined pairs they make."""
    rel = split_relations(spark, root)
    agg = rel.groupBy("key").agg(
        F.count(F.when(F.col("side") == "factory", 1)).alias("factories"),
        F.count(F.when(F.col("side") == "address", 1)).alias("addresses"),
    )
    return agg.select("key", "factories", "addresses", (F.col("factories") * F.col("addresses")).alias("pairs"))


# ------------------------------------------------------------------ DuckDB statements of the results

# A line's words with a digit-leading flag; the key is the last flagged word.
_SPLIT = r"""(
  SELECT line_id, w[k] AS key,
         array_to_string(list_filter(w, lambda x: NOT regexp_matches(x, '^[0-9]')), ' ') AS name,
         CASE WHEN len(list_filter(w[1:k - 1], lambda x: NOT regexp_matches(x, '^[0-9]'))) > 0
              THEN 'factory' ELSE 'address' END AS side
  FROM (SELECT line_id, w,
               len(w) - list_position(list_reverse(list_transform(w, lambda x: regexp_matches(x, '^[0-9]'))), true) + 1 AS k
        FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM site_lines
              WHERE NOT contains(line, 'factoryname') AND NOT contains(line, 'addressed')))
  WHERE list_position(list_transform(w, lambda x: regexp_matches(x, '^[0-9]')), true) IS NOT NULL
    AND list_position(list_transform(w, lambda x: regexp_matches(x, '^[0-9]')), true) > 0)"""

SPLIT_RELATIONS_SQL = f"SELECT line_id, side, key, name FROM {_SPLIT}"

FACTORY_ADDRESSES_SQL = f"""
SELECT f.name AS factoryname, a.name AS addressname
FROM {_SPLIT} f JOIN {_SPLIT} a ON f.key = a.key WHERE f.side = 'factory' AND a.side = 'address'
"""

UNMATCHED_FACTORIES_SQL = f"""
SELECT line_id, key, name AS factoryname FROM {_SPLIT} f
WHERE side = 'factory' AND NOT EXISTS (SELECT 1 FROM {_SPLIT} a WHERE a.side = 'address' AND a.key = f.key)
"""

SITE_KEY_SUMMARY_SQL = f"""
SELECT key, count(*) FILTER (WHERE side = 'factory') AS factories,
       count(*) FILTER (WHERE side = 'address') AS addresses,
       count(*) FILTER (WHERE side = 'factory') * count(*) FILTER (WHERE side = 'address') AS pairs
FROM {_SPLIT} GROUP BY key
"""

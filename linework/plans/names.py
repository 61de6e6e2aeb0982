"""Spellings of people's names across the score and family lines."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linework.plans import kin, scores


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names with composed accents, in lower case. Spark has no Unicode composition of its own."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).lower())


def main_spellings(names: DataFrame, occurrences: Column | None = None) -> DataFrame:
    """``[name, n, main_name]`` for each spelling in ``names``.

    ``names`` has a row per occurrence, or ``occurrences`` adds up the rows of a name.

    Spellings that differ only in case or in how accents are composed belong together;
    the most frequent one stands for all, of equally frequent ones the first by bytes.
    """
    n = F.count(F.lit(1)) if occurrences is None else occurrences
    spellings = names.groupBy("name").agg(n.alias("n")).withColumn("same", folded("name"))
    main = spellings.groupBy("same").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("main_name"))
    return spellings.join(main, "same").select("name", "n", "main_name")


def _names(spark: SparkSession, root: str) -> DataFrame:
    edges = kin.edges(spark, root).select(F.explode(F.array("child", "parent")).alias("name"))
    return scores.valid_scores(spark, root).select("name").unionAll(edges)


def name_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    """Each spelling of a name with its most frequent spelling: ``[name, n, main_name]``."""
    return main_spellings(_names(spark, root))


def near_names(names: DataFrame) -> DataFrame:
    """``[name_a, name_b, n_a, n_b]``: names one typing error apart, of ``names`` (``[name, n]``, each once).

    An error adds, leaves out or replaces a character, or swaps two neighbours; digits tell
    people apart and are never part of one. Such names have a variant in common: one of
    them, or both after leaving out a character. So names are joined on their variants, and
    each is only compared with names nearly like it.
    """
    at = F.posexplode(F.sequence(F.lit(0), F.char_length("name")))
    cut = names.select("name", "n", at.alias("_", "at")).select("name", "n", "at", F.expr("substring(name, at, least(at, 1))").alias("sign"))
    cut = cut.filter("not sign rlike '[0-9]'").withColumn("variant", F.expr("if(at = 0, name, concat(substring(name, 1, at - 1), substring(name, at + 1)))"))
    a, b = (cut.select("variant", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "n", "at", "sign")]) for side in "ab")
    one_more = "at_a = 0 or at_b = 0"
    replaced = "at_a = at_b"
    # The sign left out of both stands on either side of the same neighbour.
    swapped = "abs(at_a - at_b) = 1 and sign_a = sign_b and not substring(name_a, if(at_a < at_b, at_a + 1, at_a - 1), 1) rlike '[0-9]'"
    near = a.join(b, "variant").filter("name_a < name_b").filter(f"{one_more} or {replaced} or ({swapped})")
    return near.select("name_a", "name_b", "n_a", "n_b").distinct()


def name_typos(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of people's names that one typing error may have parted: ``[name_a, name_b, n_a, n_b]``."""
    spellings = _names(spark, root).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return near_names(spellings.groupBy(folded("name").alias("name")).agg(F.sum("n").alias("n")))


NAME_SPELLING_MAP_SQL = f"""
WITH e AS ({kin.PARSED_EDGES_SQL}),
     s AS (SELECT name, count(*) AS n, lower(nfc_normalize(name)) AS same
           FROM (SELECT name FROM ({scores.VALID_SCORES_SQL}) UNION ALL SELECT child FROM e UNION ALL SELECT parent FROM e)
           GROUP BY name)
SELECT name, n, first_value(name) OVER (PARTITION BY same ORDER BY n DESC, name) AS main_name FROM s
"""

"""Approximate aggregates and sampling.

``approx_count_distinct`` is HyperLogLog++: each task keeps a fixed-size
register array, merged in one small shuffle. The relative standard
deviation is a parameter; at 1% the error is far inside 5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import materialize


def approx_distinct(df: DataFrame, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-null ``column`` values."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(out))


def bernoulli_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each distinct ``key`` independently with probability ``fraction``.

    The decision is a seeded 64-bit hash of the key, so it does not depend on
    partitioning or on how many copies of a row exist, and a fixed seed
    always keeps the same keys.
    """
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
    return df.filter(u < F.lit(float(fraction)))


def heavy_hitters(counts: DataFrame, key: str, count: str, share: float) -> DataFrame:
    """Rows whose ``count`` is at least ``share`` of the total of ``count``.

    The total is computed first as one number; the counts table is
    written once so it is built once for both passes.
    """
    frozen = materialize(counts, "heavy-counts")
    total = frozen.agg(F.sum(count)).first()[0] or 0
    return frozen.filter(F.col(count) >= F.lit(share * total)).select(key, count)

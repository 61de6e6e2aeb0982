"""Tab-separated key/value text output.

Each row becomes one line ``key<TAB>value``; nothing is quoted or escaped.
Spark's text writer refuses an existing folder by default, and part files
are numbered in partition order, so an ``orderBy`` before the write gives a
folder whose files, read in name order, are in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def kv_text_sink(
    df: DataFrame,
    path: str,
    key,
    value,
    order_by: Sequence | None = None,
    header: tuple[str, str] | None = None,
) -> None:
    """Write ``df`` as ``key<TAB>value`` lines into the new folder ``path``.

    ``order_by`` sorts the output globally (a range exchange, so the sort is
    spread over all tasks). ``header`` writes one title line before the data,
    also when the data is empty: the title is the only row of the first
    partition of a union, so it lands in the first part file, and the data
    needs no sort for it.
    """
    line = F.concat(_text(key), F.lit("\t"), _text(value)).alias("value")
    out = df.select(*(order_by or []), line) if order_by else df.select(line)
    if order_by:
        out = out.orderBy(*order_by).select("value")
    if header is not None:
        spark = df.sparkSession
        # Two partitions, the second empty: Spark may join one-partition sides of a union in one file.
        title = spark.range(0, 2, 1, 2).filter("id = 0").select(F.lit(f"{header[0]}\t{header[1]}").alias("value"))
        out = title.union(out)
    out.write.mode("errorifexists").text(path)


def read_kv_text(spark: SparkSession, path: str, skip_header: bool = False) -> DataFrame:
    """Read a ``key<TAB>value`` folder back as ``[key, value]`` strings.

    The value is everything after the last tab, so keys may hold tabs.
    With ``skip_header`` the title written by :func:`kv_text_sink` is dropped:
    it is the only line of the first part file.
    """
    df = spark.read.text(path)
    if skip_header:
        df = df.filter(~F.col("_metadata.file_name").startswith("part-00000-"))
    v = F.col("value")
    cut = F.length(v) - F.locate("\t", F.reverse(v))
    key = F.substring(v, F.lit(1), cut)
    val = F.substring(v, cut + 2, F.length(v))
    return df.select(key.alias("key"), val.alias("value"))

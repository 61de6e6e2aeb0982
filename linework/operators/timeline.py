"""Values that are carried or summed along an order, without one task per group.

Rows are cut into ranges of the order and stored. Each range is worked through by itself;
what it needs from earlier ranges is one value per group and range, so a file with a tenth
of all lines is shared out like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` stored in ranges of ``order``, numbered by a column ``_range``; equal rows share a range."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def _with_earlier(ranged: DataFrame, group: Sequence[str], summary: Column, combine) -> DataFrame:
    """Adds ``_earlier``: the summaries of the group's earlier ranges, combined."""
    pieces = ranged.groupBy(*group, "_range").agg(summary.alias("_piece"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(pieces.select(*group, "_range", combine("_piece").over(before).alias("_earlier")), [*group, "_range"])


def carried(ranged: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str, current: bool = True) -> DataFrame:
    """Adds ``out``: the newest non-null ``value`` of the group, up to the row or, without ``current``, before it.

    ``ranged`` comes from :func:`in_ranges` over ``group`` and ``order``, which must not be null.
    """
    newest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    rows = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    joined = _with_earlier(ranged, group, newest, lambda c: F.last(c, ignorenulls=True))
    return joined.withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(rows), "_earlier")).drop("_earlier")


def running_total(ranged: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the group's rows up to this one."""
    rows = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = _with_earlier(ranged, group, F.sum(value), F.sum)
    return joined.withColumn(out, F.sum(value).over(rows) + F.coalesce("_earlier", F.lit(0))).drop("_earlier")

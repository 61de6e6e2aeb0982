"""Set, aggregate and join operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_lines(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (exact bytes; the empty string is a value)."""
    return df.distinct()


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Merge frames of one schema without repeated rows.

    Each branch is deduplicated inside its own tasks before the single
    exchange, so a line repeated across inputs is shuffled once per task.
    """
    if not dfs:
        raise ValueError("union_distinct needs at least one frame")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out.distinct()


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def int_mean(value: str) -> Column:
    """Aggregate: ``sum(value) div count(value)`` as int.

    The sum is 64-bit, so it cannot wrap, and ``div`` truncates toward zero
    (``-7 div 2`` is ``-3``). The mean of 32-bit values fits in 32 bits.
    """
    v = _q(value)
    return F.expr(f"CAST(sum(CAST({v} AS BIGINT)) div count({v}) AS INT)")


def truncated_div(total: str, count: str) -> Column:
    """``total div count`` (truncated toward zero) as int, for named columns."""
    return F.expr(f"CAST({_q(total)} div {_q(count)} AS INT)")


def group_int_average(df: DataFrame, key: str, value: str, out: str = "average") -> DataFrame:
    """Integer mean per key, truncated toward zero: ``[key, average]``."""
    return df.groupBy(key).agg(int_mean(value).alias(out))


def equi_join(left: DataFrame, right: DataFrame, on: str, keep_key: bool = False) -> DataFrame:
    """Many-to-many inner join on ``on``; the key is dropped unless ``keep_key``.

    The strategy is Catalyst's: a broadcast hash join when one side is known
    to be small, otherwise a sort-merge join whose skewed partitions adaptive
    execution splits at run time.
    """
    joined = left.join(right, on, "inner")
    return joined if keep_key else joined.drop(on)


def two_hop_join(edges: DataFrame, child: str = "child", parent: str = "parent", keep_key: bool = False) -> DataFrame:
    """One row per two-step path ``a.parent = b.child``: ``[grandchild, grandparent]``.

    Repeated edges, cycles and self-loops all stay.
    """
    a = edges.select(F.col(child).alias("grandchild"), F.col(parent).alias("mid"))
    b = edges.select(F.col(child).alias("mid"), F.col(parent).alias("grandparent"))
    joined = a.join(b, "mid")
    cols = ["grandchild", "grandparent"] + (["mid"] if keep_key else [])
    return joined.select(*cols)

"""Global order and global row numbers without a single-partition step.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the numbering is built from per-value counts instead:

1. count each distinct value (partial aggregation first, so a value held by
   a third of all rows costs one row per task);
2. range-partition the distinct values into buckets and write them out, so
   the bucket of a value is fixed even if later stages are recomputed;
3. total each bucket (few rows), turn the totals into offsets, and add a
   running sum inside each bucket.

The rows themselves are generated from each value's ``[first_row, last_row]``.
As all numbers are known, a range is cut where a partition's share of them ends, and
every piece is sent to the partition of its numbers. Partitions are even however often
a value occurs, and the part files come out in row order without sorting the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.session import checkpoint_root, materialize

CHUNK_ROWS = 1 << 16


def value_positions(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """Per distinct value, its count and row range in the ascending numbering.

    Returns ``[value, n, first_row, last_row]``; ``first_row`` is 1 plus the
    number of rows with a smaller value.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    b = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(b, value).withColumn("_bucket", F.spark_partition_id())
    ranged = materialize(ranged, "value-buckets")
    totals = ranged.groupBy("_bucket").agg(F.sum("n").alias("_bn"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"))
    upto = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``offsets`` has one row per bucket, a bound fixed by ``buckets``.
    joined = ranged.join(F.broadcast(offsets), "_bucket")
    last = (F.col("_offset") + F.sum("n").over(upto)).cast("bigint")
    return joined.select(
        value,
        F.col("n").cast("bigint").alias("n"),
        (last - F.col("n") + 1).alias("first_row"),
        last.alias("last_row"),
    )


def expand_positions(pos: DataFrame, value: str, out: str = "row_num", chunk: int = CHUNK_ROWS,
                     partitions: int | None = None) -> DataFrame:
    """Turn ``[value, n, first_row, last_row]`` into one row per number: ``[out, value]``.

    The result's partitions are in number order and sorted inside, so a text
    write of it is in number order. Numbers are generated ``chunk`` at a time.
    """
    spark = pos.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pos = materialize(pos.select(value, "first_row", "last_row"), "value-positions")
    share = -(-(pos.agg(F.max("last_row")).first()[0] or 1) // p)
    pieces = pos.select(
        value, "first_row", "last_row",
        F.explode(F.expr(f"sequence((first_row - 1) div {share}, (last_row - 1) div {share})")).alias("_p"),
    ).select(
        value, F.col("_p").cast("int").alias("_p"),
        F.greatest("first_row", F.col("_p") * share + 1).alias("_start"),
        F.least("last_row", (F.col("_p") + 1) * share).alias("_end"),
    )
    spread = pieces.repartitionById(p, "_p").sortWithinPartitions("_start")
    chunks = spread.select(value, "_end", F.explode(F.sequence("_start", "_end", F.lit(chunk).cast("bigint"))).alias("_c"))
    numbers = F.sequence(F.col("_c"), F.least(F.col("_c") + chunk - 1, "_end"))
    return chunks.select(F.explode(numbers).alias(out), value)


def sort_and_number(df: DataFrame, value: str, out: str = "row_num") -> DataFrame:
    """Number all rows 1..N by ascending ``value``: ``[out, value]``.

    Equal values take consecutive numbers (a row number, not a rank); rows
    are only the value, so tied rows are identical.
    """
    return expand_positions(value_positions(df.select(value), value), value, out=out)


def global_sort(df: DataFrame, value: str) -> DataFrame:
    """All values in ascending order (strings by UTF-8 bytes), duplicates kept: ``[value]``.

    Rows are sorted by a number of their own after the value, so that a frequent value is
    spread over as many partitions as its rows fill; a plain ``orderBy`` keeps it in one.
    """
    return df.select(value, F.monotonically_increasing_id().alias("_row")).orderBy(value, "_row").select(value)

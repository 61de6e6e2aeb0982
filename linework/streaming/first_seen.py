"""Emit each distinct line value once, when it first arrives.

The stream keeps one small state row per line value: its earliest
``(arrived_at, line_id)`` and the first and last micro-batch that held it, told by
the batch's timestamp, which a replayed batch gets again. A value is new in the batch
that is both its first and its last, whatever order lines arrive in. Results are
written per batch id, so a replayed batch overwrites its own folder and a restart
emits no value twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def first_seen_stream(lines: DataFrame) -> DataFrame:
    """Running ``[line, first, first_batch, last_batch]``, ``first`` as an ``(arrived_at, line_id)`` struct."""
    return lines.filter(F.col("line").isNotNull()).withColumn("batch", F.current_timestamp()).groupBy("line").agg(
        F.min(F.struct("arrived_at", "line_id")).alias("first"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    )


def _append_new(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.filter("first_batch = last_batch").select(
            "line", F.col("first.line_id").alias("first_line_id"), F.col("first.arrived_at").alias("first_arrived_at")
        ).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def start_first_seen(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = first_seen_stream(lines).writeStream.outputMode("update")
    w = w.option("checkpointLocation", checkpoint).queryName("first_seen_lines")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(_append_new(out)).start()


def first_seen(spark: SparkSession, out: str) -> DataFrame:
    """``[line, first_line_id, first_arrived_at]``, one row per line value."""
    return spark.read.parquet(out).select("line", "first_line_id", "first_arrived_at")

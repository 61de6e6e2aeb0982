"""Running word counts, running score averages and hourly word counts.

Running totals use update mode: after each micro-batch, the keys whose
totals changed are appended to a change log, in a folder per batch id that
a replayed batch overwrites. Totals only grow, so the current result is the
largest total logged per key; the log is small (one row per changed key per
batch) and the state store holds the running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linework.functions.text import words
from linework.operators import ingest


def read_line_stream(spark: SparkSession, source: str, schema: StructType | str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``source``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _log_changes(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _start(df: DataFrame, out: str, checkpoint: str, mode: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(_log_changes(out)).start()


# ------------------------------------------------------------------ word count

def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running ``[word, n]``; each ``line_id`` counts once across batches and restarts.

    Every id seen stays in the state store, so a line counts however late it
    arrives and a copy never counts again. For long streams keep the state on disk
    (``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider).
    """
    unique = lines.select("line_id", "line").dropDuplicates(["line_id"])
    return unique.select(F.explode(words("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def start_word_count(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(word_count_stream(lines), out, checkpoint, "update", available_now, "running_word_count")


def current_word_count(spark: SparkSession, out: str) -> DataFrame:
    """The running word count as of the last finished batch: ``[word, n]``."""
    return spark.read.parquet(out).groupBy("word").agg(F.max("n").alias("n"))


# ------------------------------------------------------------------ score average

def score_stream(lines: DataFrame) -> DataFrame:
    """Running ``[name, lines, total]`` over the valid score lines."""
    valid = ingest.classify_score_lines(lines).filter(F.col("score").isNotNull())
    return valid.groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("score").cast("bigint")).alias("total")
    )


def start_score_average(lines: DataFrame, out: str, rejects: str, checkpoint: str,
                        available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the running average and the side stream of malformed lines."""
    q1 = _start(score_stream(lines), out, f"{checkpoint}/totals", "update", available_now, "running_score_average")
    bad = ingest.classify_score_lines(lines).filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    w = bad.writeStream.outputMode("append").format("parquet").option("path", rejects)
    w = w.option("checkpointLocation", f"{checkpoint}/rejects").queryName("score_rejects")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return q1, w.start()


def current_score_average(spark: SparkSession, out: str) -> DataFrame:
    """``[name, lines, average]`` as of the last finished batch."""
    latest = spark.read.parquet(out).groupBy("name").agg(
        F.max_by(F.struct("lines", "total"), F.col("lines")).alias("t")
    )
    return latest.select(
        "name", F.col("t.lines").alias("lines"), F.expr("CAST(t.total div t.lines AS INT)").alias("average")
    )


# ------------------------------------------------------------------ hourly word counts

def on_time(lines: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    return lines.filter(F.col("written_at").isNotNull() & (delay <= max_delay_seconds * 1_000_000))


def late(lines: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """``[line_id, path, delay_seconds]`` for lines that are not on time, each id once."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    rows = lines.filter(F.col("written_at").isNull() | (delay > max_delay_seconds * 1_000_000))
    return rows.dropDuplicates(["line_id"]).select("line_id", "path", (delay / 1_000_000).alias("delay_seconds"))


def hourly_stream(lines: DataFrame, max_delay_seconds: int = 3600, disorder_seconds: int = 3600) -> DataFrame:
    """Running ``[window, word, n]`` over on-time lines, by hour of writing.

    An on-time line is written at most ``max_delay_seconds`` before it arrives, and
    files may bring lines up to ``disorder_seconds`` out of arrival order. The
    watermark on the writing time stays behind both, so it never passes a line still
    to come; hours behind it are closed and leave the state, as do their line ids.
    """
    behind = max_delay_seconds + disorder_seconds + 1
    ok = on_time(lines, max_delay_seconds).withWatermark("written_at", f"{behind} seconds")
    unique = ok.dropDuplicates(["line_id", "written_at"])
    # Only the window itself carries the watermark that lets closed hours go.
    exploded = unique.select(F.window("written_at", "1 hour").alias("window"), F.explode(words("line")).alias("word"))
    return exploded.groupBy("window", "word").agg(F.count(F.lit(1)).alias("n"))


def start_hourly(lines: DataFrame, out: str, late_out: str, checkpoint: str, available_now: bool = True,
                 max_delay_seconds: int = 3600) -> tuple[StreamingQuery, StreamingQuery]:
    q1 = _start(hourly_stream(lines, max_delay_seconds), out, f"{checkpoint}/hourly", "update",
                available_now, "hourly_word_counts")
    w = late(lines, max_delay_seconds).writeStream.outputMode("append").format("parquet").option("path", late_out)
    w = w.option("checkpointLocation", f"{checkpoint}/late").queryName("late_lines")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return q1, w.start()


def current_hourly(spark: SparkSession, out: str) -> DataFrame:
    counts = spark.read.parquet(out).select(F.col("window.start").alias("window_start"), "word", "n")
    return counts.groupBy("window_start", "word").agg(F.max("n").alias("n"))


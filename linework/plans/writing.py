"""When the corpus files were written: missing times, sessions, and files written at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.timeline import carried, in_ranges, running_total
from linework.plans.corpus import unique_lines

#: A longer pause than this ends a session, in seconds.
PAUSE = 300


def writing_time_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each line's writing time, or that of the nearest earlier line of its file: ``[line_id, path, written_at, filled]``."""
    lines = unique_lines(spark, root, ("path", "byte_offset", "written_at"), skip_null_lines=False)
    lines = in_ranges(lines, "path", "byte_offset", "line_id")
    known = carried(lines, ["path"], ["byte_offset", "line_id"], "written_at", "known_at")
    filled = F.col("written_at").isNull() & F.col("known_at").isNotNull()
    return known.select("line_id", "path", F.col("known_at").alias("written_at"), filled.alias("filled"))


def writing_sessions(spark: SparkSession, root: str, pause: float = PAUSE) -> DataFrame:
    """Times of writing parted by pauses: ``[path, session_start, session_end, lines]``."""
    lines = unique_lines(spark, root, ("path", "written_at"), skip_null_lines=False).filter("written_at is not null")
    times = in_ranges(lines.groupBy("path", "written_at").agg(F.count(F.lit(1)).alias("n")), "path", "written_at")
    times = carried(times, ["path"], ["written_at"], "written_at", "previous", current=False)
    waited = F.unix_micros("written_at") - F.unix_micros("previous")
    begins = F.when(F.col("previous").isNull() | (waited > round(pause * 1_000_000)), F.col("written_at"))
    times = carried(times.withColumn("begins", begins), ["path"], ["written_at"], "begins", "session_start")
    return times.groupBy("path", "session_start").agg(F.max("written_at").alias("session_end"), F.sum("n").alias("lines"))


def files_at_once(spark: SparkSession, root: str, pause: float = PAUSE) -> DataFrame:
    """How many files are being written, whenever that changes: ``[since, files]``.

    A file is being written throughout a session, its last microsecond included.
    """
    sessions = writing_sessions(spark, root, pause)
    after = F.timestamp_micros(F.unix_micros("session_end") + 1)
    changes = F.array(
        F.struct(F.col("session_start").alias("since"), F.lit(1).alias("change")),
        F.struct(after.alias("since"), F.lit(-1).alias("change")),
    )
    moments = sessions.select(F.inline(changes)).groupBy("since").agg(F.sum("change").alias("change")).filter("change != 0")
    return running_total(in_ranges(moments, "since"), [], ["since"], "change", "files").select("since", "files")


_LINES_SQL = "(SELECT DISTINCT line_id, path, byte_offset, timezone('UTC', written_at) AS written_at FROM corpus_lines)"

WRITING_TIME_FILL_SQL = f"""
SELECT line_id, path, known_at AS written_at, written_at IS NULL AND known_at IS NOT NULL AS filled
FROM (SELECT *, last_value(written_at IGNORE NULLS) OVER (
          PARTITION BY path ORDER BY byte_offset, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known_at
      FROM {_LINES_SQL})
"""

WRITING_SESSIONS_SQL = f"""
SELECT path, min(written_at) AS session_start, max(written_at) AS session_end, count(*) AS lines
FROM (SELECT path, written_at, sum(CAST(begins AS INT)) OVER (PARTITION BY path ORDER BY written_at RANGE UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, coalesce(written_at - lag(written_at) OVER (PARTITION BY path ORDER BY written_at) > INTERVAL 5 MINUTE, true) AS begins
            FROM {_LINES_SQL} WHERE written_at IS NOT NULL))
GROUP BY path, session
"""

FILES_AT_ONCE_SQL = f"""
SELECT since, CAST(sum(change) OVER (ORDER BY since) AS BIGINT) AS files
FROM (SELECT since, sum(change) AS change
      FROM (SELECT session_start AS since, 1 AS change FROM ({WRITING_SESSIONS_SQL})
            UNION ALL SELECT session_end + INTERVAL 1 MICROSECOND, -1 FROM ({WRITING_SESSIONS_SQL}))
      GROUP BY since HAVING sum(change) <> 0)
"""

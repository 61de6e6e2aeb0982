"""Which corpus files are complete, and which bytes of the others are still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.timeline import carried, in_ranges, running_total
from linework.plans.corpus import corpus_lines
from linework.session import materialize, scratch_path
from linework.sources.fs import refuse_existing
from linework.sources.tables import unique_by_id

DEFAULT_MOMENT = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _covered(lines: DataFrame) -> DataFrame:
    """The bytes that lines cover: ``[path, first, after, n]``, ``after`` being the byte behind the last.

    The length of an unreadable line is unknown; it reaches up to the next line of its file.
    """
    readable = lines.filter("size is not null").select("path", F.col("byte_offset").alias("first"), (F.col("byte_offset") + F.col("size")).alias("after"), F.lit(1).alias("n"))
    starts = lines.groupBy("path", "byte_offset").agg(F.count(F.when(F.col("size").isNull(), 1)).alias("n"))
    from_end = in_ranges(starts.withColumn("back", -F.col("byte_offset")), "path", "back")
    unreadable = carried(from_end, ["path"], ["back"], "byte_offset", "next", current=False).filter("n > 0")
    unreadable = unreadable.select("path", F.col("byte_offset").alias("first"), F.coalesce("next", F.col("byte_offset") + 1).alias("after"), "n")
    spans = readable.unionByName(unreadable).filter("after > 0")
    return spans.withColumn("first", F.greatest("first", F.lit(0)))


def byte_cover(lines: DataFrame) -> DataFrame:
    """How many lines cover each stretch of a file: ``[path, first_byte, last_byte, depth]``.

    ``lines`` holds ``[path, byte_offset, size]``. Only where the number changes is a row
    kept, so a file without gaps is one stretch however many lines it has.
    """
    ends = F.array(F.struct(F.col("first").alias("at"), F.col("n").alias("change")), F.struct(F.col("after").alias("at"), (-F.col("n")).alias("change")))
    changes = _covered(lines).select("path", F.inline(ends)).groupBy("path", "at").agg(F.sum("change").alias("change"))
    changes = in_ranges(changes.filter("change != 0"), "path", "at")
    depths = running_total(changes, ["path"], ["at"], "change", "depth")
    stretches = carried(depths, ["path"], ["at"], "at", "since", current=False)
    stretches = stretches.select("path", F.coalesce("since", F.lit(0)).alias("first_byte"), (F.col("at") - 1).alias("last_byte"), (F.col("depth") - F.col("change")).alias("depth"))
    return stretches.filter("last_byte >= first_byte")


def run_load_audit_job(spark: SparkSession, input_root: str, missing: str, moment: dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    """Per file, the bytes that no line or several lines cover: ``[path, lines, missing_bytes, repeated_bytes]``.

    Only lines that had arrived before ``moment`` count. Each missing range is written to
    the new table ``missing`` as ``[path, first_byte, last_byte]``, to wait for or load again.
    """
    refuse_existing(spark, missing)
    size = F.octet_length("line") + F.lit(1)  # with the line break
    arrived = corpus_lines(spark, input_root).filter(F.col("arrived_at") < F.lit(moment))
    lines = materialize(unique_by_id(arrived.select("line_id", "path", "byte_offset", size.cast("bigint").alias("size"))), "line-sizes")
    cover = materialize(byte_cover(lines).filter("depth != 1"), "byte-cover")
    cover.filter("depth = 0").select("path", "first_byte", "last_byte").write.parquet(missing)
    length = F.col("last_byte") - F.col("first_byte") + 1
    faults = cover.groupBy("path").agg(
        F.sum(F.when(F.col("depth") == 0, length)).alias("missing_bytes"), F.sum(F.when(F.col("depth") > 1, length)).alias("repeated_bytes")
    )
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines")).join(faults, "path", "left")
    return files.select("path", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_bytes", "repeated_bytes")])


def load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`run_load_audit_job` with its missing ranges in a new folder under the checkpoint folder."""
    return run_load_audit_job(spark, root, scratch_path(spark, "missing-bytes"))


LOAD_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT line_id, path, byte_offset, strlen(line) + 1 AS size FROM corpus_lines
           WHERE arrived_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'),
     nexts AS (SELECT path, byte_offset, lead(byte_offset) OVER (PARTITION BY path ORDER BY byte_offset) AS next
               FROM (SELECT DISTINCT path, byte_offset FROM l)),
     spans AS (SELECT path, greatest(byte_offset, 0) AS a, coalesce(byte_offset + size, next, byte_offset + 1) AS b
               FROM l JOIN nexts USING (path, byte_offset)),
     ends AS (SELECT path, pos, sum(change) AS change
              FROM (SELECT path, a AS pos, 1 AS change FROM spans WHERE b > 0
                    UNION ALL SELECT path, b, -1 FROM spans WHERE b > 0
                    UNION ALL SELECT DISTINCT path, 0, 0 FROM l) GROUP BY ALL),
     parts AS (SELECT path, sum(change) OVER w AS depth, lead(pos) OVER w - pos AS size FROM ends WINDOW w AS (PARTITION BY path ORDER BY pos))
SELECT path, (SELECT count(*) FROM l WHERE l.path = parts.path) AS lines,
       CAST(coalesce(sum(size) FILTER (depth = 0), 0) AS BIGINT) AS missing_bytes,
       CAST(coalesce(sum(size) FILTER (depth > 1), 0) AS BIGINT) AS repeated_bytes
FROM parts GROUP BY path
"""

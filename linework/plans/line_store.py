"""The corpus lines as one stored table, split by day of writing.

Many small text files become a few large Parquet files a day, so a day can be read by
itself. Unreadable lines go to a table of their own. Loading skips lines that are stored
already, so a load that broke off, or was run twice, is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.dates import utc_day
from linework.plans.corpus import UNIQUE_LINES_SQL, corpus_lines
from linework.session import scratch_path
from linework.sources.fs import path_exists
from linework.sources.tables import unique_by_id

LINES = "line_id bigint, path string, byte_offset bigint, line string, day date"
UNREADABLE = "line_id bigint, path string, byte_offset bigint"


class LineStore:
    """Stored lines and the unreadable lines set aside, both under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def lines(self) -> DataFrame:
        return self._read("lines", LINES)

    def unreadable(self) -> DataFrame:
        """``[line_id, path, byte_offset]`` of lines without text."""
        return self._read("unreadable", UNREADABLE)

    def load(self, lines: DataFrame) -> None:
        """Add the lines (``[line_id, path, byte_offset, line, written_at]``) that are not stored yet."""
        at = ["line_id", "path", "byte_offset"]
        good = lines.filter("line is not null").select(*at, "line", utc_day("written_at").alias("day"))
        fresh = unique_by_id(good.join(self.lines().select("line_id"), "line_id", "left_anti"))
        # Rebalancing gives a day one file, or several if it is large.
        fresh.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(f"{self.folder}/lines")
        bad = lines.filter("line is null").select(*at).join(self.unreadable().select("line_id"), "line_id", "left_anti")
        unique_by_id(bad).write.mode("append").parquet(f"{self.folder}/unreadable")


def corpus_table_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the corpus into the store in ``folder``: ``[line_id, path, byte_offset, line, day]``."""
    store = LineStore(spark, folder or scratch_path(spark, "line-store"))
    store.load(corpus_lines(spark, root))
    return store.lines()


CORPUS_TABLE_SQL = f"""
SELECT line_id, path, byte_offset, line, CAST(timezone('UTC', written_at) AS DATE) AS day FROM {UNIQUE_LINES_SQL}
"""

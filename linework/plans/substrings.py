"""Search for any piece of text within the corpus lines, from a stored index.

The index lists, for every run of three characters, the lines that hold it. A search
intersects the lists of its text's runs and checks only the lines that are left. Lines are
stored in blocks, of which only those with such lines are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.plans.corpus import UNIQUE_LINES_SQL, WORD_COUNT_SQL, unique_lines, word_count
from linework.session import scratch_path
from linework.sources.fs import path_exists
from linework.sources.tables import dealt_by, tasks_for

RUN = 3
#: Runs of a long text that are looked up; the lines found are checked for all of it anyway.
MAX_RUNS = 64


class SubstringIndex:
    """Stored lines and their runs of characters, both under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, blocks: int = 64):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.blocks = blocks

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.folder}/runs/_SUCCESS")

    def build(self, lines: DataFrame) -> None:
        """Store ``lines`` (``[line_id, path, line]``, one row per id, no null line)."""
        stored = lines.select("line_id", "path", "line", self._block().alias("block"))
        stored.repartition("block").write.partitionBy("block").parquet(f"{self.folder}/lines")
        # Shorter runs stand at the end of a line, so that every character begins one.
        runs = F.array_distinct(F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{1,{RUN}}}))"), F.lit(1)))
        # The lines are dealt out, not their runs, which take many times the room.
        dealt = dealt_by(self._lines(), "line_id", tasks_for(self.spark, f"{self.folder}/lines"))
        listed = dealt.select(F.explode(runs).alias("run"), "line_id")
        # In order of the runs, a search skips all parts of each file but those with its own.
        listed.sortWithinPartitions("run", "line_id").write.parquet(f"{self.folder}/runs")

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("line_id"), F.lit(self.blocks)).cast("int")

    def _lines(self) -> DataFrame:
        return self.spark.read.schema("line_id bigint, path string, line string, block int").parquet(f"{self.folder}/lines")

    def search(self, text: str) -> DataFrame:
        """``[line_id, path, hits]`` of lines that hold ``text``; ``hits`` counts overlapping places too."""
        if not text:
            raise ValueError("there is nothing to search for")
        listed = self.spark.read.parquet(f"{self.folder}/runs")
        if len(text) < RUN:
            found = listed.filter(F.col("run").startswith(text)).select("line_id").distinct()
        else:
            runs = sorted({text[i : i + RUN] for i in range(len(text) - RUN + 1)})[:MAX_RUNS]
            found = listed.filter(F.col("run").isin(runs)).groupBy("line_id").count()
            found = found.filter(F.col("count") == len(runs)).drop("count")
        quoted = "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        lines = self._lines().join(found.withColumn("block", self._block()), ["block", "line_id"]).filter(F.contains("line", F.lit(text)))
        return lines.select("line_id", "path", F.regexp_count("line", F.lit(f"(?={quoted})")).cast("bigint").alias("hits"))


def _inside_of_a_word(spark: SparkSession, root: str) -> str | None:
    """The most frequent word from place 100 on with six or more characters, without its first and last one."""
    counts = word_count(spark, root)
    order = [F.desc("n"), "word"]
    top = counts.orderBy(*order).limit(99).select("word")
    word = counts.join(top, "word", "left_anti").filter(F.char_length("word") >= 6).orderBy(*order).first()
    return word and word["word"][1:-1]


def substring_search(spark: SparkSession, root: str, text: str | None = None, folder: str | None = None) -> DataFrame:
    """Every line that holds ``text``, also inside words: ``[line_id, path, hits]``.

    The index in ``folder`` is built if it is not there. Without a text, the inside of a
    fairly frequent word is searched.
    """
    index = SubstringIndex(spark, folder or scratch_path(spark, "substring-index"))
    if not index.exists():
        index.build(unique_lines(spark, root, ("path", "line")).select("line_id", "path", "line"))
    text = text or _inside_of_a_word(spark, root)
    if text is None:
        return spark.createDataFrame([], "line_id bigint, path string, hits bigint")
    return index.search(text)


SUBSTRING_SEARCH_SQL = f"""
WITH ranked AS (SELECT word, row_number() OVER (ORDER BY n DESC, word) AS place FROM ({WORD_COUNT_SQL})),
     chosen AS (SELECT substr(word, 2, length(word) - 2) AS s FROM ranked WHERE place >= 100 AND length(word) >= 6 ORDER BY place LIMIT 1)
SELECT line_id, path, len(list_filter(range(1, length(line) + 1), lambda i: substr(line, i, length(s)) = s)) AS hits
FROM {UNIQUE_LINES_SQL}, chosen WHERE contains(line, s)
"""

"""Distinct and frequent words of any range of days, answered from small daily summaries.

A day's summary holds a sketch of its different words and the exact counts of the words
that make up at least ``KEPT_SHARE`` of it. What a range's counts leave out of a word is
below that share of the range, so words above 1% are always found, and none below 0.5%.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.dates import utc_day
from linework.functions.text import words
from linework.plans.corpus import unique_lines
from linework.session import materialize, scratch_path
from linework.sources.fs import path_exists

KEPT_SHARE = 0.002
FREQUENT_SHARE = 0.0075
#: Log2 of the sketch's registers: the estimate is off by less than 1% as a rule.
SKETCH_BITS = 14
DAYS = "total bigint, sketch binary, frequent array<struct<word: string, n: bigint>>, day date"
DEFAULT_RANGES = (
    (dt.date(2026, 1, 1), dt.date(2026, 1, 31)),
    (dt.date(2026, 2, 1), dt.date(2026, 2, 28)),
    (dt.date(2026, 1, 1), dt.date(2026, 2, 28)),
)


class DayVocabulary:
    """Stored summaries, one row per day, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def days(self) -> DataFrame:
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], DAYS)
        return self.spark.read.schema(DAYS).parquet(self.folder)

    def add(self, lines: DataFrame) -> None:
        """Summarize the days of ``lines`` (``[line, written_at]``) that are not stored yet."""
        new = lines.withColumn("day", utc_day("written_at")).filter("day is not null")
        new = new.join(F.broadcast(self.days().select("day")), "day", "left_anti")  # one row per day
        counts = new.select("day", F.explode(words("line")).alias("word")).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
        counts = materialize(counts, "daily-words")
        totals = counts.groupBy("day").agg(F.sum("n").alias("total"), F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))
        kept = counts.join(totals.select("day", "total"), "day").filter(F.col("n") >= KEPT_SHARE * F.col("total"))
        frequent = kept.groupBy("day").agg(F.collect_list(F.struct("word", "n")).alias("frequent"))
        summaries = totals.join(frequent, "day", "left").select("total", "sketch", "frequent", "day")
        summaries.repartition("day").write.mode("append").partitionBy("day").parquet(self.folder)

    def of_ranges(self, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
        """``[first_day, last_day, distinct_words, frequent]`` for each range of days, both ends included."""
        asked = self.spark.createDataFrame(sorted(set(ranges)), "first_day date, last_day date")
        key = ["first_day", "last_day"]
        by_day = asked.filter("first_day <= last_day").select(*key, F.explode(F.sequence("first_day", "last_day")).alias("day"))
        found = by_day.join(self.days(), "day")
        totals = found.groupBy(*key).agg(F.sum("total").alias("total"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"))
        counts = found.select(*key, F.inline("frequent")).groupBy(*key, "word").agg(F.sum("n").alias("n"))
        often = counts.join(totals, key).filter(F.col("n") > FREQUENT_SHARE * F.col("total"))
        often = often.groupBy(*key).agg(F.sort_array(F.collect_list("word")).alias("frequent"))
        answers = asked.join(totals, key, "left").join(often, key, "left")
        none = F.array().cast("array<string>")
        return answers.select(*key, F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"), F.coalesce("frequent", none).alias("frequent"))


def day_range_vocabulary(spark: SparkSession, root: str, ranges: Sequence[tuple[dt.date, dt.date]] = DEFAULT_RANGES,
                         folder: str | None = None) -> DataFrame:
    """How many and which frequent words each range of days has: ``[first_day, last_day, distinct_words, frequent]``.

    The lines are read only if ``folder`` holds no summaries yet.
    """
    folder = folder or scratch_path(spark, "day-vocabulary")
    store = DayVocabulary(spark, folder)
    if not path_exists(spark, folder):
        store.add(unique_lines(spark, root, ("line", "written_at")))
    return store.of_ranges(ranges)

"""Passages that a corpus file has in common with other files, however lines are broken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions.text import has_word, words
from linework.operators.timeline import carried, in_ranges
from linework.plans.corpus import WORD_SQL, corpus_lines
from linework.session import materialize
from linework.sources.tables import dealt_by, table_path, tasks_for

#: Bytes of a file in which lines begin that are put together at once; a long file is many such pieces.
PIECE_BYTES = 1 << 16


def file_pieces(spark: SparkSession, root: str) -> DataFrame:
    """``[path, piece, text]``: the lines of each piece of a file in order, each once, as one text with a word at least."""
    piece = F.floor(F.col("byte_offset") / PIECE_BYTES).alias("piece")
    lines = corpus_lines(spark, root).filter(has_word("line")).select("path", piece, "byte_offset", "line_id", "line")
    dealt = dealt_by(lines, ["path", "piece"], tasks_for(spark, table_path(root, "corpus_lines"))).distinct()
    ordered = F.sort_array(F.collect_list(F.struct("byte_offset", "line_id", "line")))["line"]
    return dealt.groupBy("path", "piece").agg(F.array_join(ordered, " ").alias("text"))


def _runs(of: str, starts: Column, first: Column, length: int) -> Column:
    """The runs that begin at the first ``starts`` words of the array ``of``, whose first word is at ``first``."""

    def placed(i: Column) -> Column:
        run = F.slice(of, i + 1, length)
        return F.struct((first + i).alias("at"), F.xxhash64(run).alias("run"), F.xxhash64(F.lit("check"), run).alias("check"))

    return F.transform(F.sequence(F.lit(0), starts - 1), placed)


def word_runs(pieces: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Every run of ``length`` words of a file's text, and where the pieces of :func:`file_pieces` begin.

    Runs are ``[path, piece, at, run, check]``: the place of the first word in its piece, from
    0, and two 64-bit hashes. The second table is ``[path, piece, before]``, the file's words
    before the piece. Only the words at the ends of pieces are brought together with others.
    """
    split = pieces.select("path", "piece", words("text").alias("words")).withColumn("n", F.size("words"))
    within = split.filter(F.col("n") >= length).select("path", "piece", F.inline(_runs("words", F.col("n") - (length - 1), F.lit(0), length)))
    last = F.least("n", F.lit(length - 1))
    ends = split.select("path", "piece", "n", F.slice("words", 1, length - 1).alias("head"), F.slice("words", F.col("n") - last + 1, last).alias("tail"))
    order = Window.partitionBy("path").orderBy("piece")
    # Each piece has a word, so so many pieces have the words that are needed.
    following = F.flatten(F.collect_list("head").over(order.rowsBetween(1, length - 1)))
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = materialize(ends.select("path", "piece", "n", before.alias("before"), F.size("tail").alias("last"),
                                   F.concat("tail", F.slice(following, 1, length - 1)).alias("words")), "piece-ends")
    starts = F.least(F.col("last"), F.size("words") - (length - 1))
    across = ends.filter(starts > 0).select("path", "piece", F.inline(_runs("words", starts, F.col("n") - F.col("last"), length)))
    return within.unionByName(across), ends.select("path", "piece", "before")


def shared_passages(spark: SparkSession, root: str, length: int = 8) -> DataFrame:
    """``[path, first_word, words, also_in]``: the longest passages of at least ``length`` words found elsewhere.

    ``also_in`` is the first other path that holds the passage's first ``length`` words.
    """
    runs, begins_at = word_runs(materialize(file_pieces(spark, root), "file-pieces"), length)
    # Runs are shuffled once; those of one file only go no further.
    same = Window.partitionBy("run", "check")
    held = runs.withColumn("first", F.min("path").over(same))
    held = held.withColumn("second", F.min(F.when(F.col("path") != F.col("first"), F.col("path"))).over(same)).filter("second is not null")
    reused = materialize(held.select("path", "piece", "at", F.expr("if(path = first, second, first)").alias("other")), "reused-runs")
    reused = reused.join(begins_at, ["path", "piece"]).select("path", (F.col("before") + F.col("at") + 1).alias("pos"), "other")
    reused = carried(in_ranges(reused, "path", "pos"), ["path"], ["pos"], "pos", "previous", current=False)
    begins = F.when(F.col("previous").isNull() | (F.col("previous") < F.col("pos") - 1), F.col("pos"))
    reused = carried(reused.withColumn("begins", begins), ["path"], ["pos"], "begins", "first_word")
    found = reused.groupBy("path", "first_word").agg(F.count(F.lit(1)).alias("runs"), F.min_by("other", "pos").alias("also_in"))
    return found.select("path", "first_word", (F.col("runs") + length - 1).alias("words"), "also_in")


SHARED_PASSAGES_SQL = f"""
WITH split AS (SELECT path, byte_offset, line_id, regexp_extract_all(line, {WORD_SQL}) AS w
               FROM (SELECT DISTINCT line_id, path, byte_offset, line FROM corpus_lines WHERE line IS NOT NULL)),
     numbered AS (SELECT path, word, row_number() OVER (PARTITION BY path ORDER BY byte_offset, line_id, i) AS pos
                  FROM (SELECT path, byte_offset, line_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split)),
     runs AS (SELECT path, pos, list(word) OVER (PARTITION BY path ORDER BY pos ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
              FROM numbered),
     held AS (SELECT run, list_sort(list_distinct(list(path))) AS paths FROM runs WHERE len(run) = 8 GROUP BY run),
     reused AS (SELECT path, pos, if(path = paths[1], paths[2], paths[1]) AS other, pos - row_number() OVER (PARTITION BY path ORDER BY pos) AS island
                FROM runs JOIN held USING (run) WHERE len(paths) > 1)
SELECT path, min(pos) AS first_word, count(*) + 7 AS words, arg_min(other, pos) AS also_in FROM reused GROUP BY path, island
"""

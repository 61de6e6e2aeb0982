"""One gradebook from score files that hold one subject each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import doc_name
from linework.operators.relational import truncated_div
from linework.plans import names, scores
from linework.plans.loaders import REJECT_COLUMNS
from linework.session import materialize, scratch_path
from linework.sources.fs import refuse_existing
from linework.sources.sinks import kv_text_sink


def gradebook(spark: SparkSession, root: str) -> DataFrame:
    """Each person's average in each subject: ``[name, subject, scores, average]``.

    A subject is the start of a score file's name, up to its first ``_``. Spellings of a
    name that differ in case or in how accents are composed are one person.
    """
    subject = F.substring_index(doc_name("path"), "_", 1).alias("subject")
    lines = scores.valid_scores(spark, root).groupBy("name", subject).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("bigint")).alias("total")
    )
    lines = materialize(lines, "spelling-scores")
    people = names.main_spellings(lines, F.sum("n")).select("name", "main_name")
    merged = lines.join(people, "name").groupBy(F.col("main_name").alias("name"), "subject").agg(
        F.sum("n").alias("scores"), F.sum("total").alias("total")
    )
    return merged.select("name", "subject", "scores", truncated_div("total", "scores").alias("average"))


def run_gradebook_job(spark: SparkSession, input_root: str, output: str, quarantine: str) -> DataFrame:
    """Write ``name<TAB>subject:average;subject:average;`` lines, people and subjects in byte order.

    Malformed lines go to ``quarantine``. Returns the written :func:`gradebook` as a table.
    """
    refuse_existing(spark, output, quarantine)
    scores.score_line_rejects(spark, input_root).select(*REJECT_COLUMNS).write.parquet(quarantine)
    book = materialize(gradebook(spark, input_root), "gradebook")
    grade = F.struct("subject", F.concat("subject", F.lit(":"), F.col("average").cast("string"), F.lit(";")).alias("text"))
    grades = F.array_join(F.sort_array(F.collect_list(grade))["text"], "")
    kv_text_sink(book.groupBy("name").agg(grades.alias("grades")), output, "name", "grades", order_by=["name"])
    return book


def gradebook_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`run_gradebook_job` into a new folder under the checkpoint folder."""
    out = scratch_path(spark, "gradebook-job")
    return run_gradebook_job(spark, root, f"{out}/output", f"{out}/quarantine")


GRADEBOOK_SQL = f"""
WITH s AS (SELECT v.name, v.score, lower(nfc_normalize(v.name)) AS same,
                  split_part(regexp_extract(l.path, '[^/]*$'), '_', 1) AS subject
           FROM ({scores.VALID_SCORES_SQL}) v JOIN score_lines l USING (line_id)),
     main AS (SELECT same, first(name ORDER BY n DESC, name) AS name
              FROM (SELECT same, name, count(*) AS n FROM s GROUP BY ALL) GROUP BY same)
SELECT main.name, subject, count(*) AS scores, CAST(sum(score) // count(*) AS INT) AS average
FROM s JOIN main USING (same) GROUP BY ALL
"""

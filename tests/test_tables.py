"""Table queries against their DuckDB statements, on the small scale and on
the copy with nulls, repeated rows and repeated keys."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from linework.plans import (
    corpus, gradebook, index, kin, lines, load_audit, names, passages, scores,
    topics,
)
from linework.sources import tables as line_tables

TABLES = ("corpus_files", "corpus_lines", "number_lines", "score_lines", "kin_lines", "site_lines")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_score_rank_has_no_gaps(spark, data_dir):
    rows = scores.score_rank(spark, os.path.join(data_dir, "sf0.01")).collect()
    ranks = sorted({r["rank"] for r in rows})
    assert ranks == list(range(1, len(ranks) + 1))
    by_avg = {}
    for r in rows:
        by_avg.setdefault(r["average"], set()).add(r["rank"])
    assert all(len(v) == 1 for v in by_avg.values())
    top = max(by_avg)
    assert by_avg[top] == {1}


def test_corpus_report_laws(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    summary = corpus.file_summary(spark, root).collect()
    assert all(r["null_lines"] + r["blank_lines"] <= r["lines"] for r in summary)
    lines = {r["path"]: r["lines"] for r in summary}
    assert all(r["late_lines"] <= lines[r["path"]] for r in corpus.late_arrivals(spark, root).collect())
    occ = corpus.line_occurrences(spark, root).collect()
    assert all(1 <= r["files"] <= r["n"] for r in occ)
    assert sum(r["n"] for r in occ) == corpus.unique_lines(spark, root).count()
    tf = corpus.term_frequency(spark, root)
    wc = {r["word"]: r["n"] for r in corpus.word_count(spark, root).collect()}
    sums = {r["word"]: r["s"] for r in tf.groupBy("word").agg(F.sum("tf").alias("s")).collect()}
    assert sums == wc


def test_reports_of_empty_tables_are_empty(spark, data_dir, tmp_path):
    for table in TABLES:
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{table}.parquet"))
        rows.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    reports = (gradebook.gradebook_job, load_audit.load_audit_job, kin.related_parents, corpus.rising_words, topics.mislabelled_files)
    assert [report(spark, str(tmp_path)).count() for report in reports] == [0] * len(reports)


def test_a_large_corpus_is_dealt_out_in_bounded_shares(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    want = sorted(corpus.unique_lines(spark, root).collect())
    indexed = corpus.lines_to_index(spark, root).count()
    size = os.path.getsize(os.path.join(root, "corpus_lines.parquet"))
    monkeypatch.setattr(line_tables, "TASK_BYTES", size // 40)
    assert corpus.unique_lines(spark, root).rdd.getNumPartitions() >= 40
    assert corpus.lines_to_index(spark, root).rdd.getNumPartitions() >= 40
    assert sorted(corpus.unique_lines(spark, root).collect()) == want
    assert corpus.lines_to_index(spark, root).count() == indexed


def test_lines_of_a_file_are_counted_together(spark, data_dir, monkeypatch):
    root, columns = os.path.join(data_dir, "sf0.001"), ("line_id", "path", "line")
    want = {skip: sorted(map(str, corpus.unique_lines(spark, root, columns, skip).collect())) for skip in (True, False)}
    monkeypatch.setattr(line_tables, "TASK_BYTES", os.path.getsize(os.path.join(root, "corpus_lines.parquet")) // 40)
    dealt = corpus.unique_lines(spark, root, columns)
    tasks = dealt.withColumn("task", F.spark_partition_id()).groupBy("path").agg(F.count_distinct("task").alias("n"))
    assert {r["n"] for r in tasks.collect()} == {1} and dealt.rdd.getNumPartitions() >= 40
    for skip, rows in want.items():
        assert sorted(map(str, corpus.unique_lines(spark, root, columns, skip).collect())) == rows


def test_passages_go_on_over_the_pieces_of_a_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passages, "PIECE_BYTES", 12)
    split = []
    runs = passages.word_runs
    monkeypatch.setattr(passages, "word_runs", lambda pieces, length: split.append(pieces.count()) or runs(pieces, length))
    # Files made up for the test: b holds words 6 to 25 of a, in lines of other lengths.
    words = [f"w{i}" for i in range(1, 31)]
    rows = []
    for path, text, width in (("a", words, 1), ("b", ["x", *words[5:25], "y"], 3), ("c", ["z"] * 7, 7)):
        lines = [" ".join(text[i : i + width]) for i in range(0, len(text), width)]
        rows += [(len(rows) + i, path, sum(len(x) + 1 for x in lines[:i]), line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows + rows[:4], "line_id long, path string, byte_offset long, line string")
    table.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    found = sorted(map(tuple, passages.shared_passages(spark, str(tmp_path)).collect()))
    assert found == [("a", 6, 20, "b"), ("b", 2, 20, "a")] and split[0] > 10

"""The term-index upsert: merging equals rebuilding, and merging twice changes nothing."""

import os
import tempfile

from linework.functions.text import doc_name
from linework.operators import text
from linework.plans.index import TermIndex

SCHEMA = "line_id bigint, path string, line string"


def _rows(t):
    return sorted(tuple(r) for r in t.collect())


def test_merge_equals_rebuild_and_is_idempotent(spark):
    before = [(1, "/c/a.txt", "red fox"), (2, "/c/b.txt", "fox"), (2, "/c/b.txt", "fox"), (3, "/c/a.txt", None)]
    after = [(4, "/c/a.txt", "red red"), (5, "/d/c.txt", "den"), (1, "/c/a.txt", "red fox")]
    idx = TermIndex(spark, os.path.join(tempfile.mkdtemp(), "idx"))
    idx.build(spark.createDataFrame(before, SCHEMA))
    batch = spark.createDataFrame(after, SCHEMA)
    idx.merge(batch)
    first = _rows(idx.table())
    assert first == sorted([("red", "a.txt", 3), ("fox", "a.txt", 1), ("fox", "b.txt", 1), ("den", "c.txt", 1)])
    version = idx.version
    idx.merge(batch)
    assert idx.version == version and _rows(idx.table()) == first
    everything = spark.createDataFrame(before + after, SCHEMA).filter("line is not null").distinct()
    rebuilt = text.term_frequency(everything.select(doc_name("path").alias("doc"), "line"), "doc", "line")
    assert _rows(rebuilt) == first


def test_another_process_goes_on_from_the_newest_complete_version(spark, tmp_path):
    folder = str(tmp_path / "idx")
    first = TermIndex(spark, folder)
    first.build(spark.createDataFrame([(1, "/c/a.txt", "red fox"), (2, "/c/b.txt", "fox")], SCHEMA))
    (tmp_path / "idx" / "versions" / "000002").mkdir()  # a merge that broke off
    opened = TermIndex(spark, folder)
    assert opened.version == 1
    opened.merge(spark.createDataFrame([(3, "/c/a.txt", "red"), (1, "/c/a.txt", "red fox")], SCHEMA))
    again = TermIndex(spark, folder)
    assert again.version == 3
    assert _rows(again.table()) == [("fox", "a.txt", 1), ("fox", "b.txt", 1), ("red", "a.txt", 2)]
    assert _rows(again.ledger()) == [(1,), (2,), (3,)]
    untouched = {p for b, p in first.parts if b != -1} & {p for b, p in again.parts}
    assert len(untouched) == 1

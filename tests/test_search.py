"""Searches on small texts, and stored tables that are opened and loaded again."""

import datetime as dt
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F
from linework.plans.index import TermIndex
from linework.plans.line_store import LineStore
from linework.plans.names import main_spellings

TERMS = [("fox", "a", 2), ("den", "a", 1), ("fox", "b", 1), ("owl", "c", 4)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(TERMS, "word string, doc string, tf bigint")


def test_spellings_join_by_case_and_composition(spark):
    names = ["José", "José", "José", "JOSÉ", "Jose", "Bo", "bo"]
    rows = _rows(main_spellings(spark.createDataFrame([(n,) for n in names], "name string")))
    assert {r[0]: r[2] for r in rows} == {
        "José": "José", "José": "José", "JOSÉ": "José", "Jose": "Jose", "Bo": "Bo", "bo": "Bo",
    }


def test_removed_files_leave_the_index_for_good(spark, tmp_path):
    lines = spark.createDataFrame([(1, "/c/a", "red fox"), (2, "/d/a", "fox"), (3, "/c/b", "den")], "line_id bigint, path string, line string")
    index = TermIndex(spark, str(tmp_path / "idx"), by_path=True)
    index.build(lines)
    gone = spark.createDataFrame([("/c/a",), ("/x",)], "doc string")
    index.remove(gone)
    left = [("den", "/c/b", 1), ("fox", "/d/a", 1)]
    version = index.version
    assert _rows(index.table()) == left
    index.remove(gone)
    index.merge(lines)
    assert index.version == version == 2 and _rows(TermIndex(spark, str(tmp_path / "idx"), by_path=True).table()) == left


def test_line_store_splits_by_day_and_loads_once(spark, tmp_path):
    late = dt.datetime(2026, 1, 2, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(1, "/a", 0, "x\t​ ", late), (1, "/a", 0, "x\t​ ", late), (2, "/a", 9, "", None), (3, "/b", 0, None, late)]
    lines = spark.createDataFrame(rows, "line_id bigint, path string, byte_offset bigint, line string, written_at timestamp")
    store = LineStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        store.load(lines)
        got = {r["line_id"]: (r["line"], r["day"]) for r in store.lines().collect()}
        assert got == {1: ("x\t​ ", dt.date(2026, 1, 2)), 2: ("", None)} and store.lines().count() == 2
        assert _rows(store.unreadable()) == [(3, "/b", 0)]
    assert (tmp_path / "store" / "lines" / "day=2026-01-02").is_dir()
    assert store.lines().filter(F.col("day") == dt.date(2026, 1, 2)).count() == 1

"""Word splitting, strict integers and the line loaders, on rows built here."""

import os
from collections import Counter

import duckdb
import pytest

from linework.functions.text import words
from linework.operators import ingest
from linework.plans import kin, loaders, numbers, scores
from tests.conftest import lines_df


def _words(spark, s):
    return spark.createDataFrame([(s,)], "line string").select(words("line").alias("w")).first()["w"]


def test_separators_are_the_five_whitespace_characters(spark):
    # Vertical tab, no-break space and zero-width space stay inside words.
    assert _words(spark, " fox x\u000by\n") == ["fox", "x\u000by"]
    assert _words(spark, "a b c​\td\fe\rf") == ["a b", "c​", "d", "e", "f"]
    assert _words(spark, "") == []
    assert _words(spark, None) is None


def test_integer_reasons(spark):
    rows = ["", " 5", "5 ", "5.0", "x", "2147483648", "-2147483649", "+7", "007", "-2147483648",
            None, "٣", "５", "+", "--5", "1e3", "0x1F", "1,000", "5 "]
    df = ingest.classify_integer_lines(spark.createDataFrame([(s,) for s in rows], "line string"))
    got = {r["line"]: (r["value"], r["reason"]) for r in df.collect()}
    assert got["+7"] == (7, None) and got["007"] == (7, None) and got["-2147483648"] == (-2147483648, None)
    assert got[None] == (None, "null") and got[""] == (None, "empty")
    assert got["2147483648"] == (None, "range") and got["-2147483649"] == (None, "range")
    for bad in (" 5", "5 ", "5.0", "x", "٣", "５", "+", "--5", "1e3", "0x1F", "1,000", "5 "):
        assert got[bad] == (None, "format"), bad


def test_load_integers_fail_and_drop(spark):
    df = lines_df(spark, ["1", "2", " 5"])
    with pytest.raises(Exception, match="malformed line"):
        ingest.load_integers(df).collect()
    assert sorted(r["value"] for r in ingest.load_integers(df, on_error="drop").collect()) == [1, 2]


def test_score_lines(spark):
    rows = ["ana 90", "", " ", "ana", "ana 9.5", "ana lee 90", "bo\t-3 retake", "x 2147483648", "小林 70 late"]
    df = ingest.classify_score_lines(spark.createDataFrame([(s,) for s in rows], "line string"))
    got = {r["line"]: (r["name"], r["score"], r["reason"], r["skipped"]) for r in df.collect()}
    assert got["ana 90"] == ("ana", 90, None, False)
    assert got[""][2:] == (None, True)
    assert got[" "][2] == "blank" and got["ana"][2] == "one_word"
    assert got["ana 9.5"][2] == "format" and got["ana lee 90"][2] == "format"
    assert got["x 2147483648"][2] == "range"
    assert got["bo\t-3 retake"][:2] == ("bo", -3)
    assert got["小林 70 late"][:2] == ("小林", 70)


def test_edge_lines(spark):
    rows = ["", "ana", "a b c", "child parent extra", "child", "child\tparent", "a  b", "child x"]
    df = ingest.classify_edge_lines(spark.createDataFrame([(s,) for s in rows], "line string"))
    got = {r["line"]: (r["kind"], r["reason"], r["child"], r["parent"]) for r in df.collect()}
    assert got[""][:2] == ("reject", "blank")
    assert got["ana"][:2] == ("reject", "one_word")
    assert got["a b c"][:2] == ("reject", "many_words")
    assert got["child parent extra"][:2] == ("reject", "many_words")
    assert got["child"][0] == "header" and got["child\tparent"][0] == "header" and got["child x"][0] == "header"
    assert got["a  b"] == ("edge", None, "a", "b")


def test_split_relations_examples(spark):
    rows = ["1 Route 66", "3D Print 4", "Old 5 Mill", "8 9 Bay", "7", "no key", "", "factoryname addressed",
            "Unaddressed Mail 4", "addressID addressname", "North  Mill 01"]
    df = spark.createDataFrame([(s,) for s in rows], "line string")
    got = sorted(tuple(r) for r in ingest.split_relations(df).collect())
    assert got == sorted([
        ("factory", "66", "Route"), ("factory", "4", "Print"), ("factory", "5", "Old Mill"),
        ("address", "9", "Bay"), ("address", "7", ""), ("factory", "01", "North Mill"),
    ])


def test_drop_header_rows(spark):
    df = spark.createDataFrame([(s,) for s in ["child parent", "ana bo", "child", " child x", "children a"]], "line string")
    kept = [r["line"] for r in ingest.drop_header_rows(df, first_token="child").collect()]
    assert sorted(kept) == sorted(["ana bo", "children a"])
    df2 = spark.createDataFrame([(s,) for s in ["factoryname id", "Unaddressed Mail 3", "addressID addressname", "A 1"]], "line string")
    kept2 = [r["line"] for r in ingest.drop_header_rows(df2, contains=ingest.SITE_HEADER_MARKERS).collect()]
    assert sorted(kept2) == sorted(["addressID addressname", "A 1"])


def test_load_scores_fail_and_drop(spark):
    df = lines_df(spark, ["ana 90", "", "bo 7 late", "cy x", "dee"])
    with pytest.raises(Exception, match="malformed line"):
        ingest.load_scores(df).collect()
    rows = ingest.load_scores(df, keep=["line_id"], on_error="drop").collect()
    assert sorted(map(tuple, rows)) == [(1, "ana", 90), (3, "bo", 7)]
    assert sorted(map(tuple, ingest.load_scores(df.filter("line_id <= 3")).collect())) == [("ana", 90), ("bo", 7)]


def test_load_edges_fail_and_drop(spark):
    df = lines_df(spark, ["child parent", "ana bo", "ana bo", "bo\tcy", "child", "one", "a b c"])
    with pytest.raises(Exception, match="malformed line"):
        ingest.load_edges(df).collect()
    rows = ingest.load_edges(df, keep=["line_id"], on_error="drop").collect()
    assert sorted(map(tuple, rows)) == [(2, "ana", "bo"), (3, "ana", "bo"), (4, "bo", "cy")]
    assert ingest.load_edges(df.filter("line_id <= 5")).count() == 3


@pytest.mark.parametrize(("load", "table", "rejects"), [
    (loaders.parse_integer_lines, numbers.VALID_VALUES_SQL, numbers.INTEGER_LINE_REJECTS_SQL),
    (loaders.parse_score_lines, scores.VALID_SCORES_SQL, scores.SCORE_LINE_REJECTS_SQL),
    (loaders.parse_edge_lines, kin.PARSED_EDGES_SQL, kin.EDGE_LINE_REJECTS_SQL),
])
def test_typed_table_and_quarantine(spark, data_dir, tmp_path, load, table, rejects):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for name in ("number_lines", "score_lines", "kin_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    typed = load(spark, root, str(tmp_path / "out"))
    for found, sql in ((typed, table), (spark.read.parquet(str(tmp_path / "out" / "quarantine")), rejects)):
        want = con.sql(sql)
        assert Counter(map(tuple, found.select(*want.columns).collect())) == Counter(want.fetchall())
    with pytest.raises(FileExistsError):
        load(spark, root, str(tmp_path / "out"))

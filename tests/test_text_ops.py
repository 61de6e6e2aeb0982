"""Word operators on small rows built here, with hand-worked expectations."""

from linework.operators import text


def _docs(spark, files):
    rows = []
    for doc, content in files.items():
        for line in content.split("\n")[:-1] if content.endswith("\n") else content.split("\n"):
            rows.append((doc, line))
    return spark.createDataFrame(rows, "doc string, line string")


def test_word_count_golden(spark):
    df = _docs(spark, {"a.txt": "red fox  red\n\nRed\tfox,\n", "b.txt": " fox x\u000by\n"})
    got = sorted(tuple(r) for r in text.word_count(df).collect())
    assert got == [("Red", 1), ("fox", 2), ("fox,", 1), ("red", 2), ("x\u000by", 1)]


def test_inverted_index_golden_and_order(spark):
    df = _docs(spark, {"file1.txt": "red fox\nred\n", "file2.txt": "fox den\n", "file10.txt": "fox\n"})
    got = dict(tuple(r) for r in text.inverted_index(df, as_text=True).collect())
    assert got == {"den": "file2.txt:1;", "fox": "file1.txt:1;file10.txt:1;file2.txt:1;", "red": "file1.txt:2;"}
    arr = {r["word"]: [tuple(p) for p in r["postings"]] for r in text.inverted_index(df).collect()}
    assert arr["fox"] == [("file1.txt", 1), ("file10.txt", 1), ("file2.txt", 1)]


def test_colons_and_odd_names_stay(spark):
    df = _docs(spark, {"my notes+1.txt": "a:b a:b\n"})
    assert [tuple(r) for r in text.inverted_index(df, as_text=True).collect()] == [("a:b", "my notes+1.txt:2;")]


def test_postings_sum_to_counts_under_any_partitioning(spark):
    rows = [(f"d{i % 7}", " ".join(f"w{(i * j) % 13}" for j in range(i % 5 + 1))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc string, line string")
    counts = dict(tuple(r) for r in text.word_count(df).collect())
    for parts in (1, 3, 11):
        index = text.inverted_index(df.repartition(parts))
        sums = {r["word"]: sum(p["tf"] for p in r["postings"]) for r in index.collect()}
        assert sums == counts


def test_tokenize_positions(spark):
    df = spark.createDataFrame([(1, "  a b\t\tc "), (2, ""), (3, None), (4, " \t ")], "line_id bigint, line string")
    got = sorted(tuple(r) for r in text.tokenize_lines(df, keep=("line_id",), with_pos=True).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_bigrams(spark):
    df = spark.createDataFrame([("a b a b",), ("b",), ("",), (None,)], "line string")
    got = sorted(tuple(r) for r in text.bigrams(df).collect())
    assert got == [("a", "b", 2), ("b", "a", 1)]


def test_top_k_breaks_ties_by_bytes(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("B", 3), ("c", 1)], "word string, n bigint")
    got = [tuple(r) for r in text.top_k(counts, 3).collect()]
    assert got == [(1, "B", 3), (2, "a", 3), (3, "b", 3)]


def test_top_k_per_group(spark):
    rows = [("d1", f"w{i}", i) for i in range(10)] + [("d2", "x", 1)]
    counts = spark.createDataFrame(rows, "doc string, word string, tf bigint")
    got = sorted(tuple(r) for r in text.top_k_per_group(counts, "doc", 2, count="tf").collect())
    assert got == [("d1", 1, "w9", 9), ("d1", 2, "w8", 8), ("d2", 1, "x", 1)]


def test_search_all(spark):
    tf = spark.createDataFrame([("fox", "a", 2), ("den", "a", 1), ("fox", "b", 5), ("Fox", "c", 1)],
                               "word string, doc string, tf bigint")
    assert sorted(tuple(r) for r in text.search_all(tf, ["fox", "den", "fox"]).collect()) == [("a", 3)]
    assert sorted(tuple(r) for r in text.search_all(tf, ["fox"]).collect()) == [("a", 2), ("b", 5)]


def _py_words(s):
    import re
    return [w for w in re.split("[ \t\n\r\f]+", s) if w]


def test_word_count_matches_python_and_ignores_partitioning(spark):
    import random
    from collections import Counter
    rnd = random.Random(11)
    alphabet = ["a", "B", "é", "\u000b", " ", "​", ":", " ", "\t", "\f", "  "]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in lines] + [(None,)], "line string")
    want = Counter(w for s in lines for w in _py_words(s))
    for parts in (1, 5):
        got = {r["word"]: r["n"] for r in text.word_count(df.repartition(parts)).collect()}
        assert got == dict(want)


def test_union_distinct_laws(spark):
    from linework.operators.relational import distinct_lines, union_distinct
    a = spark.createDataFrame([(s,) for s in ["x", "x", "", "y ", "Y"]], "line string")
    b = spark.createDataFrame([(s,) for s in ["y ", "z", ""]], "line string")
    ab = sorted(r["line"] for r in union_distinct(a, b).collect())
    assert ab == sorted(r["line"] for r in union_distinct(b, a).collect()) == ["", "Y", "x", "y ", "z"]
    assert ab == sorted(r["line"] for r in union_distinct(distinct_lines(a), distinct_lines(b)).collect())
    assert ab == sorted(r["line"] for r in distinct_lines(union_distinct(a, b)).collect())

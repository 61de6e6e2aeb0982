"""Text sinks and the classic jobs: bytes, order, header and refusal."""

import glob
import os
import tempfile

import pytest

from linework.plans import gradebook, jobs, load_audit
from linework.sources.sinks import kv_text_sink, read_kv_text
from linework.sources.text_files import text_scan, text_scan_with_file


def _read_parts(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8", newline="") as h:
            out.append(h.read())
    return "".join(out)


def test_sink_orders_and_writes_raw_text(spark):
    df = spark.createDataFrame([("b", 2), ("a\tx", 1), ("B", None)], "k string, v bigint")
    out = os.path.join(tempfile.mkdtemp(), "o")
    kv_text_sink(df.repartition(3), out, "k", "v", order_by=["k"])
    assert _read_parts(out) == "B\t\na\tx\t1\nb\t2\n"
    back = sorted(tuple(r) for r in read_kv_text(spark, out).collect())
    assert back == [("B", ""), ("a\tx", "1"), ("b", "2")]
    with pytest.raises(Exception):
        kv_text_sink(df, out, "k", "v")


def test_header_written_once_first_also_when_empty(spark):
    df = spark.createDataFrame([("x", "y"), ("p", "q")], "a string, b string").repartition(4)
    out = os.path.join(tempfile.mkdtemp(), "o")
    kv_text_sink(df, out, "a", "b", header=("grandchild", "grandparent"))
    text = _read_parts(out)
    assert text.startswith("grandchild\tgrandparent\n") and text.count("grandchild") == 1
    assert sorted(text.splitlines()[1:]) == ["p\tq", "x\ty"]
    empty = os.path.join(tempfile.mkdtemp(), "e")
    kv_text_sink(df.limit(0), empty, "a", "b", header=("factoryname", "addressname"))
    assert _read_parts(empty) == "factoryname\taddressname\n"
    assert read_kv_text(spark, empty, skip_header=True).count() == 0


def test_text_scan_with_file_names(spark):
    folder = tempfile.mkdtemp()
    for name, content in {"my notes+1.txt": "a\tb\n\nc \n", "fïle 2.txt": "x\n"}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as h:
            h.write(content)
    got = sorted(tuple(r) for r in text_scan_with_file(spark, folder).collect())
    assert got == sorted([("my notes+1.txt", "a\tb"), ("my notes+1.txt", ""), ("my notes+1.txt", "c "),
                          ("fïle 2.txt", "x")])
    assert text_scan(spark, folder).count() == 4


def _tables(spark, root, **tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


LINE_SCHEMA = "line_id bigint, path string, byte_offset bigint, line string"


def test_jobs_end_to_end(spark):
    root = tempfile.mkdtemp()
    corpus_schema = LINE_SCHEMA + ", written_at timestamp, arrived_at timestamp"
    corpus = [(1, "/c/a.txt", 0, "red fox  red", None, None), (1, "/c/a.txt", 0, "red fox  red", None, None),
              (2, "/c/a.txt", 13, "", None, None), (3, "/c/b.txt", 0, "Red\tfox,", None, None),
              (4, "/c/b.txt", 9, None, None, None)]
    _tables(spark, root,
            corpus_lines=(corpus_schema, corpus),
            number_lines=(LINE_SCHEMA, [(1, "/n", 0, "10"), (2, "/n", 3, "-3"), (3, "/n", 6, "9"),
                                        (4, "/n", 8, " 9"), (5, "/n", 11, "007"), (6, "/n", 15, "9")]),
            score_lines=(LINE_SCHEMA, [(1, "/s", 0, "ana 90"), (2, "/s", 7, ""), (3, "/s", 8, "bo -3"),
                                       (4, "/s", 14, "ana\t85"), (5, "/s", 21, "bo -4"), (6, "/s", 27, "x")]),
            kin_lines=(LINE_SCHEMA, [(1, "/k", 0, "child parent"), (2, "/k", 13, "ana bo"), (3, "/k", 20, "ana cy"),
                                     (4, "/k", 27, "bo di"), (5, "/k", 33, "bo ed"), (6, "/k", 39, "cy di"),
                                     (7, "/k", 45, "a b c")]),
            site_lines=(LINE_SCHEMA, [(1, "/f", 0, "factoryname addressed"), (2, "/f", 22, "North  Mill 1"),
                                      (3, "/f", 36, "Kiln 2"), (4, "/a", 0, "1 Port Town"), (5, "/a", 12, "2 Oslo"),
                                      (6, "/a", 19, "2 Lima")]))
    base = tempfile.mkdtemp()

    def out(name):
        return os.path.join(base, name)

    jobs.run_word_count_job(spark, root, out("wc"))
    assert _read_parts(out("wc")) == "Red\t1\nfox\t1\nfox,\t1\nred\t2\n"
    jobs.run_dedup_job(spark, root, out("dd"))
    assert _read_parts(out("dd")) == "\t\nRed\tfox,\t\nred fox  red\t\n"
    jobs.run_sort_job(spark, root, out("sort"), out("sort-q"))
    assert _read_parts(out("sort")) == "1\t-3\n2\t7\n3\t9\n4\t9\n5\t10\n"
    assert [r["line_id"] for r in spark.read.parquet(out("sort-q")).collect()] == [4]
    jobs.run_score_average_job(spark, root, out("avg"), out("avg-q"))
    assert _read_parts(out("avg")) == "ana\t87\nbo\t-3\n"
    jobs.run_grandparent_job(spark, root, out("gp"), out("gp-q"))
    text = _read_parts(out("gp"))
    assert text.startswith("grandchild\tgrandparent\n")
    assert sorted(text.splitlines()[1:]) == ["ana\tdi", "ana\tdi", "ana\ted"]
    jobs.run_factory_address_job(spark, root, out("fa"))
    fa = _read_parts(out("fa")).splitlines()
    assert fa[0] == "factoryname\taddressname"
    assert sorted(fa[1:]) == ["Kiln\tLima", "Kiln\tOslo", "North Mill\tPort Town"]
    jobs.run_inverted_index_job(spark, root, out("ii"))
    assert _read_parts(out("ii")) == "Red\tb.txt:1;\nfox\ta.txt:1;\nfox,\tb.txt:1;\nred\ta.txt:2;\n"
    with pytest.raises(FileExistsError):
        jobs.run_word_count_job(spark, root, out("wc"))


def test_ordered_sink_across_many_part_files(spark):
    import random
    rnd = random.Random(9)
    keys = ["".join(rnd.choice("abcXYZé\t ") for _ in range(rnd.randint(0, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v bigint").repartition(7)
    out = os.path.join(tempfile.mkdtemp(), "o")
    # Keep the sort's partitions apart so the order spans several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kv_text_sink(df, out, "k", "v", order_by=["k"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    got = [line.rsplit("\t", 1)[0] for line in _read_parts(out).split("\n")[:-1]]
    assert got == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_title_line_stays_apart_from_data(spark, tmp_path):
    from linework.sources.sinks import kv_text_sink, read_kv_text

    for name, rows in {"one": [("k", "v"), ("a", "b")], "none": [], "like": [("a", "b"), ("a", "b")]}.items():
        df = spark.createDataFrame(rows, "k string, v string").coalesce(1)
        kv_text_sink(df, f"{tmp_path}/{name}", "k", "v", header=("a", "b"))
        assert sorted(map(tuple, read_kv_text(spark, f"{tmp_path}/{name}", skip_header=True).collect())) == sorted(rows)
        assert spark.read.text(f"{tmp_path}/{name}").count() == len(rows) + 1


def test_gradebook_merges_spellings(spark, tmp_path):
    lines = [("/s/art_1", "Ana 5"), ("/s/art_1", "ana 6 late"), ("/s/art_2", "ana -20"), ("/s/art_2", "x y"), ("/s/zoo", "ANA 7"),
             ("/s/zoo", "Jose\u0301 2147483647"), ("/s/zoo", "Jos\u00e9 2147483647"), ("/s/zoo", ""), ("/s/Bio_a_b", "ana 1")]
    _tables(spark, str(tmp_path), score_lines=(LINE_SCHEMA, [(i, p, i, text) for i, (p, text) in enumerate(lines)]))
    book = gradebook.run_gradebook_job(spark, str(tmp_path), f"{tmp_path}/book", f"{tmp_path}/rejects")
    assert {tuple(r) for r in book.collect()} == {
        ("ana", "art", 3, -3), ("ana", "zoo", 1, 7), ("ana", "Bio", 1, 1), ("Jose\u0301", "zoo", 2, 2147483647)}
    assert _read_parts(f"{tmp_path}/book") == "Jose\u0301\tzoo:2147483647;\nana\tBio:1;art:-3;zoo:7;\n"
    assert [(r.line_id, r.line) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [(3, "x y")]
    with pytest.raises(FileExistsError):
        gradebook.run_gradebook_job(spark, str(tmp_path), f"{tmp_path}/book", f"{tmp_path}/other")


def test_load_audit_finds_every_gap(spark, tmp_path):
    import datetime as dt
    import random

    rnd = random.Random(4)
    moment, hour = load_audit.DEFAULT_MOMENT, dt.timedelta(hours=1)
    rows = []
    for i in range(400):
        text = None if rnd.random() < 0.2 else "é" * rnd.randint(0, 6)
        arrived = moment + rnd.choice([-hour, -hour, -hour, 0 * hour])
        rows.append((i, rnd.choice("aaab") if i else "late", rnd.randint(-9, 2500), text, None, arrived if i else moment))
    rows += rows[:50]
    schema = LINE_SCHEMA + ", written_at timestamp, arrived_at timestamp"
    _tables(spark, str(tmp_path), corpus_lines=(schema, rows))
    files = {}
    for i, path, start, text, _, arrived in sorted(set(rows), key=str):
        if arrived < moment:
            files.setdefault(path, []).append((start, text))
    want, gaps = set(), set()
    for path, lines in files.items():
        times = {}
        for start, text in lines:
            after = min((s for s, _ in lines if s > start), default=start + 1) if text is None else start + len(text.encode()) + 1
            for byte in range(max(start, 0), after):
                times[byte] = times.get(byte, 0) + 1
        missing = {b for b in range(max(times) + 1) if b not in times}
        want.add((path, len(lines), len(missing), sum(n > 1 for n in times.values())))
        gaps |= {(path, b) for b in missing}
    found = load_audit.run_load_audit_job(spark, str(tmp_path), f"{tmp_path}/missing")
    assert {tuple(r) for r in found.collect()} == want
    ranges = spark.read.parquet(f"{tmp_path}/missing").collect()
    bytes_ = [(r.path, b) for r in ranges for b in range(r.first_byte, r.last_byte + 1)]
    assert len(bytes_) == len(gaps) and set(bytes_) == gaps
    assert not {(r.path, r.last_byte + 1) for r in ranges} & {(r.path, r.first_byte) for r in ranges}

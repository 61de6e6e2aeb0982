"""The classic jobs on small folders of text files written here, with
results worked out by hand."""

import glob
import os
import tempfile

import pytest

from linework.plans import text_jobs


def _folder(files):
    d = tempfile.mkdtemp()
    for name, content in files.items():
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as h:
            h.write(content)
    return d


def _out():
    return os.path.join(tempfile.mkdtemp(), "out"), os.path.join(tempfile.mkdtemp(), "q")


def _lines(folder):
    text = ""
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8", newline="") as h:
            text += h.read()
    return text.split("\n")[:-1]


def test_word_count(spark):
    src = _folder({"a.txt": "red fox  red\n\nRed\tfox,\n", "b.txt": " fox x\u000by\n"})
    out, _ = _out()
    text_jobs.word_count_from_text(spark, src, out)
    assert _lines(out) == ["Red\t1", "fox\t2", "fox,\t1", "red\t2", "x\u000by\t1"]


def test_dedup(spark):
    src = _folder({"a.txt": "b\na\n\na\n", "b.txt": "a \nA\nb\r\n"})
    out, _ = _out()
    text_jobs.dedup_from_text(spark, src, out)
    assert _lines(out) == ["\t", "A\t", "a\t", "a \t", "b\t"]


def test_sort_and_number(spark):
    src = _folder({"a.txt": "10\n-3\n9\n", "b.txt": "9\n007\n 5\n"})
    out, q = _out()
    text_jobs.sort_from_text(spark, src, out, q)
    assert _lines(out) == ["1\t-3", "2\t7", "3\t9", "4\t9", "5\t10"]
    assert [(r["line"], r["reason"]) for r in spark.read.parquet(q).collect()] == [(" 5", "format")]


def test_sort_of_empty_input(spark):
    src = _folder({"a.txt": ""})
    out, q = _out()
    text_jobs.sort_from_text(spark, src, out, q)
    assert _lines(out) == []


@pytest.mark.parametrize("files, want", [
    ({"a.txt": "ana 90\n\nbo -3\n小林 70 retake\n", "b.txt": "ana\t85\nbo -4\n"}, ["ana\t87", "bo\t-3", "小林\t70"]),
    ({"a.txt": "k 100\nk 100\nk 100\n", "b.txt": "k 0\n"}, ["k\t75"]),
    ({"a.txt": "k 2147483647\nk 2147483647\n"}, ["k\t2147483647"]),
])
def test_score_average(spark, files, want):
    out, q = _out()
    text_jobs.score_average_from_text(spark, _folder(files), out, q)
    assert _lines(out) == want


@pytest.mark.parametrize("files, want", [
    ({"a.txt": "child parent\nana bo\nana cy\nbo di\nbo ed\ncy di\nfay gus\n"}, ["ana\tdi", "ana\tdi", "ana\ted"]),
    ({"a.txt": "a b\nb a\nz z\nchild a\n"}, ["a\ta", "b\tb", "z\tz"]),
    ({"a.txt": "a+b c\nc d\n"}, ["a+b\td"]),
])
def test_grandparents(spark, files, want):
    out, q = _out()
    text_jobs.grandparent_from_text(spark, _folder(files), out, q)
    lines = _lines(out)
    assert lines[0] == "grandchild\tgrandparent" and sorted(lines[1:]) == sorted(want)


def test_factory_address(spark):
    src = _folder({"f.txt": "factoryname addressed\nNorth  Mill 1\nTin Works 1\nKiln 2\nForge 01\n",
                   "a.txt": "addressID addressname\n1 Port Town\n2 Oslo\n2 Lima\n3 Rome\n"})
    out, _ = _out()
    text_jobs.factory_address_from_text(spark, src, out)
    lines = _lines(out)
    assert lines[0] == "factoryname\taddressname"
    assert sorted(lines[1:]) == sorted(["North Mill\tPort Town", "Tin Works\tPort Town", "Kiln\tOslo", "Kiln\tLima"])


def test_factory_address_without_a_cap(spark):
    src = _folder({"a.txt": "".join(f"{c} 1\n" for c in "abcdefghijk") + "1 X\n"})
    out, _ = _out()
    text_jobs.factory_address_from_text(spark, src, out)
    assert sorted(_lines(out)[1:]) == [f"{c}\tX" for c in "abcdefghijk"]


def test_inverted_index(spark):
    src = _folder({"file1.txt": "red fox\nred\n", "file2.txt": "fox den\n"})
    out, _ = _out()
    text_jobs.inverted_index_from_text(spark, src, out)
    assert _lines(out) == ["den\tfile2.txt:1;", "fox\tfile1.txt:1;file2.txt:1;", "red\tfile1.txt:2;"]


def test_inverted_index_odd_file_name(spark):
    src = _folder({"my notes+1.txt": "a:b a:b\n"})
    out, _ = _out()
    text_jobs.inverted_index_from_text(spark, src, out)
    assert _lines(out) == ["a:b\tmy notes+1.txt:2;"]


def test_refuses_an_existing_folder(spark):
    src = _folder({"a.txt": "x\n"})
    out, _ = _out()
    text_jobs.word_count_from_text(spark, src, out)
    with pytest.raises(FileExistsError):
        text_jobs.word_count_from_text(spark, src, out)

"""Carried values and running sums across ranges, similar documents, near names and stored summaries."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linework.operators import near_copies, similarity
from linework.operators.timeline import carried, in_ranges, running_total
from linework.plans import corpus, names, vocabulary
from linework.plans.substrings import SubstringIndex
from linework.sources import tables


def test_values_are_carried_and_summed_across_ranges(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice("aaaaab"), i, rnd.choice([None, None, None, rnd.randint(0, 9)]), rnd.randint(-3, 3)) for i in range(400)]
    df = in_ranges(spark.createDataFrame(rows, "g string, at int, v int, n int").repartition(3), "g", "at")
    assert df.select("_range").distinct().count() > 1
    upto = {r["at"]: r["o"] for r in carried(df, ["g"], ["at"], "v", "o").collect()}
    before = {r["at"]: r["o"] for r in carried(df, ["g"], ["at"], "v", "o", current=False).collect()}
    total = {r["at"]: r["o"] for r in running_total(df, ["g"], ["at"], "n", "o").collect()}
    newest, sums = {}, Counter()
    for g, at, v, n in rows:
        assert before[at] == newest.get(g)
        newest[g] = newest.get(g) if v is None else v
        sums[g] += n
        assert (upto[at], total[at]) == (newest[g], sums[g])


@pytest.mark.parametrize("cells", [1, 6, None])
def test_similar_documents_are_exact(spark, cells):
    """Three groups of documents with few words in common, one without any, and some that are equal."""
    rnd = random.Random(2)
    docs = {}
    for i in range(60):
        words = [f"{'xyz'[i % 3]}{int(rnd.expovariate(0.1))}" for _ in range(60)] + ["all"] * rnd.randint(0, 2)
        docs[f"d{i:02}"] = Counter(words)
    docs["d59"] = docs["d02"]
    docs["alone"] = Counter(["single"])
    rows = [(d, w, n) for d, c in docs.items() for w, n in c.items()]
    found = defaultdict(list)
    for r in similarity.most_similar(spark.createDataFrame(rows, "doc string, word string, tf long"), 3, cells).orderBy("rank").collect():
        found[r.doc].append((r.other_doc, round(r.cosine, 9)))
    norm = {d: math.sqrt(sum(n * n for n in c.values())) for d, c in docs.items()}
    for d, c in docs.items():
        cosines = [(-sum(n * o[w] for w, n in c.items()) / (norm[d] * norm[e]), e) for e, o in docs.items() if e != d]
        assert found[d] == [(e, round(-x, 9)) for x, e in sorted(cosines)[:3] if x < 0]


def test_similar_documents_are_shuffled_only_as_best_matches(spark):
    """Documents that all share their words make many matches, none of which may be stored."""
    rows = [(f"d{i:02}", f"w{j}", 1 + (i * j) % 7) for i in range(40) for j in range(50)]
    found = similarity.most_similar(spark.createDataFrame(rows, "doc string, word string, tf long"), 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert found.count() == 120


def test_no_documents_are_similar_to_none(spark):
    assert similarity.most_similar(spark.createDataFrame([], "doc string, word string, tf long")).count() == 0


def _pairs(spark, rows, **options):
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc string, shingle string"), **options).collect()
    pairs = {(r.doc, r.copy_of): r.similarity for r in found}
    assert len(pairs) == len(found)
    return pairs


def test_all_near_copies_are_found(spark):
    """Pairs of documents that share 60% of their words."""
    rows = [(f"{side}{i}", f"w{i}-{j}") for i in range(150) for side, first in (("a", 0), ("b", 50)) for j in range(first, first + 200)]
    assert _pairs(spark, rows, min_similarity=0.5) == {(f"b{i}", f"a{i}"): 0.6 for i in range(150)}


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_near_copies_are_those_of_all_pairs(spark, least):
    rnd = random.Random(8)
    docs = {}
    for i in range(150):  # edited copies of earlier documents, whole copies, and short ones of common words
        kind = rnd.random()
        old = set(rnd.choice(list(docs.values()))) if docs and kind < 0.7 else set()
        if not old or 0.2 < kind < 0.7:
            old = set(rnd.sample(sorted(old), len(old) * 9 // 10)) | {f"w{rnd.randint(0, 30 if kind > 0.9 else 3000)}" for _ in range(rnd.randint(1, 9 if old else 60))}
        docs[f"d{i:03}"] = old
    first = {}
    for name, words in docs.items():
        first.setdefault(frozenset(words), name)
    want = {(name, first[frozenset(words)]): 1.0 for name, words in docs.items() if first[frozenset(words)] != name}
    for words, name in first.items():
        for others, other in first.items():
            alike = len(words & others) / len(words | others)
            if other < name and alike >= least:
                want[name, other] = alike
    rows = [(name, w) for name, words in docs.items() for w in words]
    assert len(want) > 20
    assert _pairs(spark, rows + rows[::5], min_similarity=least) == want


def test_no_files_have_no_near_copies(spark):
    assert _pairs(spark, []) == {}


def _one_error(a, b):
    """Whether one typing error that concerns no digit turns a into b."""
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        signs = {x for i in at for x in (a[i], b[i])}
        swapped = len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
        return (len(at) == 1 or swapped) and not any(s in "0123456789" for s in signs)
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short and long[i] not in "0123456789" for i in range(len(long)))


def test_names_one_error_apart(spark):
    rnd = random.Random(3)
    made_up = {"".join(rnd.choices("abé1", k=rnd.randint(1, 5))) for _ in range(250)} | {"tavi3", "tavy3", "tav3", "tvai3", "tavi4"}
    people = sorted(made_up)
    df = spark.createDataFrame([(p, i) for i, p in enumerate(people)], "name string, n long")
    want = {(a, b, i, j) for i, a in enumerate(people) for j, b in enumerate(people) if i < j and _one_error(a, b)}
    found = [tuple(r) for r in names.near_names(df).collect()]
    assert set(found) == want and len(found) == len(want)


def test_all_runs_of_a_line_are_indexed_where_the_line_is(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 200)
    texts = [(i, "f", f"line {i} of many") for i in range(60)]
    index = SubstringIndex(spark, str(tmp_path))
    index.build(spark.createDataFrame(texts, "line_id long, path string, line string"))
    runs = spark.read.parquet(f"{tmp_path}/runs").withColumn("file", F.input_file_name())
    files = runs.groupBy("line_id").agg(F.count_distinct("file").alias("n"))
    assert {r.n for r in files.collect()} == {1} and len(list((tmp_path / "runs").glob("*.parquet"))) > 8
    assert sorted(r.line_id for r in index.search("ne 1").collect()) == [1, *range(10, 20)]


def test_a_stored_index_finds_any_text(spark, tmp_path):
    texts = {1: "aaaa", 2: "a.b\tc", 3: "ab\\Ec", 4: "", 5: "日本語 \U0001f600\U0001f600 aa", 6: "x" * 300}
    lines = spark.createDataFrame([(i, "f", t) for i, t in texts.items()], "line_id long, path string, line string")
    SubstringIndex(spark, str(tmp_path)).build(lines)
    index = SubstringIndex(spark, str(tmp_path))  # as a later session would
    assert index.exists()
    for text in ["aa", "a", "a.b", "b\tc", ".", "b\\Ec", "\\E", "本語 ", "\U0001f600", "\U0001f600 ", "x" * 250, "none", "%", "aaa"]:
        want = {i: sum(t.startswith(text, at) for at in range(len(t))) for i, t in texts.items() if text in t}
        assert {r.line_id: r.hits for r in index.search(text).collect()} == want, text
    with pytest.raises(ValueError):
        index.search("")


def test_summaries_of_days_answer_for_ranges(spark, data_dir, tmp_path):
    lines = corpus.unique_lines(spark, os.path.join(data_dir, "sf0.01"), ("line", "written_at")).cache()
    store = vocabulary.DayVocabulary(spark, str(tmp_path / "days"))
    store.add(lines.filter("written_at < '2026-01-20'"))
    first = {r.day: r.total for r in store.days().collect()}
    store.add(lines)  # adds the later days only
    assert {d: n for d, n in ((r.day, r.total) for r in store.days().collect()) if d in first} == first
    by_day = defaultdict(Counter)
    for r in lines.select(vocabulary.utc_day("written_at").alias("day"), vocabulary.words("line").alias("w")).collect():
        by_day[r.day].update(r.w)
    ranges = [*vocabulary.DEFAULT_RANGES, (dt.date(2026, 1, 7), dt.date(2026, 1, 7)), (dt.date(1999, 1, 1), dt.date(1999, 1, 2))]
    for r in store.of_ranges(ranges).collect():
        counts = sum((c for d, c in by_day.items() if d and r.first_day <= d <= r.last_day), Counter())
        total = sum(counts.values())
        assert r.distinct_words == pytest.approx(len(counts), rel=0.05)
        assert {w for w, n in counts.items() if n > 0.01 * total} <= set(r.frequent)
        assert all(counts[w] >= 0.005 * total for w in r.frequent) and r.frequent == sorted(r.frequent, key=str.encode)

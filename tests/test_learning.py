"""Topic learning, near copies and the sketches, on rows built here and on
the small scale with held-out labels."""

import os
import random
import re

from pyspark.sql import functions as F

from linework.operators import learn, near_copies, sketches
from linework.plans import corpus, topics
from linework.session import materialize


def test_nearest_centroid_on_separable_topics(spark):
    rnd = random.Random(3)
    vocab = {"sea": ["wave", "tide", "salt", "shore"], "fire": ["kiln", "ash", "flame", "coal"]}
    rows = []
    for d in range(40):
        topic = "sea" if d % 2 else "fire"
        for _ in range(30):
            rows.append((f"d{d}", rnd.choice(vocab[topic] + ["the", "and"]), 1))
    tf = spark.createDataFrame(rows, "doc string, word string, tf long").groupBy("doc", "word").agg(F.sum("tf").alias("tf"))
    labels = spark.createDataFrame([(f"d{d}", "sea" if d % 2 else "fire") for d in range(30)], "doc string, label string")
    vec = learn.unit_vectors(tf)
    pred = learn.centroid_predict(vec.filter(F.col("doc").isin([f"d{d}" for d in range(30, 40)])),
                                  learn.centroid_train(vec, labels), "sea")
    got = {r["doc"]: r["label"] for r in pred.collect()}
    assert got == {f"d{d}": ("sea" if d % 2 else "fire") for d in range(30, 40)}


def test_classifier_holds_out_a_fifth(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    files = corpus.corpus_files(spark, root)
    vec = learn.unit_vectors(topics.file_term_frequency(spark, root)).checkpoint()
    labelled = files.filter(F.col("topic").isNotNull()).select(
        F.col("path").alias("doc"), F.col("topic").alias("label")).join(vec.select("doc").distinct(), "doc")
    held = labelled.withColumn("u", F.xxhash64("doc", F.lit(5)) % 5 == 0)
    train, test = held.filter(~F.col("u")).drop("u"), held.filter(F.col("u")).drop("u")
    pred = learn.centroid_predict(vec.join(test.select("doc"), "doc", "left_semi"),
                                  learn.centroid_train(vec, train), "none")
    j = pred.join(test.withColumnRenamed("label", "truth"), "doc")
    n, ok = j.count(), j.filter("label = truth").count()
    assert n > 10 and ok / n >= 0.8


def test_classifier_covers_every_unlabelled_file_with_words(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = topics.file_topic_classifier(spark, root)
    files = corpus.corpus_files(spark, root)
    with_words = corpus.unique_lines(spark, root, ("line_id", "path", "line")).filter(
        F.col("line").rlike(r"[^ \t\n\r\f]")).select("path").distinct()
    expect = files.filter(F.col("topic").isNull()).join(with_words, "path").count()
    assert out.count() == expect == out.select("path").distinct().count()
    seen = {r["topic"] for r in files.filter(F.col("topic").isNotNull()).select("topic").distinct().collect()}
    assert {r["topic"] for r in out.collect()} <= seen


def test_near_copies_finds_a_copy_and_nothing_else(spark):
    # Made-up files for the check: b nearly copies a; c is unrelated.
    rows = [("a", f"line {i} of the shared text with words") for i in range(40)]
    rows += [("b", f"line {i} of the shared text with words") for i in range(38)] + [("b", "an extra line")]
    rows += [("c", f"something else entirely number {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "doc string, line string")
    got = near_copies.near_copies(near_copies.shingles(df)).collect()
    assert [(r["doc"], r["copy_of"]) for r in got] == [("b", "a")] and got[0]["similarity"] > 0.8


def test_kmeans_separates_two_vocabularies(spark):
    rows = [(f"x{d}", w, 3) for d in range(6) for w in ("alpha", "beta", "gamma")]
    rows += [(f"y{d}", w, 3) for d in range(6) for w in ("one", "two", "three")]
    tf = spark.createDataFrame(rows, "doc string, word string, tf long")
    got = {r["doc"]: r["cluster"] for r in learn.kmeans(learn.unit_vectors(tf), 2).collect()}
    assert len({got[f"x{d}"] for d in range(6)}) == 1 and len({got[f"y{d}"] for d in range(6)}) == 1
    assert got["x0"] != got["y0"]


def test_kmeans_shuffles_no_vectors_in_its_rounds(spark, monkeypatch, capsys):
    rows = [(f"{w[0]}{d}", w, 1.0) for d in range(5) for w in ("alpha", "beta", "gamma")]

    def explained(df, name):
        if name == "kmeans-assign":
            df.explain()
        return materialize(df, name)

    monkeypatch.setattr(learn, "materialize", explained)
    found = learn.kmeans(spark.createDataFrame(rows, "doc string, word string, w double"), 3).collect()
    plans = capsys.readouterr().out
    assert len({r["cluster"] for r in found}) == 3 and len(found) == 15
    assert re.search(r"hashpartitioning\(doc", plans) and not re.search(r"hashpartitioning\([^)]*word", plans)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("kmeans")]


def test_approx_distinct_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = corpus.word_count(spark, root).count()
    est = corpus.approx_distinct_words(spark, root).first()["words"]
    assert abs(est - exact) <= 0.05 * exact
    exact_lines = corpus.distinct_lines(spark, root).count()
    est_lines = corpus.approx_distinct_lines(spark, root).first()["lines"]
    assert abs(est_lines - exact_lines) <= 0.05 * exact_lines


def test_heavy_words_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    counts = {r["word"]: r["n"] for r in corpus.word_count(spark, root).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n"] for r in corpus.heavy_words(spark, root).collect()}
    assert {w for w, n in counts.items() if n > 0.01 * total} <= set(got)
    assert all(counts[w] >= 0.005 * total and abs(n - counts[w]) <= 0.001 * total for w, n in got.items())


def test_sample_is_seeded_and_near_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    a = corpus.line_sample(spark, root)
    rows = a.collect()
    m = corpus.unique_lines(spark, root).count()
    assert abs(len(rows) - 0.01 * m) <= 4 * (0.0099 * m) ** 0.5 + 1
    assert len({r["line_id"] for r in rows}) == len(rows)
    assert sorted(r["line_id"] for r in corpus.line_sample(spark, root).collect()) == sorted(r["line_id"] for r in rows)


def test_bernoulli_by_key_keeps_copies_together(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("k"))
    kept = sketches.bernoulli_by_key(df, "k", 0.1, seed=1)
    per_key = kept.groupBy("k").count().select("count").distinct().collect()
    assert [r["count"] for r in per_key] == [4]


def test_integer_quantiles_within_rank_error(spark, data_dir):
    from linework.plans import numbers
    root = os.path.join(data_dir, "sf0.1")
    vals = sorted(r["value"] for r in numbers.valid_values(spark, root).collect())
    n = len(vals)
    got = {r["p"]: r["value"] for r in numbers.integer_quantiles(spark, root).collect()}
    prev = None
    for p, v in sorted(got.items()):
        target = -(-p * n // 1)
        first = vals.index(v) + 1
        last = first + vals.count(v) - 1
        assert first - 0.01 * n <= target <= last + 0.01 * n
        assert prev is None or v >= prev
        prev = v


def test_median_score_within_rank_error(spark, data_dir):
    from collections import defaultdict

    from linework.plans import scores
    root = os.path.join(data_dir, "sf0.01")
    per = defaultdict(list)
    for r in scores.valid_scores(spark, root).collect():
        per[r["name"]].append(r["score"])
    got = {r["name"]: r["median"] for r in scores.median_score(spark, root).collect()}
    assert set(got) == set(per)
    for name, vals in per.items():
        vals.sort()
        c = len(vals)
        target = -(-c // 2)
        first = vals.index(got[name]) + 1
        last = first + vals.count(got[name]) - 1
        slack = max(1, 0.01 * c)
        assert first - slack <= target <= last + slack


def test_every_file_of_a_chain_is_paired_with_a_neighbour(spark):
    words = [f"w{i}" for i in range(260)]
    rows = [(f"d{k}", " ".join(words[k * 12 : k * 12 + 200])) for k in range(5)] + [("e", "quite another text")]
    df = spark.createDataFrame(rows, "doc string, line string")
    got = {r["doc"]: r for r in near_copies.near_copies(near_copies.shingles(df)).collect()}
    assert set(got) == {"d1", "d2", "d3", "d4"}
    assert all(r["similarity"] >= 0.5 for r in got.values())


def test_file_of_common_words_only_keeps_a_vector(spark):
    tf = spark.createDataFrame([("a", "the", 2), ("b", "the", 1), ("b", "sea", 1)], "doc string, word string, tf long")
    vectors = learn.unit_vectors(tf)
    assert {r["doc"] for r in vectors.collect()} == {"a", "b"}
    assert learn.kmeans(vectors, 2).count() == 2


def test_replaced_labels_are_found(spark, data_dir):
    """A random tenth of the labels is replaced; most of them are named, and few others."""
    root = os.path.join(data_dir, "sf0.1")
    vectors = learn.unit_vectors(topics.file_term_frequency(spark, root)).checkpoint()
    files = corpus.corpus_files(spark, root).filter("topic is not null").select("path", "topic")
    given = {r.path: r.topic for r in files.join(vectors.select(F.col("doc").alias("path")), "path", "left_semi").collect()}
    assert len(given) >= 100
    found = wrong = replaced = 0
    for seed in range(3):
        rnd = random.Random(seed)
        changed = rnd.sample(sorted(given), len(given) // 10)
        labels = given | {p: rnd.choice(sorted(set(given.values()) - {given[p]})) for p in changed}
        table = spark.createDataFrame(list(labels.items()), "doc string, label string")
        doubted = {r.doc: r for r in learn.doubtful_labels(vectors, table).collect()}
        assert all(r.label == labels[d] != r.likely for d, r in doubted.items())
        found += sum(p in doubted and doubted[p].likely == given[p] for p in changed)
        wrong += len(set(doubted) - set(changed))
        replaced += len(changed)
    assert found >= 0.8 * replaced
    assert wrong <= 0.1 * (3 * len(given) - replaced)


def test_labels_without_company_are_not_doubted(spark):
    rows = [("a", "wave", 3), ("a", "salt", 2), ("b", "wave", 1), ("b", "salt", 1), ("c", "wave", 1), ("c", "salt", 5),
            ("d", "kiln", 2), ("e", "kiln", 2), ("e", "ash", 2), ("f", "ash", 1), ("f", "moon", 9)]
    vectors = learn.unit_vectors(spark.createDataFrame(rows, "doc string, word string, tf long"))
    labels = {"a": "sea", "b": "sea", "c": "fire", "d": "fire", "e": "fire", "f": "alone"}

    def doubted(labels):
        table = spark.createDataFrame(list(labels.items()), "doc string, label string")
        return {tuple(r) for r in learn.doubtful_labels(vectors, table).collect()}

    assert doubted(labels) == {("c", "fire", "sea")}
    assert doubted(dict.fromkeys(labels, "sea")) == doubted({}) == set()

"""Source divergence and filter interactions against plain Python versions."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from linework.llm import filter_audit, queries, source_audit

from .conftest import ODD

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _divergence(rows, min_docs, top):
    """``rows`` are (text, source, lang)."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, source, lang in rows:
        terms = TERM.findall(_lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang in {k for k, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {s: c for (k, s), c in counts.items() if k == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        for s in groups:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(-gap(p[s][t], whole[t]), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            out += [(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_of_random_sources(make_docs, monkeypatch, small):
    if small:  # many short runs, and pairs compared a few at a time
        monkeypatch.setattr(source_audit, "BLOCK_POSTINGS", 7)
        monkeypatch.setattr(source_audit, "PAIRS", 5)
        monkeypatch.setattr(source_audit, "RUN_ROWS", 3)
    rnd = random.Random(3)
    words = ["the", "The", "of", "é", "É", "日本", "don't", "x1y", "rare", "z" * 300] + [f"w{'abcdefghij'[i]}" for i in range(10)]
    rows = [
        (i, " ".join(rnd.choices(words, range(len(words), 0, -1), k=rnd.randint(0, 9))), rnd.choice(["a"] * 5 + ["b", "c", None]), rnd.choice(["en", "fr", None]))
        for i in range(240)
    ]
    rows.append((999, "1 2 3", "wordless", "en"))
    rows.append((1000, "alone", "only", "xx"))
    found = source_audit.source_divergence(make_docs(rows).repartition(5), min_docs=10, top_terms=4).collect()
    assert sorted(map(tuple, found)) == _divergence([r[1:] for r in rows], 10, 4)


def test_divergence_of_odd_rows(odd, no_docs):
    found = source_audit.source_divergence(odd, min_docs=1).collect()
    assert sorted(map(tuple, found)) == _divergence([(t, s, k) for _, t, s, k in ODD], 1, 10)
    assert source_audit.source_divergence(no_docs).count() == 0


def test_divergence_of_stored_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = queries.documents(spark, root).select("text", "source", "lang").collect()
    assert sorted(map(tuple, queries.source_gaps(spark, root).collect())) == _divergence(docs, 10, 10)


def _fails(text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def _report(docs, labels):
    """``docs`` are (doc_id, text, lang); ``labels`` maps ids to (quality, toxic)."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in docs:
        failed = {f for f, bad in _fails(text or "").items() if bad}
        if i is not None and first[text or ""] < i:
            failed.add("E")
        parts[lang or ""].append((failed, *labels.get(i, (0, 0))))
    out = []
    for part, rows in parts.items():
        removed_by = Counter()
        report = []
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                left = [r for r in rows if not r[0] & set(order[:step])]
                gone = [r for r in left if name in r[0]]
                removed_by[name] += len(gone)
                report.append((
                    part, "".join(order), step + 1, len(left) - len(gone), len(gone), sum(name in r[0] for r in rows) - len(gone),
                    sum(r[0] == {name} for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone), name,
                ))
        out += [(*r[:-1], removed_by[r[-1]]) for r in report]
    return sorted(out)


def _filter_report(spark, docs, labels):
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return filter_audit.filter_interactions(docs, labels, "ABCDE", queries.unfit_texts())


def test_filters_on_odd_rows(spark, make_docs, no_docs):
    many = " ".join(f"w{i}" for i in range(120))
    rows = [*ODD, (20, many, "a", "en"), (21, many, "b", "fr"), (22, many + " #", "b", "fr"), (23, "A" * 900, "b", "fr"),
            (24, "w " * 200, "a", "en"), (25, many, None, None), (-4, "", "a", "en")]
    labels = [(20, 1, 0), (21, 1, 1), (21, 0, 0), (22, None, 1), (23, 0, None), (None, 1, 1)]
    best = {20: (1, 0), 21: (1, 1), 22: (0, 1), 23: (0, 0)}
    found = _filter_report(spark, make_docs(rows), labels).collect()
    assert sorted(map(tuple, found)) == _report([(i, t, k) for i, t, _, k in rows], best)
    assert _filter_report(spark, no_docs, labels).count() == 0


def test_filters_on_stored_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = queries.documents(spark, root).select("doc_id", "text", "lang").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    assert sorted(map(tuple, queries.filter_report(spark, root).collect())) == _report(docs, labels)

"""Language mixtures, quality, license notices, order-sensitive fingerprints and page texts."""

import random

import pytest
from pyspark.sql import functions as F

from linework.llm import language_mix, license_scan, order_minhash, page_template, quality

from .conftest import ODD

#: Invented languages: each builds words from its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["ção", "lhe", "inho", "os"]}


def _prose(rnd, lang, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_and_mixed_documents(make_docs, odd, no_docs):
    rnd = random.Random(1)
    rows = [(i, _prose(rnd, lang, rnd.randint(5, 80)), "s", lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    mixed = _prose(rnd, "aa", 300) + "\n" + _prose(rnd, "bb", 100)
    docs = make_docs([*rows, (500, mixed, "s", None), (501, "123 ... ½ ² Ⅷ", "s", "aa")])
    model = language_mix.fit_languages(docs, training=F.col("doc_id") % 4 != 0)
    found = {r.doc_id: r for r in language_mix.language_mixtures(docs, model).collect()}
    held_out = [(i, lang) for i, _, _, lang in rows if i % 4 == 0]
    assert sum(found[i].lang_pred == lang for i, lang in held_out) >= 0.95 * len(held_out)
    assert set(found[500].mixture) == {"aa", "bb"} and found[500].mixture["aa"] == pytest.approx(0.75, abs=0.05)
    assert (found[501].lang_pred, found[501].score) == ("und", 0.0)
    assert language_mix.language_mixtures(odd, model).count() == len(ODD)
    untrained = language_mix.fit_languages(no_docs, training=F.lit(True))
    assert {r.lang_pred for r in language_mix.language_mixtures(odd, untrained).collect()} == {"und"}


def test_quality_of_documents_without_label(spark, make_docs, odd, no_docs):
    rnd = random.Random(2)

    def text(good):
        words = _prose(rnd, "aa", rnd.randint(20, 90)).split()
        return " ".join(words if good else [w.upper() + "!!" for w in words])

    good = {i: i % 5 != 0 for i in range(600)}
    docs = make_docs([(i, text(g), f"s{i % 3}", "en") for i, g in good.items()])
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items() if i < 300] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = {r.doc_id: r.score >= 0.2 for r in quality.score_quality(docs, model).collect()}
    assert sum(found[i] == good[i] for i in range(300, 600)) >= 290
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, ok in found.items() if ok}
    assert quality.score_quality(odd, model).count() == len(ODD)
    # Nothing to learn from: every document passes.
    assert quality.keep_good(odd, quality.fit_quality(odd, labels.limit(0))).count() == len(ODD)
    assert quality.keep_good(no_docs, quality.fit_quality(no_docs, labels)).count() == 0


def test_license_notices_match_a_comparison_of_all_windows(make_docs, odd, no_docs):
    rnd = random.Random(3)
    notice = "permission to use copy modify and distribute this fine software is granted"
    own = notice.split()
    texts = []
    for _ in range(150):
        words = rnd.choices([*own[:4], "and", "this", "is", "other", "words"], k=rnd.randint(0, 80))
        at = rnd.randint(0, len(words))
        part = [w if rnd.random() > 0.12 else "changed" for w in own] if rnd.random() < 0.6 else []
        texts.append(" ".join(words[:at] + part + words[at:]))
    n, tokens = len(own), set(own)

    def share(words):
        return len(tokens & set(words)) / len(tokens)

    docs = make_docs([(i, t, "s", "en") for i, t in enumerate(texts)])
    found = license_scan.scan_licenses(docs, {"and this": "x"}, {"own": [notice]}, 0.8).collect()
    assert len(found) == len(texts) and 20 < sum(bool(r.notices) for r in found) < 130
    for r in found:
        words = texts[r.doc_id].split()
        windows = {start: share(words[start : start + 2 * n]) for start in range(len(words))}
        full = [start for start, part in windows.items() if part >= 0.8]
        # Every window that holds enough meets a notice, and the fullest one is given.
        assert all(any(p["start"] < start + 2 * n and start <= p["end"] for p in r.notices) for start in full)
        assert max((p["containment"] for p in r.notices), default=0) == pytest.approx(max((windows[s] for s in full), default=0))
        for p in r.notices:
            assert p["end"] - p["start"] < 2 * n and p["containment"] >= 0.8
            assert p["containment"] == pytest.approx(share(words[p["start"] : p["end"] + 1]))
        assert all(a["end"] < b["start"] for a, b in zip(r.notices, r.notices[1:], strict=False))
        assert r.n_words == len(words)
        assert [p["start"] for p in r.places] == [i for i in range(len(words)) if words[i : i + 2] == ["and", "this"]]
    assert license_scan.scan_licenses(odd, {"one two": "x"}).count() == len(ODD)
    assert license_scan.scan_licenses(no_docs, {"one two": "x"}).count() == 0


def test_wrapped_notice_is_found(make_docs):
    text = "Intro.\n# Licensed under the\n# Apache License,\n# Version 2.0 (the thing)\nclean words of a license"
    found = license_scan.scan_licenses(make_docs([(1, text, "s", "en"), (2, "a version of the work", "s", "en")]), {"cc by nc": "x"})
    assert {r.doc_id: {p["label"] for p in r.notices} for r in found.collect()} == {1: {"apache-2"}, 2: set()}


def test_edited_notices_are_found_at_every_offset(make_docs):
    # Notices with words put in, made up for the test.
    edited = {
        "mit": "Released under the terms of the MIT License",
        "apache-2": "Licensed under the terms of the Apache License, Version 2.0",
        "gpl-3": "licensed under the terms of the GNU General Public License, version 3",
    }
    rows = [(100 * k + i, "word " * i + text + " end" * 20, "s", "en") for k, text in enumerate(edited.values()) for i in range(20)]
    found = license_scan.scan_licenses(make_docs(rows), {"cc by nc": "x"}).collect()
    labels = list(edited)
    assert {r.doc_id: [(p["label"], p["start"]) for p in r.notices] for r in found} == {
        i: [(labels[i // 100], i % 100)] for i, *_ in rows
    }


def test_fingerprints_follow_order_and_edits(spark, odd, no_docs):
    rnd = random.Random(4)
    words = [f"w{rnd.randint(0, 300)}" for _ in range(400)]
    edited = words[:200] + ["new"] + words[201:]
    swapped = words[200:] + words[:200]
    repeated = words + words
    rows = [(" ".join(words), " ".join(t)) for t in (words, edited, swapped, repeated, [w + "x" for w in words])]
    df = spark.createDataFrame(rows, "a string, b string")
    df = order_minhash.with_fingerprint(order_minhash.with_fingerprint(df, "a", "fa"), "b", "fb")
    same, one_word, moved, twice, other = (r[0] for r in df.select(order_minhash.likeness(F.col("fa"), F.col("fb"))).collect())
    assert same == 1 and other == 0 and one_word > 0.8 and other < moved < one_word and twice < 1
    found = order_minhash.with_fingerprint(odd, "text", "mark").select("text", "mark", order_minhash.as_text(F.col("mark"))).collect()
    assert len(found) == len(ODD) and all(len(r[2]) == 8 * len(r.mark) > 0 for r in found)
    assert len({r.text or "" for r in found}) == len({r[2] for r in found})
    assert order_minhash.with_fingerprint(no_docs, "text", "mark").count() == 0


@pytest.mark.parametrize("n", [20, 30])
def test_short_texts_with_swapped_halves_differ(spark, n):
    rows = []
    for i in range(100):
        words = [f"w{i}x{j}" for j in range(n)]
        rows.append((" ".join(words), " ".join(words[n // 2 :] + words[: n // 2])))
    df = spark.createDataFrame(rows, "a string, b string")
    df = order_minhash.with_fingerprint(order_minhash.with_fingerprint(df, "a", "fa"), "b", "fb")
    assert 0.1 < df.select(F.avg(order_minhash.likeness(F.col("fa"), F.col("fb")))).first()[0] < 0.45


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title {0}</h1><p>First&nbsp;&amp;   <b>bold<br>text {0}
<p>Second {0}</p><p>Share this story</p><aside>Aside</aside><form>Form</form>
<section id="comments"><p>Nice!</p></section></article><footer>&copy; foot</footer>"""


def _articles(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in page_template.extract_articles(pages).collect()}


def test_text_of_article_elements(spark):
    rows = [(i, f"http://site.example/{i}", PAGE.format(i)) for i in range(12)]
    rows += [(20, "http://small.example/a", PAGE.format(20)), (21, None, None), (22, "no address", ""), (23, "http://s.example", "<p>a<p>b")]
    found = _articles(spark, rows)
    for i in [*range(12), 20]:
        # All text of the article stays, also a line that every page repeats.
        assert found[i] == f"Title {i}\n\nFirst & bold text {i}\n\nSecond {i}\n\nShare this story"
    assert (found[21], found[22], found[23]) == ("", "", "a\n\nb")


def test_slots_of_pages_without_article_element(spark):
    """Two types of page, told apart by their elements only; all made up."""
    frame = """<html><body><div class="top"><p>The Daily Example, since 1900</p></div><div class="date"><p>Day {i}</p></div>
    {body}<div class="legal"><p>{legal}</p></div></body></html>"""
    story = '<div id="post-{i}" class="story"><h1>Title {i}</h1><p>What happened on day {i} is told here at some length.</p>{copy}</div>'
    recipe = '<section class="recipe"><h2>Dish {i}</h2><p>Take {i} eggs and stir them well until they are done.</p></section>'
    copy = "<p>The same sentence is printed in all stories.</p>"
    rows, want = [], {}
    for i in range(40):
        body = (recipe if i % 4 == 0 else story).format(i=i, copy=copy)
        rows.append((i, f"http://site.example/{i}", frame.format(i=i, body=body, legal="All rights reserved. " * 30)))
        want[i] = (
            f"Dish {i}\n\nTake {i} eggs and stir them well until they are done." if i % 4 == 0 else
            f"Title {i}\n\nWhat happened on day {i} is told here at some length.\n\nThe same sentence is printed in all stories."
        )
    assert _articles(spark, rows) == want
    # Pages that are not in the table, or come twice, change nothing.
    fewer = rows[:20] + rows[:3] * 2
    assert _articles(spark, fewer) == {i: want[i] for i in range(20)}


def test_elements_are_set_aside_by_what_they_are(spark):
    names = ["notice-of-meeting", "social-history", "cookie-notice", "comments-area", "widget_search widget", "entry"]
    body = "".join(f'<div class="{n}"><p>{n}</p></div>' for n in names)
    page = f"<html><body><header>Site</header><article><header><h1>Title</h1></header>{body}<footer>By me</footer></article></body></html>"
    assert _articles(spark, [(1, "http://a.example", page)]) == {1: "Title\n\nnotice-of-meeting\n\nsocial-history\n\nentry"}


def test_no_pages(spark):
    assert _articles(spark, []) == {}

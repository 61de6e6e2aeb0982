"""Exact copies and near copies against brute force."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from linework.llm import exact_dedup, simhash

from .conftest import ODD


@pytest.mark.parametrize("max_keys", [1_000_000, 0])
def test_copies_match_a_plain_grouping(make_docs, max_keys):
    rnd = random.Random(3)
    same_start = "x" * 300
    texts = [same_start + "a", same_start + "b", "short", "", "Short", "other"]
    rows = [(i, rnd.choice(texts), "s", "en") for i in range(200)] + [(200, "alone", "s", "en")]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t].append(i)
    found = exact_dedup.mark_copies(make_docs(rows), max_keys=max_keys).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {
        (i, max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t, *_ in rows
    }
    assert len(found) == len(rows)


def test_odd_rows_keep_one_row_for_each_text(odd, no_docs):
    assert exact_dedup.mark_copies(odd).count() == len(ODD)
    left = exact_dedup.drop_copies(odd)
    assert left.columns == odd.columns
    got = [(r.doc_id, r.text or "") for r in left.collect()]
    assert len(got) == len({t for _, t in got}) == len({t or "" for _, t, *_ in ODD})
    assert (2, "one two three four") in got and (4, "") in got
    assert exact_dedup.drop_copies(no_docs).count() == 0


def _fingerprint(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(marks, distance):
    label = {i: i for i in marks}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in marks:
        for j in marks:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= distance:
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return {i: top(i) for i in marks}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_copies_match_all_pairs(make_docs, distance):
    rnd = random.Random(distance)
    base = [rnd.choice("alpha beta gamma delta eps zeta eta theta".split()) for _ in range(400)]
    texts = ["", None, "One two", "one TWO"]
    for _ in range(120):
        words = list(base)
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(400)] = rnd.choice(["iota", "kappa"])
        texts.append(" ".join(words))
    marks = {i: _fingerprint(t) for i, t in enumerate(texts)}
    found = simhash.near_copies(make_docs([(i, t, "s", "en") for i, t in enumerate(texts)]), 3, distance).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == marks
    assert {r.doc_id: r.component_id for r in found} == _components(marks, distance)


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_links_find_every_close_pair_of_bits(spark, distance):
    rnd = random.Random(11)
    marks = {rnd.getrandbits(64) for _ in range(40)}
    for m in list(marks):
        for _ in range(4):
            for b in rnd.sample(range(64), rnd.randint(1, distance + 1)):
                m ^= 1 << b
            marks.add(m)
    signed = sorted(simhash._signed(m) for m in marks)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    df = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    assert {tuple(r) for r in simhash.links(df, distance).collect()} == want


def test_keys_of_fingerprints_are_shuffled_however_small_their_table(spark, capsys):
    simhash.links(spark.range(9).select(F.xxhash64("id").alias("fingerprint")), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_near_copies_reach_their_documents_by_a_shuffle(spark, capsys):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(9)], "doc_id long, text string")
    simhash.near_copies(docs).explain()
    last_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "SortMergeJoin [fingerprint" in last_join


def test_odd_rows_of_near_copies(odd, no_docs):
    found = {r.doc_id: r.component_id for r in simhash.near_copies(odd).collect()}
    assert found[2] == 1 and found[4] == found[5] == 3 and found[None] is None
    left = simhash.drop_near_copies(odd)
    assert left.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 6, 7]
    assert simhash.near_copies(no_docs).count() == 0


def test_texts_that_share_an_id_are_judged_apart(make_docs):
    rows = [(1, "one two three", "s", "en"), (5, "One two three", "s", "en"), (5, "quite another text", "s", "en")]
    rows += [(7, "Quite another text", "s", "en"), (9, "the last of them", "s", "en"), (9, "The last of them", "s", "en")]
    docs = make_docs(rows)
    found = {(r.doc_id, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert found == {(1, 1), (5, 1), (5, 5), (7, 5), (9, 9)}
    left = sorted((r.doc_id, r.text.lower()) for r in simhash.drop_near_copies(docs).collect())
    assert left == [(1, "one two three"), (5, "quite another text"), (9, "the last of them")]


def test_digest_is_of_the_whole_text(make_docs):
    text = "same start " * 100
    found = exact_dedup.mark_copies(make_docs([(1, text, "s", "en"), (2, text, "s", "en")])).first()
    assert found.full_hash == hashlib.sha256(text.encode()).hexdigest()

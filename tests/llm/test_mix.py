"""Source mixing: targets, exact budgets, repeatability."""

import random
from collections import defaultdict

import pytest

from linework.llm import source_mix

from .conftest import ODD

WEIGH = source_mix.cycle_weights([5, 2, 1])


def test_excess_over_the_limit_is_shared_again():
    # By weight 50 : 30 : 20, but the first takes 30 at most; 70 are left for 3 : 2.
    assert source_mix.share_out([10, 40, 50], [5, 3, 2], 3) == pytest.approx([30, 42, 28])
    assert source_mix.share_out([0, 8], [5, 1], 3) == pytest.approx([0, 8])
    assert source_mix.share_out([], [], 3) == []


def test_weights_follow_code_points_with_null_last():
    assert WEIGH([None, "b", "a", "ä"]) == [5.0, 2.0, 5.0, 1.0]


@pytest.mark.parametrize("range_rows", [10, 10_000])
def test_every_source_meets_its_target(make_docs, monkeypatch, range_rows):
    monkeypatch.setattr(source_mix, "RANGE_ROWS", range_rows)
    rnd = random.Random(5)
    # One source holds most rows.
    rows = [(i, "w " * rnd.randint(0, 30), rnd.choice(["a"] * 6 + ["b", "c", None]), "en") for i in range(900)]
    docs = make_docs(rows)
    found = source_mix.mix_sources(docs, WEIGH).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    source = {i: s for i, _, s, _ in rows}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    assert len(found) == 900 and sum(target.values()) == pytest.approx(sum(size.values()))
    assert {s: round(t) for s, t in target.items()} == taken
    again = source_mix.mix_sources(docs.repartition(7), WEIGH)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found))

    # The mix itself holds whole documents: each as often as it gave words.
    times = defaultdict(int)
    for r in source_mix.mixed_documents(docs, WEIGH).collect():
        times[r.doc_id] += 1
    assert times == {r.doc_id: -(-r.taken // r["size"]) for r in found if r.taken}


def test_odd_rows(odd, no_docs):
    found = source_mix.mix_sources(odd, WEIGH).collect()
    assert len(found) == len(ODD)
    assert {r.doc_id: (r["size"], r.taken) for r in found}[3] == (0, 0)
    assert source_mix.mixed_documents(odd, WEIGH).columns == odd.columns
    assert source_mix.mix_sources(no_docs, WEIGH).count() == source_mix.mixed_documents(no_docs, WEIGH).count() == 0

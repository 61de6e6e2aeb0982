"""Iterative graph operators against brute-force Python on small graphs."""

import random
from collections import defaultdict, deque

from linework.operators import graph
from linework.operators.relational import two_hop_join


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "child string, parent string")


def _bfs_closure(pairs):
    up = defaultdict(set)
    for c, p in pairs:
        up[c].add(p)
    out = {}
    for start in {x for e in pairs for x in e}:
        seen = {}
        q = deque((p, 1) for p in up[start])
        while q:
            node, d = q.popleft()
            if node in seen:
                continue
            seen[node] = d
            q.extend((p, d + 1) for p in up[node])
        for a, d in seen.items():
            out[(start, a)] = d
    return out


def _random_graph(seed, n=25, m=40):
    rnd = random.Random(seed)
    names = [f"p{i}" for i in range(n)]
    return [(rnd.choice(names), rnd.choice(names)) for _ in range(m)]


def test_closure_matches_bfs(spark):
    for seed in (1, 2):
        pairs = _random_graph(seed) + [("z", "z"), ("a", "b"), ("b", "a")]
        got = {(r["person"], r["ancestor"]): r["depth"] for r in graph.ancestor_closure(_edges(spark, pairs)).collect()}
        assert got == _bfs_closure(pairs)


def test_generation_depth(spark):
    pairs = [("c", "b"), ("b", "a"), ("c", "a2"), ("x", "y"), ("y", "x"), ("w", "x")]
    got = {r["person"]: r["depth"] for r in graph.generation_depth(_edges(spark, pairs)).collect()}
    assert got == {"a": 0, "a2": 0, "b": 1, "c": 1, "x": None, "y": None, "w": None}


def test_components(spark):
    pairs = _random_graph(3, n=40, m=30) + [("Ana", "ana"), ("solo", "solo")]
    got = {r["person"]: (r["family"], r["size"]) for r in graph.components(_edges(spark, pairs)).collect()}
    adj = defaultdict(set)
    for c, p in pairs:
        adj[c].add(p)
        adj[p].add(c)
    for person, (family, size) in got.items():
        comp, stack = set(), [person]
        while stack:
            x = stack.pop()
            if x not in comp:
                comp.add(x)
                stack.extend(adj[x])
        assert family == min(comp, key=lambda s: s.encode()) and size == len(comp)


def test_two_hop_row_count_law(spark):
    pairs = [("ana", "bo"), ("ana", "cy"), ("bo", "di"), ("bo", "ed"), ("cy", "di"), ("fay", "gus"),
             ("ana", "bo"), ("z", "z")]
    rows = two_hop_join(_edges(spark, pairs)).collect()
    as_parent, as_child = defaultdict(int), defaultdict(int)
    for c, p in pairs:
        as_parent[p] += 1
        as_child[c] += 1
    assert len(rows) == sum(as_parent[x] * as_child[x] for x in as_parent)


def test_three_hop(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "d"), ("b", "c")]
    got = sorted(tuple(r) for r in graph.three_hop_join(_edges(spark, pairs)).collect())
    assert got == [("a", "d"), ("a", "d")]


def test_cycle_members_from_the_core_match_bfs(spark):
    for seed in (4, 5, 6):
        pairs = _random_graph(seed, n=30, m=35) + [("s", "s"), ("u", "v"), ("v", "w"), ("w", "u"), ("q", "u")]
        core = graph.cyclic_core(_edges(spark, pairs))
        got = {(r["person"], r["depth"]) for r in graph.ancestor_closure(core).collect() if r["person"] == r["ancestor"]}
        want = {(p, d) for (p, a), d in _bfs_closure(pairs).items() if p == a}
        assert got == want


def test_closure_by_numbers_over_long_paths_and_cycles(spark):
    # A chain of 20 that ends in a cycle of 11, with a short cut, so pairs are met again between the checks.
    pairs = [(f"p{i}", f"p{i + 1}") for i in range(30)] + [("p30", "p20"), ("p3", "p12")]
    found, names = graph.numbered_closure(_edges(spark, pairs))
    assert dict(found.dtypes) == {"person": "bigint", "ancestor": "bigint", "depth": "int"}
    name = {r["id"]: r["name"] for r in names.collect()}
    rows = [((name[r["person"]], name[r["ancestor"]]), r["depth"]) for r in found.collect()]
    assert len(rows) == len(dict(rows)) and dict(rows) == _bfs_closure(pairs)


def test_closure_of_no_edges(spark):
    assert graph.ancestor_closure(_edges(spark, [])).collect() == []

"""Chain resolution and connected components against brute force on small graphs, cycles included."""

from __future__ import annotations

import random

from ridgeline.operators.graph import connected_components, resolve_roots


def brute_roots(parents: dict[int, int], nodes: set[int]):
    out = {}
    for n in nodes:
        seen = {n}
        cur, depth = n, 0
        while cur in parents:
            cur = parents[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[n] = (cur, depth)
    return out


def test_resolve_roots_matches_brute_force(spark):
    rnd = random.Random(5)
    nodes = set(range(60))
    parents = {}
    for n in nodes:
        if rnd.random() < 0.8:
            parents[n] = rnd.randrange(60)
    parents[70] = 71
    parents[71] = 70
    nodes |= {70, 71, 72}
    parents[72] = 70
    nd = spark.createDataFrame([(n,) for n in nodes], "node long")
    ed = spark.createDataFrame(list(parents.items()), "node long, parent long")
    got = {r["node"]: (r["root"], r["depth"]) for r in resolve_roots(nd, ed).collect()}
    assert got == brute_roots(parents, nodes)


def test_long_chain(spark):
    n = 200
    nd = spark.createDataFrame([(i,) for i in range(n)], "node long")
    ed = spark.createDataFrame([(i, i - 1) for i in range(1, n)], "node long, parent long")
    got = {r["node"]: (r["root"], r["depth"]) for r in resolve_roots(nd, ed).collect()}
    assert got[n - 1] == (0, n - 1) and got[0] == (0, 0)


def union_find(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for node, attr in links:
        find(node)
        if attr is not None:
            by_attr.setdefault(attr, []).append(node)
    for members in by_attr.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {node: min(ns) for ns in comps.values() for node in ns}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    links = [(f"v{rnd.randrange(80):02d}", rnd.choice([None, f"m{rnd.randrange(40)}"])) for _ in range(150)]
    links += [(f"v{i:02d}", f"chain{i}") for i in range(80, 120)] + [(f"v{i + 1:02d}", f"chain{i}") for i in range(80, 119)]
    df = spark.createDataFrame(links, "node string, attr string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(links)

"""Whitening, fingerprint groups and conversation repair against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from ridgeline.llm import dialogue, fingerprints, whitening


def whitened(spark, rows, components=8):
    return whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string"), components).collect()


@pytest.mark.parametrize("scale", [1, 1e6])
def test_whitening(spark, scale):
    pick = np.random.default_rng(1)
    vectors = (pick.normal(size=(300, 10)) * np.linspace(0.1, 3, 10) * scale).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), "clashing name") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None] + [0.0] * 8, "x"), (902, [float("nan")] * 10, "x"), (903, [float("inf")] * 10, "x")]
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64).astype(object) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    got = whitened(spark, rows + odd)
    assert len(got) == 8 * n
    assert got[0].identity_error < 1e-9
    for r in got:
        apart = n * x[r.vec_id] - sums
        assert (r.n, int(r.deviation)) == (n, (apart * apart).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert abs(r.whitened) == pytest.approx(abs(float((apart.astype(float) / n) @ axes[:, -r.component])) / values[-r.component] ** 0.5, abs=1e-6)


def test_whitening_of_few_equal_or_uneven_vectors(spark):
    assert whitened(spark, []) == whitened(spark, [(1, None, "x"), (2, [], "x")]) == []
    assert [(r.component, r.whitened, r.explained, r.identity_error) for r in whitened(spark, [(1, [0.5, 2.0], "x")] * 2)] == [(1, 0, 0, 0), (2, 0, 0, 0)] * 2
    assert {r.vec_id for r in whitened(spark, [(1, [1.0], "x"), (2, [1.0, 3.0], "x"), (3, [3e38, 1.0], "x")])} == {1, 2, 3}


def test_cross_products_are_exact():
    pick = np.random.default_rng(2)
    for low, high in [(0, 1), (-5, 9), (-(2**50), 2**50)]:
        x = pick.integers(low, high, (130, 5))
        assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, distance):
    label = {i: i for i in prints}
    for a, b in combinations(prints, 2):
        if label[a] != label[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
            low, high = sorted((label[a], label[b]))
            label = {i: low if g == high else g for i, g in label.items()}
    return label


def test_similar_fingerprints(spark):
    pick = random.Random(3)
    base = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = [None, "", " \n\x0b", "One", "one", "É one two three four", "a b c", " ".join(base), " ".join(base * 40)]
    for i in range(60):  # near copies at growing distance
        base = base[:]
        base[pick.randrange(400)] = f"new{i}"
        texts.append(" ".join(base))
    rows = [(i, t, "clashing name") for i, t in enumerate(texts)]
    got = fingerprints.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == grouped(prints, 4)
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("blocks", [6, 9])
def test_grids_miss_no_pair(blocks):
    import pyarrow as pa

    pick = random.Random(4)
    prints = [pick.getrandbits(64) for _ in range(300)] + [0]
    for _ in range(500):  # each some bits from an earlier one; chains and one dense group arise
        near = prints[pick.choice([5, pick.randrange(len(prints))])]
        for bit in pick.sample(range(64), pick.randrange(1, 7)):
            near ^= 1 << bit
        prints.append(near)
    prints = {i: p for i, p in enumerate(dict.fromkeys(prints))}
    batch = pa.RecordBatch.from_arrays([pa.array(np.array(list(prints.values()), np.uint64).view(np.int64)), pa.array(list(prints))], ["print", "doc_id"])
    cells = pa.Table.from_batches(fingerprints._cells(blocks, 4)(iter([batch]))).sort_by("cell").combine_chunks()
    links = [pair for b in fingerprints._links(4)(iter(cells.to_batches(max_chunksize=1000))) for pair in zip(*(c.to_pylist() for c in b.columns))]
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
    label = {i: i for i in prints}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {i: low if g == high else g for i, g in label.items()}
    assert label == grouped(prints, 4)


def every_repair(turns, budget):
    """All edits up to a cost, tried one by one."""
    found = []

    def go(i, cost, audit, roles):
        if cost > budget:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(i, cost + 2, audit + "I", roles + role)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, cost + 3, audit + "D", roles)
            if fault not in "bd":
                go(i + 1, cost + (fault == "t"), audit + "K", roles + role)
                for new in "ua":
                    go(i + 1, cost + 2 + (fault == "t"), audit + "R", roles + new)

    go(0, 0, "", "")
    return min(found)


def test_cheapest_edits():
    for n in range(4):
        for roles in product("suax", repeat=n):
            for faults in product("t.b" if n < 3 else ".b", repeat=n):
                turns = list(zip(roles, faults))
                got = dialogue.cheapest_edits("".join(map("".join, turns)))
                assert got == every_repair(turns, got[0]), turns


def test_edits_survive_hash_collisions(monkeypatch):
    pick = random.Random(6)
    turns = ["".join(pick.choice("suax") + pick.choice("t..bd") for _ in range(40)) for _ in range(50)]
    right = [dialogue.cheapest_edits(t) for t in turns]
    monkeypatch.setattr(dialogue, "MODULUS", 2)
    assert [dialogue.cheapest_edits(t) for t in turns] == right


def test_repair_conversations(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Hello?", 0), (1, 2, "assistant", "Yes.", 0),
        (2, 3, "user", "Cut of", 0), (2, 5, "user", "Again.", 0), (2, 5, "user", "Again.", 0), (2, 8, "assistant", None, 0),
        (3, None, None, "No role!", 0), (3, 4, "assistant", "Fine.\n", 0),
        (5, 1, "user", "long " * 100_000 + ".", 0), (5, 2, "assistant", "é?", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in dialogue.repair_conversations(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", "assistant:Yes.")),
        2: (3, 1, 1, 1, 2, 9, "KRDD", sha("user:Cut of", "assistant:Again.")),
        3: (0, 0, 0, 0, 1, 2, "RK", sha("user:No role!", "assistant:Fine.\n")),
        4: (0, 0, 0, 0, 0, 0, "", sha()),
        5: (0, 0, 0, 0, 0, 0, "KK", sha("user:" + "long " * 100_000 + ".", "assistant:é?")),
    }
    assert dialogue.repair_conversations(turns.limit(0)).collect() == []

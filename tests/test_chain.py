"""Chain walks checked against a brute-force walk on small made-up graphs."""

import random

from chainloom.operators import chain


def _brute(edges):
    parent = dict(edges)
    heights, roots = {}, {}
    for b in parent:
        h, x = 0, b
        while parent[x] in parent:
            x = parent[x]
            h += 1
        heights[b], roots[b] = h, x
    tips = {}
    for b in parent:
        r = roots[b]
        if r not in tips or (-heights[b], b) < (-heights[tips[r]], tips[r]):
            tips[r] = b
    on_main = set()
    for t in tips.values():
        x = t
        on_main.add(x)
        while parent[x] in parent:
            x = parent[x]
            on_main.add(x)
    return heights, roots, on_main


def _forest(seed, n):
    rng = random.Random(seed)
    edges = []
    for i in range(n):
        name = f"b{i:04d}"
        if i == 0 or rng.random() < 0.08:
            edges.append((name, f"missing{i}"))
        else:
            edges.append((name, f"b{rng.randrange(max(0, i - 3), i):04d}"))
    rng.shuffle(edges)
    return edges


def test_heights_and_main_chain_match_brute_force(spark):
    edges = _forest(7, 300)
    df = spark.createDataFrame(edges, "block_hash string, prev_hash string")
    heights, roots, on_main = _brute(edges)
    rows = chain.main_chain(df).collect()
    assert len(rows) == len(edges)
    for r in rows:
        assert r.height == heights[r.block_hash]
        assert r.root_hash == roots[r.block_hash]
        assert r.on_main == (r.block_hash in on_main)
    stale = {r.block_hash: r for r in chain.stale_blocks(chain.main_chain(df)).collect()}
    assert set(stale) == set(heights) - on_main
    for b, r in stale.items():
        main = [m for m in on_main if roots[m] == roots[b] and heights[m] == heights[b]]
        assert r.main_hash == (main[0] if main else None)


def test_orphans_and_intervals(spark):
    df = spark.createDataFrame(
        [("a", "0" * 64, 100), ("b", "a", 160), ("c", "a", 90), ("d", "zz", 5)],
        "block_hash string, prev_hash string, time_s long",
    )
    assert {r.block_hash for r in chain.orphan_blocks(df).collect()} == {"a", "d"}
    got = {r.block_hash: r.seconds for r in chain.block_intervals(df).collect()}
    assert got == {"b": 60, "c": -10}

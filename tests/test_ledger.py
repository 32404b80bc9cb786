"""Ledger views checked against brute-force recomputation."""

import os
import random
from collections import defaultdict

from chainloom.operators import flatten, ledger
from chainloom.plans import inputs


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        parent[find(u)] = find(v)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {n: min(members[find(n)]) for n in nodes}
    got = ledger.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "u string, v string"),
    ).collect()
    assert {r.node: r.cluster for r in got} == expected


def test_balances_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    txs = inputs.transactions(spark, folder, materialize=True)
    outs = flatten.with_addresses(flatten.explode_outputs(txs)).select("txid", "output_index", "value", "address").collect()
    ins = flatten.explode_inputs(txs).select("prev_txid", "prev_index").collect()
    outpoints = {(o.txid, o.output_index): (o.value, o.address) for o in outs}
    spent = {(i.prev_txid, i.prev_index) for i in ins}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for key, (value, address) in outpoints.items():
        if address is None:
            continue
        e = expected[address]
        e[0] += 1
        e[1] += value
        if key in spent:
            e[2] += 1
            e[3] += value
    got = ledger.address_balances(
        ledger.outpoints(flatten.explode_outputs(txs)), ledger.spends(flatten.explode_inputs(txs))
    ).collect()
    assert {r.address: [r.n_received, r.received, r.n_spent, r.spent] for r in got} == dict(expected)
    assert all(r.balance == r.received - r.spent for r in got)


def test_sketches_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    op = ledger.outpoints(flatten.explode_outputs(inputs.transactions(spark, folder, materialize=True)))
    exact = ledger.distinct_addresses(op).count()
    (est,) = ledger.approx_distinct_addresses(op).collect()
    assert abs(est.n_addresses - exact) <= 0.02 * exact
    values = sorted(r.value for r in op.select("value").collect())
    n = len(values)
    for row in ledger.approx_output_value_quantiles(op).collect():
        target = -(-row.q * n // 1)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_balances_beyond_64_bits_are_null_not_zero(spark):
    # Invented outputs: two spent ones that together overflow, and a pair whose sum only passes the limit on the way.
    big = 2**63 - 1
    outs = [("a", 0, big, "x"), ("b", 0, big, "x"), ("c", 0, big, "y"), ("d", 0, 5, "y"), ("e", 0, -5, "y")]
    outpoints = spark.createDataFrame(
        [(t, i, v, "p2pkh", a) for t, i, v, a in outs], "txid string, output_index bigint, value bigint, script_type string, address string"
    )
    spends = spark.createDataFrame([("a", 0), ("b", 0)], "prev_txid string, prev_index bigint")
    found = {r.address: (r.received, r.n_spent, r.spent) for r in ledger.address_balances(outpoints, spends).collect()}
    assert found == {"x": (None, 2, None), "y": (big, 0, 0)}


def test_very_large_component(spark):
    from chainloom.operators.components import component_labels

    star = spark.range(1, 50_000).selectExpr("id AS u", "0L AS v")
    labels = component_labels(star)
    assert labels.count() == 49_999 and labels.select("component").distinct().count() == 1

"""The stored ledger and the merged graph against the queries they come from."""

import datetime
import json
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chainloom.plans import graph, ledger_store, operations
from fixtures import GENESIS, SEGWIT, TX170


def _lines(spark, blocks):
    return spark.createDataFrame([("output/a.gz", b) for b in blocks], "path string, value string")


def test_a_rerun_replaces_the_ledger_and_altered_blocks_are_logged(spark, scratch_dir):
    # Made up for the test: the genesis header with another transaction.
    altered = GENESIS[:160] + "01" + TX170
    for blocks in ([GENESIS], [GENESIS, altered, SEGWIT, SEGWIT], [GENESIS, altered, SEGWIT, SEGWIT]):
        ledger_store.write_ledger(_lines(spark, blocks), scratch_dir)
    tables = {name: ledger_store.read_ledger(spark, scratch_dir, name) for name in ledger_store.TABLES}
    assert {name: t.count() for name, t in tables.items()} == {"blocks": 2, "transactions": 3, "inputs": 3, "outputs": 9, "rejected": 1}
    assert sorted((r.height, r.on_main) for r in tables["blocks"].collect()) == [(0, True), (1, True)]
    month = tables["outputs"].filter("month = date'2009-01-01'")
    assert month.count() == 1
    files = month.select(F.input_file_name()).distinct().collect()
    assert all("month=2009-01-01" in r[0] for r in files)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_an_empty_ledger_can_be_read(spark, scratch_dir):
    ledger_store.write_ledger(_lines(spark, ["zz"]), scratch_dir)
    assert ledger_store.count_rows(spark, scratch_dir).count() == 0


def test_merged_graph_holds_every_element_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    merged = [r.asDict() for r in operations.merge_graph(spark, folder).collect()]
    elements = graph.elements(spark, folder).collect()
    copies, data = Counter(), defaultdict(list)
    for e in elements:
        key = (e.label, None if e.src else e.id, e.src, e.dst)
        copies[key] += 1
        data[key].append(json.loads(e.json)["Data"])
    assert {(m["label"], m["id"], m["src"], m["dst"]): m["n_copies"] for m in merged} == copies and len(merged) == len(copies)
    vertices = {m["id"] for m in merged if m["src"] is None}
    for m in merged:
        found = data[m["label"], m["id"], m["src"], m["dst"]]
        assert json.loads(m["data"]) in found
        assert m["label"] != "address" or m["data"] != "{}" or not any(found)
        assert m["complete"] == (m["src"] is None or {m["src"], m["dst"]} <= vertices)
    assert len({m["complete"] for m in merged if m["label"] == "SPENT"}) == 2

"""Chain and ledger queries against a plain-Python model of the same tables.

The model decodes every selected shard line with the byte codec and answers
each question with dictionaries and loops, the slow obvious way; the Spark
queries must agree row for row.
"""

import datetime
import os
import re

import pyarrow.parquet as pq
import pytest
from chainloom.functions.script import base58check, hash160
from chainloom.plans import  ledger

ZERO = "0" * 64
P2PKH = re.compile("^76a914[0-9a-f]{40}88ac$")
P2PK = re.compile("^(210[23][0-9a-f]{64}|410[467][0-9a-f]{128})ac$")


def _address(script: bytes):
    h = script.hex()
    if P2PKH.match(h):
        return "p2pkh", base58check(0, script[3:23]), None
    if P2PK.match(h):
        key = script[1:-1]
        return "p2pk", base58check(0, hash160(key)), key.hex()
    return "other", None, None


def _is_coinbase(tx):
    ins = tx[5]
    return len(ins) == 1 and ins[0][0] == ZERO and ins[0][1] == 4294967295


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _day(seconds):
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=seconds // 86400)


def test_element_counts(spark, folder):
    from chainloom.plans import graph

    want = {r.label: r["count"] for r in graph.graph_elements(spark, folder).groupBy("label").count().collect()}
    got = {r.label: r.n for r in graph.group_elements_by_label(spark, folder).collect()}
    assert got == want and len(got) == 9

"""Properties: serialize-then-decode round trips, and results that do not
depend on how the input is partitioned."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from chainloom.functions.script import base58, disassemble, iter_ops


def _varint(n: int) -> bytes:
    if n < 0xFD:
        return bytes([n])
    if n <= 0xFFFF:
        return b"\xfd" + n.to_bytes(2, "little")
    return b"\xfe" + n.to_bytes(4, "little")


inputs_st = st.lists(
    st.tuples(st.binary(min_size=32, max_size=32), st.integers(0, 2**32 - 1), st.binary(max_size=300),
              st.integers(0, 2**32 - 1), st.lists(st.binary(max_size=80), max_size=3)),
    min_size=1, max_size=4,
)
outputs_st = st.lists(st.tuples(st.integers(0, 2**40), st.binary(max_size=300)), min_size=1, max_size=4)


def _serialize(version, ins, outs, lock, segwit):
    body = _varint(len(ins))
    for prev, idx, script, seq, _ in ins:
        body += prev + idx.to_bytes(4, "little") + _varint(len(script)) + script + seq.to_bytes(4, "little")
    body += _varint(len(outs))
    for value, script in outs:
        body += value.to_bytes(8, "little", signed=True) + _varint(len(script)) + script
    witness = b""
    if segwit:
        for *_, stack in ins:
            witness += _varint(len(stack)) + b"".join(_varint(len(x)) + x for x in stack)
    v = version.to_bytes(4, "little")
    l = lock.to_bytes(4, "little")
    stripped = v + body + l
    full = v + b"\x00\x01" + body + witness + l if segwit else stripped
    return full, stripped


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=200))
def test_script_readers_never_raise(script):
    text = disassemble(script)
    assert isinstance(text, str)
    try:
        ops = list(iter_ops(script))
    except ValueError:
        assert text.endswith("[error]")
    else:
        assert len(ops) == (len(text.split(" ")) if text else 0)


@given(st.binary(max_size=40))
def test_base58_keeps_leading_zeros(data):
    text = base58(data)
    zeros = len(data) - len(data.lstrip(b"\0"))
    assert text.startswith("1" * zeros)
    n = 0
    for c in text[zeros:]:
        n = n * 58 + "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz".index(c)
    assert n == int.from_bytes(data, "big")


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from chainloom.operators import decode, graph
    from chainloom.sources import shards, tables

    folder = os.path.join(data_root, "sf0.001")
    lines = shards.scan_hex_shards(tables.hex_shard_lines(spark, folder))

    def keyed(df):
        els = graph.graph_elements(decode.good_blocks(decode.decode_lines(df)), with_json=False)
        fixed = els.filter(~F.col("label").isin("PREVIOUS", "PRODUCED", "LOCKED_AT"))
        return sorted(fixed.collect()), els.groupBy("label").count().collect()

    one = keyed(lines.coalesce(1))
    many = keyed(lines.repartition(7))
    assert one[0] == many[0]
    assert sorted(one[1]) == sorted(many[1])

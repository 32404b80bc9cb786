"""Streaming over gzip text shards: stop, restart, and the batch answer."""

import gzip
import os

from pyspark.sql import functions as F

from chainloom.operators import decode, graph
from chainloom.plans import decoding, ledger
from chainloom.plans.decoding import ingest_counts
from chainloom.sources import sinks
from chainloom.streaming import shard_stream
from fixtures import GENESIS, SEGWIT


def _shard(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_stream_restart_equals_batch(spark, scratch_dir):
    source = f"{scratch_dir}/src"
    first = {"output/part-00000.gz": [GENESIS, "zz", ""], "output/x/part-00001.gz": [SEGWIT + "\r"]}
    second = {"output/part-00002.gz": [SEGWIT, GENESIS], "output/PART-00003.GZ": [GENESIS]}
    for name, lines in first.items():
        _shard(source, name, lines)
    out, bad, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt"
    report, report_ckpt = f"{scratch_dir}/report", f"{scratch_dir}/report_ckpt"
    shard_stream.stream_graph(shard_stream.read_shard_stream(spark, source, 1), out, bad, ckpt)
    shard_stream.stream_ingest_report(shard_stream.read_shard_stream(spark, source, 1), report, report_ckpt)
    for name, lines in second.items():
        _shard(source, name, lines)
    shard_stream.stream_graph(shard_stream.read_shard_stream(spark, source, 1), out, bad, ckpt)
    shard_stream.stream_ingest_report(shard_stream.read_shard_stream(spark, source, 1), report, report_ckpt)

    rows = [(n, v) for part in (first, second) for n, ls in part.items() for v in ls if v != ""]
    batch_lines = spark.createDataFrame(
        [r for r in rows if r[0] != "output/PART-00003.GZ"], "path string, value string"
    )
    decoded = decode.decode_lines(batch_lines)
    expected = {r.label: r.n for r in graph.count_by_label(graph.graph_elements(decode.good_blocks(decoded))).collect()}
    streamed = {r.label: r.n for r in graph.count_by_label(sinks.read_graph_by_label(spark, out)).collect()}
    assert streamed == expected
    assert expected["block"] == 3
    got_report = {r.path: (r.n_ok, r.n_failed) for r in shard_stream.read_ingest_report(spark, report).collect()}
    want_report = {r.path: (r.n_ok, r.n_failed) for r in ingest_counts(decoded).collect()}
    assert got_report == want_report
    assert got_report["output/x/part-00001.gz"] == (0, 1)


def test_balances_when_spends_come_before_the_outputs(spark, scratch_dir, data_root):
    lines = decoding.scan_hex_shards(spark, f"{data_root}/sf0.001")
    newest_first = decode.summarize_lines(lines).select("path", "seq", "time_s")
    rows = [r.value for r in lines.withColumn("seq", F.monotonically_increasing_id()).join(newest_first, ["path", "seq"]).orderBy(F.desc("time_s")).collect()]
    source, state, ckpt = (f"{scratch_dir}/{name}" for name in ("src", "state", "ckpt"))
    for k, part in enumerate([rows[: len(rows) // 2], rows[len(rows) // 2 :]]):
        _shard(source, f"output/{k}.gz", part)
        shard_stream.stream_address_balances(shard_stream.read_shard_stream(spark, source, 1), state, ckpt)
    want = ledger.address_balances(spark, f"{data_root}/sf0.001")
    got = shard_stream.read_address_balances(spark, state).select(want.columns).collect()
    assert sorted(got) == sorted(want.collect()) and any(r.n_spent for r in got)


def test_stream_summary_and_balances_count_repeats_once(spark, scratch_dir):
    from chainloom.operators import chain, flatten, ledger

    source = f"{scratch_dir}/src"
    # The SegWit block's second transaction spends its own coinbase output;
    # arriving twice and in either order must not change the totals.
    _shard(source, "output/part-00000.gz", [SEGWIT, SEGWIT])
    summary, balances = f"{scratch_dir}/summary", f"{scratch_dir}/state"
    shard_stream.stream_block_summary(shard_stream.read_shard_stream(spark, source, 1), summary, f"{scratch_dir}/c1")
    shard_stream.stream_address_balances(shard_stream.read_shard_stream(spark, source, 1), balances, f"{scratch_dir}/c2")
    _shard(source, "output/part-00001.gz", [GENESIS, SEGWIT])
    shard_stream.stream_block_summary(shard_stream.read_shard_stream(spark, source, 1), summary, f"{scratch_dir}/c1")
    shard_stream.stream_address_balances(shard_stream.read_shard_stream(spark, source, 1), balances, f"{scratch_dir}/c2")

    got = {r.block_hash: (r.n_tx, r.total_out) for r in shard_stream.read_block_summary(spark, summary).collect()}
    lines = spark.createDataFrame(
        [("output/part-00000.gz", SEGWIT), ("output/part-00000.gz", SEGWIT),
         ("output/part-00001.gz", GENESIS), ("output/part-00001.gz", SEGWIT)],
        "path string, value string",
    )
    blocks = decode.good_blocks(decode.decode_lines(lines))
    want = {r.block_hash: (r.n_tx, r.total_out) for r in chain.distinct_blocks(blocks).collect()}
    assert got == want and len(got) == 2
    txs = flatten.explode_transactions(blocks)
    batch = ledger.address_balances(ledger.outpoints(flatten.explode_outputs(txs)), ledger.spends(flatten.explode_inputs(txs)))
    streamed = shard_stream.read_address_balances(spark, balances)
    key = ["address", "n_received", "received", "n_spent", "spent", "balance"]
    assert sorted(streamed.select(key).collect()) == sorted(batch.select(key).collect())

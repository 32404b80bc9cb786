"""Decoding and graph building on small tables built by the tests."""

import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from chainloom.operators import decode, flatten, framing, graph
from chainloom.plans.decoding import ingest_counts
from chainloom.session import map_in_small_batches
from chainloom.sources import shards
from fixtures import GENESIS, GENESIS_HASH, SEGWIT, SEGWIT_HASH, frame


def _files(spark, files):
    when = datetime.datetime(2020, 1, 1)
    rows = [(p, when, len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, value string")


def test_files_to_block_summary(spark):
    files = _files(
        spark,
        [
            ("blocks/blk00000.dat", frame(GENESIS) + frame(SEGWIT) + bytes(16)),
            ("blocks/blk00001.dat", frame(GENESIS) + bytes.fromhex("f9be")),
            ("blocks/backup/blk00000.dat", frame(GENESIS) + frame(SEGWIT)),
            ("blocks/empty.dat", b""),
            ("blocks/blk00002.dat", bytes.fromhex("f9beb4d900000000")),
        ],
    )
    results = {r.path: r for r in framing.route_file_results(files).collect()}
    assert results["blocks/blk00001.dat"].ok is False and results["blocks/blk00001.dat"].error
    assert results["blocks/empty.dat"].ok and results["blocks/empty.dat"].n_frames == 0
    assert results["blocks/blk00000.dat"].end_offset == len(frame(GENESIS) + frame(SEGWIT))
    frames = framing.split_block_frames(files)
    assert frames.count() == 5
    good = decode.good_blocks(decode.decode_frames(frames))
    summary = {
        r.block_hash: (r.n_tx, r.total_out)
        for r in good.select("block_hash", F.size("txs").alias("n_tx"),
                             F.aggregate("txs", F.lit(0).cast("long"), lambda a, t: a + t["total_out"]).alias("total_out"))
        .distinct().collect()
    }
    assert summary == {GENESIS_HASH: (1, 5000000000), SEGWIT_HASH: (2, 5000016000)}


def test_quarantine_law_and_report(spark):
    rows = [
        ("output/part-00000.gz", GENESIS),
        ("output/part-00000.gz", "not hex"),
        ("output/part-00000.gz", SEGWIT),
        ("output/part-00001.gz", GENESIS[:170]),
        ("output/part-00001.gz", GENESIS.upper()),
        ("output/part-00001.gz", ""),
        ("output/part-00002", GENESIS),
        ("output-old/part-00003.gz", GENESIS),
    ]
    scanned = shards.scan_hex_shards(_lines(spark, rows))
    assert scanned.count() == 5
    decoded = decode.decode_lines(scanned)
    bad = decode.quarantine_bad_blocks(decoded).collect()
    assert sorted(r.value for r in bad) == sorted(["not hex", GENESIS[:170]])
    assert all(r.error for r in bad)
    assert decode.good_blocks(decoded).count() + len(bad) == scanned.count()
    report = {r.path: (r.n_ok, r.n_failed) for r in ingest_counts(decoded).collect()}
    assert report == {"output/part-00000.gz": (2, 1), "output/part-00001.gz": (1, 1)}


def test_segwit_block_graph_counts(spark):
    blocks = decode.good_blocks(decode.decode_lines(_lines(spark, [("output/a.gz", SEGWIT)])))
    counts = {r.label: r.n for r in graph.count_by_label(graph.graph_elements(blocks)).collect()}
    assert counts == {
        "block": 1, "tx": 2, "txout": 8, "address": 4, "PREVIOUS": 1,
        "MINED_IN": 2, "SPENT": 3, "PRODUCED": 8, "LOCKED_AT": 4,
    }
    addresses = graph.address_vertices(
        graph.addressed_outputs(flatten.explode_outputs(flatten.explode_transactions(blocks)))
    ).collect()
    assert {a.id for a in addresses} == {"1BgGZ9tcN4rm9KBzDn7KprQz87SZ26SAMH"}
    assert sum(a.public_key is not None for a in addresses) == 1


def test_genesis_json_documents(spark):
    import json

    blocks = decode.good_blocks(decode.decode_lines(_lines(spark, [("output/a.gz", GENESIS)])))
    docs = {r.label: json.loads(r.json) for r in graph.graph_elements(blocks).collect()}
    block = docs["block"]
    assert block["Id"] == GENESIS_HASH
    assert block["Meta"] == {"Label": "block", "Graphs": ["Bitcion"]}
    assert block["Data"]["Time"] == "2009-01-03T18:15:05+00:00"
    assert block["Data"]["Difficulty"] == {"Difficulty": 1.0}
    assert block["Data"]["Nonce"] == 2083236893
    mined = docs["MINED_IN"]
    assert mined["Id"] == GENESIS_HASH + "-0" and mined["Target"] == GENESIS_HASH and mined["Data"] == {}
    tx = docs["tx"]["Data"]
    assert tx["IsCoinBase"] is True and tx["ScriptLength"] == 77 and tx["LockTime"] == "Height : 0"
    assert docs["address"]["Id"] == "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"
    assert "Public_Key" in docs["address"]["Data"]
    assert "SPENT" not in docs


def test_edge_ids_distinct_for_repeated_blocks(spark):
    lines = _lines(spark, [("output/a.gz", SEGWIT), ("output/a.gz", SEGWIT), ("output/b.gz", SEGWIT)])
    blocks = decode.good_blocks(decode.decode_lines(lines))
    elements = graph.graph_elements(blocks)
    random_ids = elements.filter(F.col("label").isin("PREVIOUS", "PRODUCED", "LOCKED_AT"))
    assert random_ids.count() == 3 * (1 + 8 + 4)
    assert random_ids.select("id").distinct().count() == random_ids.count()
    assert random_ids.filter(~F.col("id").rlike("^[A-Za-z0-9+/]{22}$")).count() == 0


def test_lock_time_and_difficulty_text(spark):
    df = spark.createDataFrame([(100, 0x1D00FFFF), (1514764800, 0x1B04864C), (4294967295, 0x1D000000)],
                               "lock_time long, bits long")
    from chainloom.functions import columns as C

    rows = df.select(C.lock_time_text(F.col("lock_time")).alias("t"), C.difficulty(F.col("bits")).alias("d")).collect()
    assert rows[0].t == "Height : 100" and rows[0].d == 1.0
    assert rows[1].t == "Date : 01/01/2018 00:00:00 +00:00" and round(rows[1].d, 6) == 14484.162361
    assert rows[2].t == "Date : 02/07/2106 06:28:15 +00:00" and rows[2].d is None


def test_block_file_name_filter(spark):
    from chainloom.sources.block_files import filter_block_files

    files = _files(
        spark,
        [("blocks/blk00000.dat", b""), ("blocks/rev00000.dat", b""), ("blocks/index/LOG", b""),
         ("blocks/backup/blk00001.dat", b"")],
    )
    kept = sorted(r.path for r in filter_block_files(files, "blk*.dat").collect())
    assert kept == ["blocks/backup/blk00001.dat", "blocks/blk00000.dat"]
    assert filter_block_files(files).count() == 4


def test_block_file_report_matches_frames_and_decoding(spark):
    files = _files(
        spark,
        [
            ("a.dat", frame(GENESIS) + frame("") + frame("00" * 79) + bytes(7)),
            ("b.dat", frame(GENESIS) + bytes.fromhex("f9be")),
            ("c.dat", b""),
        ],
    )
    report = {r.path: r for r in framing.block_file_report(files).collect()}
    a = report["a.dat"]
    assert (a.ok, a.n_frames, a.n_blocks, a.n_empty, a.n_bad, a.ignored_bytes) == (True, 3, 1, 1, 1, 7)
    b = report["b.dat"]
    assert (b.ok, b.n_frames, b.n_blocks, b.ignored_bytes) == (False, 0, 0, None)
    c = report["c.dat"]
    assert (c.ok, c.n_frames, c.ignored_bytes) == (True, 0, 0)
    decoded = decode.decode_frames(framing.split_block_frames(files))
    assert decoded.filter(F.col("error").isNull()).count() == sum(r.n_blocks for r in report.values())
    assert decoded.filter(F.col("error").isNotNull()).count() == sum(r.n_bad for r in report.values())


def test_frames_of_a_large_file_come_in_bounded_batches(monkeypatch):
    import pyarrow as pa

    from chainloom.operators import framing as fr

    monkeypatch.setattr(fr, "FRAME_BATCH_BYTES", 300)
    content = frame(GENESIS) * 5 + frame(SEGWIT) * 3
    batch = pa.RecordBatch.from_pydict({"path": ["big.dat"], "content": [content]})
    out = list(fr._frames_of_batches(iter([batch])))
    assert len(out) > 1
    assert all(sum(len(p) for p in b.column("payload").to_pylist()) <= 700 for b in out)
    rows = [r for b in out for r in b.to_pylist()]
    assert [r["frame_index"] for r in rows] == list(range(8))
    assert [r["payload"].hex() for r in rows] == [GENESIS] * 5 + [SEGWIT] * 3
    assert rows[5]["offset"] == 5 * len(frame(GENESIS))


def test_block_summaries_agree_with_full_decoding(spark, data_root):
    import os

    from chainloom.operators import chain
    from chainloom.sources import tables

    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        if not os.path.isdir(folder):
            continue
        lines = shards.scan_hex_shards(tables.hex_shard_lines(spark, folder))
        cols = ["path", "block_hash", "n_tx", "n_outputs", "total_out", "n_witness"]
        full = decode.decode_lines(lines)
        summary = decode.summarize_lines(lines)
        assert sorted(chain.block_stats(decode.good_blocks(full)).select(cols).collect()) == sorted(
            chain.block_stats(decode.good_blocks(summary)).select(cols).collect()
        )
        assert sorted(decode.quarantine_bad_blocks(full).collect()) == sorted(
            decode.quarantine_bad_blocks(summary).collect()
        )
        assert sorted(chain.coinbase_rewards(decode.good_blocks(full)).collect()) == sorted(
            chain.coinbase_rewards(decode.good_blocks(summary)).collect()
        )


def _batch_bytes(spark, column):
    """Bytes of each batch that Python gets of 64 rows of half a megabyte in one task."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    rows = spark.range(0, 64, 1, 1).select(F.repeat(F.lit("0"), 500_000).alias(column))
    return [r.n for r in map_in_small_batches(rows, sizes, "n long").collect()]


def test_python_gets_large_rows_in_small_batches(spark):
    sizes = _batch_bytes(spark, "value")
    assert sum(sizes) >= 32_000_000 and max(sizes) < 6_000_000


def test_decoded_blocks_leave_python_in_small_batches():
    size = len(SEGWIT) // 2
    n = 20_000_000 // size
    lines = pa.RecordBatch.from_pydict({"path": ["a"] * n, "seq": list(range(n)), "value": [SEGWIT] * n})
    out = list(decode._decoder(True)(iter([lines])))
    assert sum(b.num_rows for b in out) == n and max(b.num_rows for b in out) * size < 3_000_000

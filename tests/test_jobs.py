"""Writers and jobs: what is written reads back equal."""

import datetime
import os

from pyspark.sql import functions as F

from chainloom.operators import decode, graph
from chainloom.plans import jobs
from chainloom.sources import sinks
from fixtures import GENESIS, SEGWIT, frame


def _files(spark, files):
    when = datetime.datetime(2020, 1, 1)
    rows = [(p, when, len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_extract_then_build_equals_blocks_to_graph(spark, scratch_dir):
    files = _files(
        spark,
        [
            ("blk0.dat", frame(GENESIS) + frame(SEGWIT) + bytes.fromhex("f9beb4d900000000")),
            ("blk1.dat", frame(SEGWIT) + bytes.fromhex("f9")),
            ("rev0.dat", frame("00" * 40)),
        ],
    )
    jobs.extract_blocks(files, f"{scratch_dir}/shards", f"{scratch_dir}/errors", n=3)
    lines = sinks.read_hex_shards(spark, f"{scratch_dir}/shards")
    assert sorted(r.value for r in lines.collect()) == sorted([GENESIS, SEGWIT, "", "00" * 40])
    errors = sinks.read_file_errors(spark, f"{scratch_dir}/errors").collect()
    assert [e.path for e in errors] == ["blk1.dat"]
    assert len([f for f in os.listdir(f"{scratch_dir}/errors") if f.startswith("part-")]) == 1

    named = lines.select(F.lit("output/part-00000.gz").alias("path"), "value")
    out = jobs.GraphOutput(f"{scratch_dir}/g1", f"{scratch_dir}/bad1", f"{scratch_dir}/rep1")
    jobs.build_graph(named, out)
    phase_two = sinks.read_graph_by_label(spark, out.elements)
    out2 = jobs.GraphOutput(f"{scratch_dir}/g2", f"{scratch_dir}/bad2", f"{scratch_dir}/rep2")
    jobs.blocks_to_graph(files, out2, f"{scratch_dir}/errors2")
    one_job = sinks.read_graph_by_label(spark, out2.elements)

    def counts(df):
        return {r.label: r.n for r in graph.count_by_label(df).collect()}

    assert counts(phase_two) == counts(one_job)
    assert counts(one_job)["block"] == 2
    bad = spark.read.json(out2.bad_blocks).collect()
    assert [(b.path, b.frame_index) for b in bad] == [("rev0.dat", 0)]


def test_large_ingest_reports_are_written_by_several_tasks_and_failed_files_to_one_file(spark, scratch_dir):
    sizes = "advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"
    before = {f"spark.sql.adaptive.{size}": spark.conf.get(f"spark.sql.adaptive.{size}") for size in sizes}
    for size in before:
        spark.conf.set(size, "4k")
    try:
        failed = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("path"), F.lit("cut").alias("error"))
        sinks.write_file_errors(failed, f"{scratch_dir}/errors")
        lines = spark.createDataFrame([(f"output/{k}.gz", "junk") for k in range(5_000)], "path string, value string")
        totals = jobs.write_report(decode.decode_lines(lines), f"{scratch_dir}/report")
    finally:
        for size, value in before.items():
            spark.conf.set(size, value)
    assert sinks.read_file_errors(spark, f"{scratch_dir}/errors").count() == 40_000
    assert spark.read.json(f"{scratch_dir}/report").count() == totals["shards"] == 5_000
    files = {name: len([f for f in os.listdir(f"{scratch_dir}/{name}") if f.startswith("part-")]) for name in ("errors", "report")}
    assert files["errors"] == 1 < files["report"]


def test_graph_by_label_round_trip(spark, scratch_dir):
    lines = spark.createDataFrame([("output/a.gz", GENESIS), ("output/a.gz", SEGWIT)], "path string, value string")
    elements = graph.graph_elements(decode.good_blocks(decode.decode_lines(lines)))
    sinks.write_graph_by_label(elements, scratch_dir + "/g")
    back = sinks.read_graph_by_label(spark, scratch_dir + "/g")
    assert sorted(back.collect()) == sorted(elements.select("label", "json").collect())


def test_compact_nodes_round_trip(spark, scratch_dir):
    files = _files(spark, [("blk0.dat", frame(GENESIS))])
    jobs.blocks_to_compact_nodes(files, f"{scratch_dir}/nodes", f"{scratch_dir}/err", n=2)
    nodes = {r.label: r for r in sinks.read_compact_nodes(spark, f"{scratch_dir}/nodes").collect()}
    assert nodes["block"].props["Time"] == "Sat Jan 03 18:15:05 UTC 2009"
    assert nodes["block"].props["Difficulty"] == "486604799"
    assert nodes["transaction"].props == {"isCoinBase": "true", "isTimeLocked": "false", "memo": None, "version": "1"}
    assert len([f for f in os.listdir(f"{scratch_dir}/nodes") if f.startswith("part-")]) <= 2


def test_build_graph_totals_and_dispatch(spark, scratch_dir):
    lines = spark.createDataFrame(
        [("output/a.gz", GENESIS), ("output/a.gz", "junk"), ("output/b.gz", SEGWIT), ("other/c.gz", GENESIS)],
        "path string, value string",
    )
    out = jobs.GraphOutput(f"{scratch_dir}/g", f"{scratch_dir}/bad", f"{scratch_dir}/report")
    totals = jobs.build_graph(lines, out)
    assert (totals["shards"], totals["blocks_ok"], totals["blocks_failed"]) == (2, 2, 1)
    objects = spark.createDataFrame(
        [("output/a.gz",), ("output/a.gz",), ("output/PART-1.GZ",), ("output/x/b.gz",), ("output-old/c.gz",)],
        "name string",
    )
    assert jobs.dispatch_shards(objects, f"{scratch_dir}/items") == 2
    items = sorted(r.value for r in spark.read.text(f"{scratch_dir}/items").collect())
    assert items == ["output/a.gz", "output/x/b.gz"]


def test_read_shard_folder_matches_selection(spark, scratch_dir):
    import gzip

    from chainloom.sources import shards

    rows = [
        ("output/part-00000.gz", GENESIS),
        ("output/part-00000.gz", ""),
        ("output/part-00000.gz", SEGWIT + "\r"),
        ("output/tmp/part-00001.gz", SEGWIT),
        ("output/PART-00002.GZ", GENESIS),
        ("output/part-00003", GENESIS),
        ("output-old/part-00004.gz", GENESIS),
    ]
    by_name = {}
    for name, value in rows:
        by_name.setdefault(name, []).append(value)
    for name, values in by_name.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", newline="") as f:
            f.write("".join(v + "\n" for v in values))
    got = sorted(shards.read_shard_folder(spark, scratch_dir).collect())
    want = sorted(shards.scan_hex_shards(spark.createDataFrame(rows, "path string, value string")).collect())
    assert got == want


def test_command_line_phases(spark, scratch_dir):
    from chainloom.__main__ import main

    blocks = os.path.join(scratch_dir, "blocks")
    os.makedirs(blocks)
    with open(os.path.join(blocks, "blk00000.dat"), "wb") as f:
        f.write(frame(GENESIS) + frame(SEGWIT) + bytes(32))
    with open(os.path.join(blocks, "blk00001.dat"), "wb") as f:
        f.write(frame(GENESIS) + bytes.fromhex("f9beb4"))
    with open(os.path.join(blocks, "rev00000.dat"), "wb") as f:
        f.write(frame("00" * 10))
    store = os.path.join(scratch_dir, "store")
    main(["extract-blocks", blocks, f"{store}/output", f"{scratch_dir}/errors", "--n", "4", "--name-glob", "blk*.dat"])
    main(["build-graph", store, f"{scratch_dir}/graph"])
    counts = {r.label: r.n for r in graph.count_by_label(sinks.read_graph_by_label(spark, f"{scratch_dir}/graph/epgm")).collect()}
    assert counts["block"] == 2 and counts["tx"] == 3 and counts["SPENT"] == 3
    errors = sinks.read_file_errors(spark, f"{scratch_dir}/errors").collect()
    assert [os.path.basename(e.path) for e in errors] == ["blk00001.dat"]


def test_redelivered_shard_replaces_its_output(spark, scratch_dir):
    lines = spark.createDataFrame(
        [("output/a.gz", GENESIS), ("output/b.gz", SEGWIT), ("output/c.gz", GENESIS)], "path string, value string"
    )
    first = spark.createDataFrame([("output/a.gz",), ("output/b.gz",), ("output/a.gz",)], "shard string")
    again = spark.createDataFrame([("output/b.gz",)], "shard string")
    out = jobs.GraphOutput(f"{scratch_dir}/g", f"{scratch_dir}/bad", f"{scratch_dir}/report")
    jobs.queue_build_graph(first, lines, out)
    before = sorted(r.label for r in sinks.read_graph_by_label(spark, out.elements).collect())
    jobs.queue_build_graph(again, lines, out)
    after = sorted(r.label for r in sinks.read_graph_by_label(spark, out.elements).collect())
    assert before == after
    assert before.count("block") == 2  # shard c was never delivered


def test_changed_shard_leaves_nothing_of_its_earlier_output(spark, scratch_dir):
    schema = "path string, value string"
    shard = spark.createDataFrame([("output/a.gz",)], "shard string")
    out = jobs.GraphOutput(f"{scratch_dir}/g", f"{scratch_dir}/bad", f"{scratch_dir}/report")
    jobs.queue_build_graph(shard, spark.createDataFrame([("output/a.gz", SEGWIT), ("output/a.gz", "junk")], schema), out)
    assert sinks.read_bad_blocks(spark, out.bad_blocks).count() == 1
    jobs.queue_build_graph(shard, spark.createDataFrame([("output/a.gz", GENESIS)], schema), out)
    labels = {r.label for r in sinks.read_graph_by_label(spark, out.elements).collect()}
    assert labels == {"block", "tx", "txout", "address", "PREVIOUS", "MINED_IN", "PRODUCED", "LOCKED_AT"}
    assert sinks.read_bad_blocks(spark, out.bad_blocks).count() == 0
    other = spark.createDataFrame([("output/b.gz",)], "shard string")
    jobs.queue_build_graph(other, spark.createDataFrame([("output/b.gz", GENESIS)], schema), out)
    jobs.queue_build_graph(shard, spark.createDataFrame([("output/b.gz", GENESIS)], schema), out)  # a.gz without lines
    assert sinks.read_graph_by_label(spark, out.elements).filter("label = 'block'").count() == 1
    report = spark.read.json(out.report).collect()
    assert {(r.path, r.n_ok, r.n_failed) for r in report} == {("output/a.gz", 0, 0), ("output/b.gz", 1, 0)}


def test_decoding_starts_no_job_and_has_no_shuffle(spark):
    lines = spark.createDataFrame([("output/a.gz", GENESIS)], "path string, value string").repartition(1)
    spark.sparkContext.setJobGroup("lazy", "building a frame")
    plan = decode.decode_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lazy")
    assert plan.count("Exchange") == 1  # the one above


def test_rewriting_a_shard_partition_is_idempotent(spark, scratch_dir):
    lines = spark.createDataFrame([("output/a.gz", GENESIS)], "path string, value string")
    elements = graph.graph_elements(decode.good_blocks(decode.decode_lines(lines)), carry=("path",))
    tagged = elements.withColumnRenamed("path", "shard")
    done = spark.createDataFrame([("output/a.gz",)], "shard string")
    sinks.replace_shard_graphs(tagged, f"{scratch_dir}/g", done)
    sinks.replace_shard_graphs(tagged, f"{scratch_dir}/g", done)
    assert sinks.read_graph_by_label(spark, f"{scratch_dir}/g").count() == elements.count()


def test_command_line_stream_and_dispatch(spark, scratch_dir, capsys):
    import gzip
    import json

    from chainloom.__main__ import main

    shard = os.path.join(scratch_dir, "store", "output", "part-00000.gz")
    os.makedirs(os.path.dirname(shard))
    with gzip.open(shard, "wt", newline="") as f:
        f.write(GENESIS + "\n" + SEGWIT + "\n")
    main(["stream-graph", f"{scratch_dir}/store", f"{scratch_dir}/graph", f"{scratch_dir}/ckpt", "--max-files", "1"])
    counts = {r.label: r.n for r in graph.count_by_label(sinks.read_graph_by_label(spark, f"{scratch_dir}/graph/epgm")).collect()}
    assert counts["block"] == 2 and counts["MINED_IN"] == 3

    listing = f"{scratch_dir}/listing"
    spark.createDataFrame([("output/a.gz",), ("output/a.gz",), ("output/b",)], "name string").write.parquet(listing)
    capsys.readouterr()
    main(["dispatch-shards", listing, f"{scratch_dir}/items"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"published": 1}


def test_graphs_are_stored_compressed(spark, scratch_dir):
    elements = spark.range(20_000).select(F.format_string('{"Id":"%d","Data":{}}', "id").alias("json"), F.lit("tx").alias("label"))
    sinks.write_graph_by_label(elements, f"{scratch_dir}/graph")
    shard = elements.withColumn("shard", F.lit("a.gz"))
    sinks.replace_shard_graphs(shard, f"{scratch_dir}/shards", shard.select("shard").distinct())
    for name in ("graph", "shards"):
        stored = [os.path.join(at, f) for at, _, files in os.walk(f"{scratch_dir}/{name}/label=tx") for f in files if f.startswith("part-")]
        assert sum(map(os.path.getsize, stored)) < 20_000 * 10
        read = sinks.read_graph_by_label(spark, f"{scratch_dir}/{name}")
        assert sorted(read.select("json").collect()) == sorted(elements.select("json").collect())


def test_documents_of_shards_are_written_where_they_are_made(spark, scratch_dir):
    """A shuffle by shard would leave one file: each of three tasks writes its own, and only labels without elements get an empty one."""
    elements = spark.range(0, 300, 1, 3).selectExpr("concat('{\"Id\":', id, '}') AS json", "'tx' AS label", "'a.gz' AS shard")
    sinks.replace_shard_graphs(
        elements, f"{scratch_dir}/g", elements.select("shard").distinct(), elements.select("label", "shard").distinct()
    )
    files = {at.split("label=")[1].split("/")[0]: sum(n.startswith("part-") for n in names)
             for at, _, names in os.walk(f"{scratch_dir}/g") if "shard=" in at}
    assert files == {label: 3 if label == "tx" else 1 for label in graph.LABELS}
    assert sinks.read_graph_by_label(spark, f"{scratch_dir}/g").count() == 300


def test_a_shard_is_brought_together_before_its_graph_is_written(spark, scratch_dir):
    lines = spark.createDataFrame([(f"output/{k % 2}.gz", SEGWIT) for k in range(40)], "path string, value string").repartition(5)
    out = jobs.GraphOutput(f"{scratch_dir}/g", f"{scratch_dir}/bad", f"{scratch_dir}/report")
    jobs.queue_build_graph(lines.select(F.col("path").alias("shard")), lines, out)
    files = [n for _, _, names in os.walk(out.elements) for n in names if n.startswith("part-")]
    assert len(files) == 2 * len(graph.LABELS)
    assert sinks.read_graph_by_label(spark, out.elements).filter("label = 'block'").count() == 40

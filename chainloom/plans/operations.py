"""Queries that run the conversion jobs, and audits of the shard work queue.

Job queries write their outputs under a fresh folder inside the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import compact, decode, flatten, framing, graph, queue
from chainloom.plans import inputs, jobs
from chainloom.session import new_work_path
from chainloom.sources import shards, sinks, tables

log = logging.getLogger(__name__)


def _graph_output(spark: SparkSession, name: str) -> jobs.GraphOutput:
    root = new_work_path(spark, name)
    return jobs.GraphOutput(elements=f"{root}/epgm", bad_blocks=f"{root}/bad_blocks", report=f"{root}/report")


def _read_elements(spark: SparkSession, path: str) -> DataFrame:
    parsed = F.from_json(F.col("json"), "Id string, Source string, Target string")
    return sinks.read_graph_by_label(spark, path).select(
        "label",
        parsed["Id"].alias("id"),
        parsed["Source"].alias("src"),
        parsed["Target"].alias("dst"),
        "json",
    )


# Audits of listing and queue ------------------------------------------------


def dispatch_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one work item for each distinct shard object name under output/ ending .gz, and list them."""
    objects, path = tables.shard_objects(spark, folder), new_work_path(spark, "work-items")
    log.info("work items published: %d", jobs.dispatch_shards(objects, path))
    items = spark.read.text(path).withColumnRenamed("value", "name")
    return queue.dispatch_shards(objects).join(items, "name", "left_semi")


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report of decoded and failed lines per shard, log its totals and return it."""
    path = new_work_path(spark, "ingest-report")
    totals = jobs.write_report(inputs.summaries(spark, folder), path)
    log.info("shards %(shards)d, blocks decoded %(blocks_ok)d, blocks failed %(blocks_failed)d", totals)
    return spark.read.schema("path string, n_ok bigint, n_failed bigint").json(path)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: messages, deliveries, redelivery flag, first and last delivery."""
    return queue.delivery_report(tables.work_messages(spark, folder))


def undelivered_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Names only the listing selects, or only the queue delivered."""
    return queue.undelivered_shards(tables.shard_objects(spark, folder), tables.work_messages(spark, folder))


def hex_lines_by_shard_object(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per listed shard object, and lines whose object is not listed."""
    return queue.hex_lines_by_shard_object(tables.hex_shard_lines(spark, folder), tables.shard_objects(spark, folder))


# Compact nodes -----------------------------------------------------------------


def compact_block_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Compact block nodes of the payloads of the block files."""
    return compact.compact_block_nodes(decode.good_blocks(inputs.file_blocks(spark, folder)))


def compact_tx_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Compact transaction nodes of the payloads of the block files."""
    good = decode.good_blocks(inputs.file_blocks(spark, folder))
    return compact.compact_tx_nodes(flatten.explode_transactions(good))


# Sinks ---------------------------------------------------------------------------


def write_hex_shards(spark: SparkSession, folder: str, n: int = 1800) -> DataFrame:
    """Hex lines of the block files written as ``n`` gzip text files, read back."""
    path = new_work_path(spark, "hex_shards")
    sinks.write_hex_shards(framing.encode_block_hex(inputs.file_frames(spark, folder)), path, n)
    return sinks.read_hex_shards(spark, path)


def write_file_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The failed-file report written as JSON lines, read back."""
    path = new_work_path(spark, "file_errors")
    results = framing.route_file_results(tables.block_files(spark, folder))
    sinks.write_file_errors(framing.failed_files(results), path)
    return sinks.read_file_errors(spark, path)


def write_graph_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Graph elements written as JSON lines by label, read back."""
    path = new_work_path(spark, "graph")
    sinks.write_graph_by_label(graph.graph_elements(inputs.blocks(spark, folder, materialize=True)), path)
    return sinks.read_graph_by_label(spark, path)


def write_compact_nodes(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Compact nodes written into at most ``n`` text files, read back."""
    root = new_work_path(spark, "compact")
    jobs.blocks_to_compact_nodes(tables.block_files(spark, folder), f"{root}/nodes", f"{root}/errors", n)
    return sinks.read_compact_nodes(spark, f"{root}/nodes")


# End-to-end jobs -------------------------------------------------------------------


def extract_blocks(spark: SparkSession, folder: str, n: int = 1800) -> DataFrame:
    """Phase one over the block files; the hex lines written, read back."""
    root = new_work_path(spark, "extract")
    jobs.extract_blocks(tables.block_files(spark, folder), f"{root}/shards", f"{root}/errors", n)
    return sinks.read_hex_shards(spark, f"{root}/shards")


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Phase two over the selected shard lines; the elements written, read back."""
    out = _graph_output(spark, "build_graph")
    jobs.build_graph(tables.hex_shard_lines(spark, folder), out, shards.DEFAULT_PREFIX)
    return _read_elements(spark, out.elements)


def blocks_to_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Both phases in one job from the block files; the elements written, read back."""
    out = _graph_output(spark, "blocks_to_graph")
    jobs.blocks_to_graph(tables.block_files(spark, folder), out, out.report + "-files")
    return _read_elements(spark, out.elements)


def blocks_to_compact_nodes(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Block files to compact nodes in at most ``n`` files, read back."""
    return write_compact_nodes(spark, folder, n)


def queue_build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Phase two over the shards the work queue delivered; the elements written, read back."""
    out = _graph_output(spark, "queue_build_graph")
    jobs.queue_build_graph(tables.work_messages(spark, folder), tables.hex_shard_lines(spark, folder), out)
    return _read_elements(spark, out.elements)


def merge_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The graph of the selected shard lines with each vertex and each edge once; the tables written, read back."""
    root = new_work_path(spark, "merged_graph")
    jobs.merge_graph(tables.hex_shard_lines(spark, folder), f"{root}/vertices", f"{root}/edges", f"{root}/report")
    vertices = spark.read.parquet(f"{root}/vertices").withColumn("complete", F.lit(True))
    edges = spark.read.parquet(f"{root}/edges")
    return vertices.unionByName(edges, allowMissingColumns=True).select(
        "label", "id", "src", "dst", "n_copies", "complete", "data"
    )


def salvage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Complete blocks at any offset of the block files, and whether extraction gives them; lost ones are written."""
    root = new_work_path(spark, "salvage")
    return jobs.salvage_blocks(tables.block_files(spark, folder), f"{root}/shards", f"{root}/report")

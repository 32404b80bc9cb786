"""End-to-end conversion jobs.

* :func:`extract_blocks`: block files to gzip hex shards and a failed-file
  report (phase one).
* :func:`build_graph`: hex shard lines to JSON graph elements by label, with
  a bad-block log and an ingest report (phase two).
* :func:`blocks_to_graph`: both phases in one job, straight from block files.
* :func:`blocks_to_compact_nodes`: block files to compact nodes.
* :func:`queue_build_graph`: phase two for the shards a work queue delivered,
  each shard's output replaced, never appended, on redelivery.
* :func:`merge_graph`: shard lines to a table of vertices and one of edges,
  each element once.
* :func:`dispatch_shards`: the work items, one per selected shard object.

Each job takes DataFrames of its inputs and output folders, and returns the
folders it wrote.  Decoded blocks feed several writers, so they are
checkpointed once to the shared folder and the decoder runs once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chainloom.operators import compact, decode, flatten, framing, graph, merge, queue
from chainloom.plans.decoding import ingest_counts
from chainloom.session import materialize
from chainloom.sources import shards, sinks


@dataclass
class GraphOutput:
    elements: str
    bad_blocks: str
    report: str


def extract_blocks(files: DataFrame, output: str, errors: str, n: int = 1800) -> None:
    """Phase one: frames of cleanly framed files as hex lines in ``n`` gzip
    shards; failed files, with their reason, in one report."""
    frames = framing.split_block_frames(files)
    sinks.write_hex_shards(framing.encode_block_hex(frames), output, n)
    sinks.write_file_errors(framing.failed_files(framing.route_file_results(files)), errors)


def build_graph(lines: DataFrame, out: GraphOutput, prefix: str = shards.DEFAULT_PREFIX,
                graph_name: str = graph.GRAPH_NAME, include_previous: bool = True) -> dict:
    """Phase two: selected shard lines to graph elements by label.

    A line that fails to decode yields nothing, is logged with its shard, the
    line and the reason, and the rest of the shard continues.  The ingest
    report counts good and failed lines per shard; the totals are returned.
    """
    decoded = materialize(decode.decode_lines(shards.scan_hex_shards(lines, prefix)))
    bad = decoded.filter(F.col("error").isNotNull()).select("path", F.col("bad_value").alias("value"), "error")
    sinks.write_bad_blocks(bad, out.bad_blocks)
    elements = graph.graph_elements(decode.good_blocks(decoded), graph_name, include_previous)
    sinks.write_graph_by_label(elements, out.elements)
    return write_report(decoded, out.report)


def write_report(decoded: DataFrame, path: str) -> dict:
    """Per-shard counts as JSON lines; totals gathered while it is written."""
    return _write_counts(ingest_counts(decoded), path, sinks.write_report_lines)


def _write_counts(counts: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> dict:
    """Write the counts per shard and return their totals.

    The totals (shards processed, blocks decoded, blocks failed) come from an
    ``Observation`` on the same write, so they cost no extra pass.
    """
    totals = Observation("ingest_totals")
    report = counts.observe(
        totals,
        F.count("*").alias("shards"),
        F.coalesce(F.sum("n_ok"), F.lit(0)).alias("blocks_ok"),
        F.coalesce(F.sum("n_failed"), F.lit(0)).alias("blocks_failed"),
    )
    write(report, path)
    return totals.get


def salvage_blocks(files: DataFrame, output: str, report: str, n: int = 50) -> DataFrame:
    """Every complete block of the files; those that extraction loses are written for conversion.

    Each lost block becomes one hex line in at most ``n`` gzip shards.  The
    report has, per file, how many different lost blocks it holds.
    """
    found = materialize(framing.find_blocks(files))
    lost = materialize(framing.lost_blocks(found))
    sinks.write_hex_shards(lost.select(F.lower(F.hex("payload")).alias("value")), output, n)
    holders = found.join(lost.select("block_hash"), "block_hash", "left_semi").select("path", "block_hash").distinct()
    sinks.write_report_lines(holders.groupBy("path").agg(F.count("*").alias("n_lost")), report)
    return found.drop("payload")


def _decode_and_report(files: DataFrame, errors: str) -> DataFrame:
    """Decoded payloads of block files, which are read once, after reporting the files that failed as a whole."""
    decoded = materialize(decode.decode_files(files))
    failed = F.col("seq") == decode.FAILED_FILE
    sinks.write_file_errors(decoded.filter(failed), errors)
    return decoded.filter(~failed)


def blocks_to_graph(files: DataFrame, out: GraphOutput, errors: str,
                    graph_name: str = graph.GRAPH_NAME, include_previous: bool = True) -> dict:
    """Block files straight to graph elements; a bad payload is logged with
    its file and frame index and only that block is skipped."""
    decoded = _decode_and_report(files, errors)
    bad = decoded.filter(F.col("error").isNotNull()).select(
        "path", F.col("seq").cast("int").alias("frame_index"), "error"
    )
    sinks.write_bad_blocks(bad, out.bad_blocks)
    elements = graph.graph_elements(decode.good_blocks(decoded), graph_name, include_previous)
    sinks.write_graph_by_label(elements, out.elements)
    return write_report(decoded, out.report)


def compact_nodes(blocks: DataFrame) -> DataFrame:
    """Compact block nodes and compact transaction nodes of good blocks."""
    txs = flatten.explode_transactions(blocks)
    return compact.compact_block_nodes(blocks).unionByName(compact.compact_tx_nodes(txs))


def blocks_to_compact_nodes(files: DataFrame, output: str, errors: str, n: int = 50) -> None:
    """Block files to compact nodes in at most ``n`` text files; failed
    files reported apart; bad and empty payloads skipped."""
    sinks.write_compact_nodes(compact_nodes(decode.good_blocks(_decode_and_report(files, errors))), output, n)


def replace_shards(blocks: DataFrame, output: str, done: DataFrame, graph_name: str = graph.GRAPH_NAME) -> None:
    """Write the graph of good blocks by label and shard; what ``output`` held of the shards ``done`` goes.

    Elements keep the shard they came from, so each shard's output is
    replaced on its own.
    """
    elements = graph.graph_elements(blocks, graph_name, carry=("path",)).withColumnRenamed("path", "shard")
    filled = graph.element_counts(blocks, "path").filter("n > 0").select("label", F.col("path").alias("shard"))
    sinks.replace_shard_graphs(elements, output, done, filled)


def queue_build_graph(messages: DataFrame, lines: DataFrame, out: GraphOutput,
                      prefix: str = shards.DEFAULT_PREFIX, graph_name: str = graph.GRAPH_NAME) -> dict:
    """Convert the shards named by a work queue.

    Shard lines are selected as in :func:`build_graph` and kept when their
    shard is among the distinct names the queue delivered; however
    often a shard was delivered, it is converted once per run, and the
    output is partitioned by shard with dynamic overwrite, so a later run
    for a redelivered shard replaces its output instead of adding to it.
    That holds for a shard that comes again without lines, too.  The report
    lists all shards processed so far with their line counts; the totals of
    this run are returned.
    """
    delivered = messages.select(F.col("shard").alias("path")).filter(shards.is_selected_shard(F.col("path"), prefix)).distinct()
    chosen = shards.scan_hex_shards(lines, prefix).join(delivered, "path", "left_semi")
    # Lines are small beside their documents, so a shard is brought together before it is decoded.
    decoded = materialize(decode.decode_lines(chosen, by_shard=True))
    bad = decoded.filter(F.col("error").isNotNull()).select(
        "path", F.col("bad_value").alias("value"), "error", F.col("path").alias("shard")
    )
    done = delivered.withColumnRenamed("path", "shard")
    sinks.replace_bad_blocks(bad, out.bad_blocks, done)
    replace_shards(decode.good_blocks(decoded), out.elements, done, graph_name)
    counts = delivered.join(ingest_counts(decoded), "path", "left").fillna(0)
    return _write_counts(counts, out.report, sinks.replace_report_lines)


def merge_graph(lines: DataFrame, vertices: str, edges: str, report: str, prefix: str = shards.DEFAULT_PREFIX) -> None:
    """Shard lines to a graph that holds each vertex and each edge once.

    Writes a table of vertices, one of edges, and a report of the edges per
    label that lack an end.
    """
    blocks = materialize(decode.good_blocks(decode.decode_lines(shards.scan_hex_shards(lines, prefix))))
    merged_vertices, merged_edges = merge.merge_elements(graph.graph_elements(blocks))
    merged_vertices.write.mode("overwrite").parquet(vertices)
    merged_edges.write.mode("overwrite").parquet(edges)
    written = lines.sparkSession.read.parquet(edges)
    incomplete = written.groupBy("label").agg(F.count_if(~F.col("complete")).alias("n_incomplete"))
    sinks.write_report_lines(incomplete, report)


def dispatch_shards(objects: DataFrame, path: str, prefix: str = shards.DEFAULT_PREFIX) -> int:
    """Publish one durable work item per selected shard name.

    Work items are written as one text line per distinct name (committed
    atomically by the file commit protocol); the number published is
    gathered by an ``Observation`` on the same write.
    """
    published = Observation("published")
    items = queue.dispatch_shards(objects, prefix).select("name").observe(published, F.count("*").alias("n"))
    items.write.mode("overwrite").text(path)
    return published.get["n"]

"""Writers of the conversion's outputs, and readers of what they wrote.

Every write goes through Spark's file commit protocol, so a folder is either
fully written or absent; a retried task never leaves partial files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.operators.graph import LABELS


def write_hex_shards(hex_lines: DataFrame, path: str, n: int = 1800) -> None:
    """Spread hex lines round-robin over ``n`` gzip text files.

    Order and origin are not kept.  ``n`` is the parallelism of the next
    phase: each gzip file is one unsplittable task there.
    """
    (
        hex_lines.select("value")
        .repartition(n)
        .write.mode("overwrite")
        .option("compression", "gzip")
        .text(path)
    )


def read_hex_shards(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written hex shards, empty lines included."""
    return spark.read.option("lineSep", "\n").text(path)


def write_file_errors(failed: DataFrame, path: str) -> None:
    """One JSON report file with a ``(path, error)`` line per failed file."""
    failed.select("path", "error").repartition(1).write.mode("overwrite").json(path)


def write_report_lines(rows: DataFrame, path: str) -> None:
    """Rows as JSON lines in a folder: one part file where they are few, several where they are many."""
    rows.hint("rebalance").write.mode("overwrite").json(path)


def replace_report_lines(rows: DataFrame, path: str) -> None:
    """Replace the report lines of the shards in ``rows`` (column ``path``), and of no other."""
    _replace(rows.withColumn("shard", F.col("path")), ["shard"], path).json(path)


def read_file_errors(spark: SparkSession, path: str) -> DataFrame:
    """The failed-file report: path and reason."""
    return spark.read.schema("path string, error string").json(path)


def write_bad_blocks(bad: DataFrame, path: str) -> None:
    """The bad-block log as JSON lines (shard or file, line or frame, reason)."""
    bad.write.mode("overwrite").json(path)


def replace_bad_blocks(bad: DataFrame, path: str, shards: DataFrame) -> None:
    """Replace the log of the given ``shards``, and of no other.

    Only partitions that a write fills are replaced, so every shard gets a
    line without an error, which :func:`read_bad_blocks` leaves out.
    """
    _replace(bad.unionByName(shards, allowMissingColumns=True), ["shard"], path).json(path)


def read_bad_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The bad-block log by shard: the line as read and why it failed."""
    return (
        spark.read.schema("path string, value string, error string, shard string").json(path).filter("error is not null")
    )


def write_graph_by_label(elements: DataFrame, path: str) -> None:
    """Each element's JSON as one line of gzip text in a folder per label.

    Documents repeat their property names and ids, so compressed they take a
    fraction of the space.
    """
    elements.select("json", "label").write.partitionBy("label").mode("overwrite").text(path, compression="gzip")


def replace_shard_graphs(elements: DataFrame, path: str, shards: DataFrame, filled: DataFrame | None = None) -> None:
    """Replace all elements of the given ``shards``, and of no other, in gzip text in a folder per label and shard.

    Labels without elements get an empty line in every shard, so that what an
    earlier version of the shard left there is replaced too;
    :func:`read_graph_by_label` leaves those lines out.  ``filled`` (``label``,
    ``shard``) tells where there are elements; without it every label gets
    that line, in a file of its own.

    Documents are many times larger than the blocks they come from, so they
    are written where they are made, without a shuffle.  Every task writes its
    own file for each shard it holds: bring the blocks of a shard together first.
    """
    labels = F.explode(F.array(*map(F.lit, LABELS))).alias("label")
    emptied = shards.select(labels, "shard")
    if filled is not None:
        emptied = emptied.join(filled, ["label", "shard"], "left_anti")
    emptied = emptied.select(F.lit("").alias("json"), "label", "shard").coalesce(1)
    rows = elements.select("json", "label", "shard").unionByName(emptied)
    _replacing(rows, ["label", "shard"]).text(path, compression="gzip")


def _replace(rows: DataFrame, parts: list[str], path: str) -> DataFrameWriter:
    """Writer that replaces the partitions found in ``rows``; few files each, a large partition in several."""
    return _replacing(rows.hint("rebalance", *parts), parts)


def _replacing(rows: DataFrame, parts: list[str]) -> DataFrameWriter:
    return rows.write.partitionBy(*parts).mode("overwrite").option("partitionOverwriteMode", "dynamic")


def read_graph_by_label(spark: SparkSession, path: str) -> DataFrame:
    """``(label, json)`` per written line, the label taken from the folder name."""
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "false")
        .text(path)
        .select(F.col("label").cast("string").alias("label"), F.col("value").alias("json"))
        .filter("json <> ''")
    )


def write_compact_nodes(nodes: DataFrame, path: str, n: int = 50) -> None:
    """Compact nodes as JSON text lines in at most ``n`` files."""
    nodes.select(F.to_json(F.struct("id", "label", "graph", "props")).alias("value")).repartition(n).write.mode(
        "overwrite"
    ).text(path)


def read_compact_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Compact nodes read back from their JSON text lines."""
    parsed = F.from_json(F.col("value"), schemas.COMPACT_NODE)
    return spark.read.text(path).select(parsed.alias("n")).select("n.*")

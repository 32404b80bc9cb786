"""Hex shard lines: selection by object name, and reads of gzip shard folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PREFIX = "output/"
SHARD_SUFFIX = ".gz"


def is_selected_shard(name: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Names under ``prefix`` ending ``.gz``, both case-sensitive, at any depth."""
    return name.startswith(prefix) & name.endswith(SHARD_SUFFIX)


def scan_hex_shards(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Lines of selected shard objects, empty lines dropped, text unchanged."""
    return lines.filter(is_selected_shard(F.col("path"), prefix) & (F.col("value") != "")).select(
        "path", "value"
    )


def read_shard_folder(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Lines of the gzip text shards under ``root``/``prefix``, at any depth.

    Only names ending ``.gz`` (case-sensitive) are read; ``path`` is the
    object name relative to ``root`` (``output/part-00000.gz``), and empty
    lines are dropped.  Lines split on ``\n`` only, so a carriage return
    stays part of its line.  Gzip is not splittable: each shard is one task,
    and the number of shards is the parallelism of the read.
    """
    base = root.rstrip("/")
    local = re.sub(r"^[a-z]+:/+", "/", base)
    df = (
        spark.read.option("pathGlobFilter", "*" + SHARD_SUFFIX)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(f"{base}/{prefix}")
    )
    name = F.regexp_extract(F.col("_metadata.file_path"), re.escape(local) + "/(.*)$", 1)
    return df.select(name.alias("path"), "value").filter(F.col("value") != "")


# Equivalent SQL of :func:`scan_hex_shards` with the default prefix.
SELECTED_SHARD_LINES_SQL = """
SELECT path, value FROM hex_shard_lines
WHERE path LIKE 'output/%' AND path LIKE '%.gz' AND value <> ''
"""

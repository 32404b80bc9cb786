"""Whole-file reads of a block store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_block_files(spark: SparkSession, path: str, name_glob: str | None = None) -> DataFrame:
    """Read every file under ``path`` whole, keeping its path.

    No name filter by default, so undo files and logs are read too;
    ``name_glob`` (for example ``blk*.dat``) keeps matching file names only.
    Columns: path, modification_time, length, content.  Spark's file
    listing skips zero-length files, so an empty block file has no row here;
    it would frame cleanly with no frames, so no block is lost, but per-file
    reports over this reader do not list it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.load(path).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def filter_block_files(files: DataFrame, name_glob: str | None = None) -> DataFrame:
    """Keep the rows of a block-file table whose file name matches ``name_glob``.

    The glob applies to the last path component, as a file reader's name
    filter does: ``*`` and ``?`` wildcards, everything else literal.
    """
    out = files.select("path", "modification_time", "length", "content")
    if not name_glob:
        return out
    pattern = "".join(
        ".*" if c == "*" else "." if c == "?" else "\\" + c if not c.isalnum() else c
        for c in name_glob
    )
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return out.filter(name.rlike(f"^{pattern}$"))


# Equivalent SQL of :func:`filter_block_files` without a name filter.
ALL_BLOCK_FILES_SQL = """
SELECT path, modification_time, length, content FROM block_files
"""

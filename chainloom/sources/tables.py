"""Read the conversion's input tables from a folder of Parquet files.

A folder holds ``block_files``, ``hex_shard_lines``, ``shard_objects`` and
``work_messages``, one Parquet file or folder each, named for the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.session import ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, by name, from the folder."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def block_files(spark: SparkSession, folder: str) -> DataFrame:
    """The block files table: path, modification_time, length, content."""
    return read_table(spark, folder, "block_files")


def hex_shard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The shard lines table: path, value."""
    return read_table(spark, folder, "hex_shard_lines")


def shard_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The object listing table of shard objects."""
    return read_table(spark, folder, "shard_objects")


def work_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery log of the shard work queue."""
    return read_table(spark, folder, "work_messages")

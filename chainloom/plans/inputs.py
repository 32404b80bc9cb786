"""Decoded inputs shared by the queries: blocks from shard lines or block files.

Queries whose plan branches several times over decoded blocks pass
``materialize=True``: the decoded table is then checkpointed once to the
shared checkpoint folder so the Python decoder runs once per job, not once
per branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.operators import decode, flatten, framing
from chainloom.session import materialize as _materialize
from chainloom.sources import shards, tables


def selected_lines(spark: SparkSession, folder: str, prefix: str = shards.DEFAULT_PREFIX) -> DataFrame:
    """Shard lines of the ``.gz`` objects under ``prefix``, empty lines dropped."""
    return shards.scan_hex_shards(tables.hex_shard_lines(spark, folder), prefix)


def decoded_lines(spark: SparkSession, folder: str, materialize: bool = False) -> DataFrame:
    """Every selected shard line decoded: good blocks and bad lines together."""
    df = decode.decode_lines(selected_lines(spark, folder))
    return _materialize(df) if materialize else df


def blocks(spark: SparkSession, folder: str, materialize: bool = False) -> DataFrame:
    """Good blocks of the selected shard lines, one row per line occurrence."""
    df = decode.good_blocks(decode.decode_lines(selected_lines(spark, folder)))
    return _materialize(df) if materialize else df


def summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Every selected shard line decoded to block level: good and bad lines."""
    return decode.summarize_lines(selected_lines(spark, folder))


def block_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Good blocks of the selected shard lines at block level, one row per line."""
    return decode.good_blocks(summaries(spark, folder))


def transactions(spark: SparkSession, folder: str, materialize: bool = False) -> DataFrame:
    """One row per transaction occurrence of the good blocks."""
    return flatten.explode_transactions(blocks(spark, folder, materialize))


def file_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frame payloads of the cleanly framed block files."""
    return framing.split_block_frames(tables.block_files(spark, folder))


def file_blocks(spark: SparkSession, folder: str, materialize: bool = False) -> DataFrame:
    """Payloads of cleanly framed block files decoded as blocks (bad ones kept)."""
    df = decode.decode_frames(file_frames(spark, folder))
    return _materialize(df) if materialize else df

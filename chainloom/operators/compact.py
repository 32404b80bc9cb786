"""Compact nodes: an older, smaller graph form with string properties in a map.

Nodes carry ``id``, ``label``, an empty ``graph`` list and ``props``, a
string-to-string map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions import columns as C

def _no_graphs() -> F.Column:
    return F.array().cast("array<string>")


def _text(c) -> F.Column:
    return c.cast("string")


def compact_block_nodes(blocks: DataFrame) -> DataFrame:
    """Block nodes; ``Difficulty`` holds the raw compact bits, ``Time`` reads
    like ``Mon Jan 01 00:00:00 UTC 2018``."""
    props = F.create_map(
        F.lit("PreviousBlockHash"), F.col("prev_hash"),
        F.lit("Nonce"), _text(F.col("nonce")),
        F.lit("Difficulty"), _text(F.col("bits")),
        F.lit("Version"), _text(F.col("version")),
        F.lit("Time"), C.utc_text(F.col("time_s"), "java"),
        F.lit("MerkleRoot"), F.col("merkle_root"),
    )
    return blocks.select(
        F.col("block_hash").alias("id"), F.lit("block").alias("label"), _no_graphs().alias("graph"), props.alias("props")
    )


def compact_tx_nodes(txs: DataFrame) -> DataFrame:
    """Transaction nodes with coinbase and time-lock flags, an empty memo and
    the version, all as text."""
    props = F.create_map(
        F.lit("isCoinBase"), _text(F.col("is_coinbase")),
        F.lit("isTimeLocked"), _text(C.is_time_locked(F.col("lock_time"), F.col("inputs"))),
        F.lit("memo"), F.lit(None).cast("string"),
        F.lit("version"), _text(F.col("version")),
    )
    return txs.select(
        F.col("txid").alias("id"), F.lit("transaction").alias("label"), _no_graphs().alias("graph"), props.alias("props")
    )

"""Explicit schemas of the tables the jobs read and produce."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs ---------------------------------------------------------------

BLOCK_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

HEX_LINES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("value", T.StringType())]
)

# Framing ------------------------------------------------------------------

FRAMES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("frame_index", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

FILE_RESULTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("n_frames", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("length", T.LongType()),
    ]
)

# Decoded blocks -----------------------------------------------------------

INPUT = T.StructType(
    [
        T.StructField("prev_txid", T.StringType()),
        T.StructField("prev_index", T.LongType()),
        T.StructField("script", T.BinaryType()),
        T.StructField("sequence", T.LongType()),
    ]
)

OUTPUT = T.StructType(
    [T.StructField("value", T.LongType()), T.StructField("script", T.BinaryType())]
)

TX = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("has_witness", T.BooleanType()),
        T.StructField("lock_time", T.LongType()),
        T.StructField("total_out", T.LongType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("inputs", T.ArrayType(INPUT)),
        T.StructField("outputs", T.ArrayType(OUTPUT)),
    ]
)

# One row per input line or frame: ``seq`` tells occurrences apart (a line
# id for shard lines, the frame index for frames); ``error`` is null for a
# good block, and ``bad_value`` keeps the hex line exactly as read when the
# line is bad.  ``merkle_root`` is what the header says and ``computed_root``
# what the transactions give.
DECODED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("bad_value", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("prev_hash", T.StringType()),
        T.StructField("merkle_root", T.StringType()),
        T.StructField("computed_root", T.StringType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("bits", T.LongType()),
        T.StructField("nonce", T.LongType()),
        T.StructField("txs", T.ArrayType(TX)),
    ]
)

COMPACT_NODE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("graph", T.ArrayType(T.StringType())),
        T.StructField("props", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Block-level view of the same decoding: header fields and per-block counts,
# without the nested transactions, for questions about blocks only.
# ``total_out`` is null when the block's sum leaves the signed 64-bit range;
# the coinbase fields are null when the first transaction is not a coinbase.
SUMMARY = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("bad_value", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("prev_hash", T.StringType()),
        T.StructField("merkle_root", T.StringType()),
        T.StructField("computed_root", T.StringType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("bits", T.LongType()),
        T.StructField("nonce", T.LongType()),
        T.StructField("n_tx", T.IntegerType()),
        T.StructField("n_outputs", T.LongType()),
        T.StructField("n_witness", T.LongType()),
        T.StructField("total_out", T.LongType()),
        T.StructField("coinbase_txid", T.StringType()),
        T.StructField("coinbase_reward", T.LongType()),
        T.StructField("coinbase_n_outputs", T.IntegerType()),
    ]
)

"""Queries over framing, decoding and flattening.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import decode, flatten, framing
from chainloom.plans import inputs
from chainloom.sources import block_files as bf
from chainloom.sources import shards, tables


def scan_block_files(spark: SparkSession, folder: str, name_glob: str | None = None) -> DataFrame:
    """Every block store file whole: path, modification time, length, content."""
    return bf.filter_block_files(tables.block_files(spark, folder), name_glob)


def scan_hex_shards(spark: SparkSession, folder: str, prefix: str = shards.DEFAULT_PREFIX) -> DataFrame:
    """Lines of the ``.gz`` shard objects under ``prefix``, empty lines dropped."""
    return inputs.selected_lines(spark, folder, prefix)


def split_block_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Framed payloads of every cleanly framed block file: path, frame_index, offset, payload."""
    return inputs.file_frames(spark, folder)


def route_file_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per block file: whether it frames cleanly, its frame count, and why not."""
    return framing.route_file_results(tables.block_files(spark, folder)).select(
        "path", "ok", "n_frames", "error"
    )


def encode_block_hex(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame payload of a succeeding file as one lowercase hex line."""
    return framing.encode_block_hex(inputs.file_frames(spark, folder))


def decode_block_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields and block hash of every shard line holding a header, JVM-side only."""
    return decode.decode_block_headers(inputs.selected_lines(spark, folder))


def quarantine_bad_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The bad-block log: selected shard lines that do not decode, with shard and reason."""
    return decode.quarantine_bad_blocks(inputs.summaries(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: lines decoded into blocks and lines set aside.

    A per-line flag aggregated by path; the partial aggregation runs before
    the shuffle, so a hot shard costs one row per task, not one per line.
    """
    return ingest_counts(inputs.summaries(spark, folder))


def decode_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Every selected shard line that decodes into a block, with header fields and transactions."""
    return inputs.blocks(spark, folder).drop("computed_root")


def verify_merkle_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each decoded block holds the transactions that its header commits to.

    The root is computed while decoding, from the transactions as stored; a
    block that was altered or damaged after it was made does not match.
    """
    return decode.verify_merkle_roots(inputs.block_summaries(spark, folder))


def ingest_counts(decoded: DataFrame) -> DataFrame:
    """Per path, decoded (``n_ok``) and failed (``n_failed``) rows of a decoded table."""
    ok = F.col("error").isNull()
    return decoded.groupBy("path").agg(
        F.count_if(ok).alias("n_ok"), F.count_if(~ok).alias("n_failed")
    )


def explode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction per block occurrence, with its position and coinbase flag."""
    return inputs.transactions(spark, folder).select(
        "path", "block_hash", "tx_index", "txid", "version", "has_witness", "lock_time", "is_coinbase"
    )


def explode_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per input of every non-coinbase transaction occurrence."""
    return flatten.explode_inputs(inputs.transactions(spark, folder)).select(
        "path", "block_hash", "txid", "input_index", "prev_txid", "prev_index", "script", "sequence"
    )


def explode_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per output of every transaction occurrence, coinbase included."""
    return flatten.explode_outputs(inputs.transactions(spark, folder)).select(
        "path", "block_hash", "txid", "output_index", "value", "script"
    )


def block_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Each block occurrence's compact bits and the difficulty they encode."""
    return flatten.with_difficulty(inputs.blocks(spark, folder)).select(
        "path", "block_hash", "bits", "difficulty"
    )


def tx_coinbase_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Coinbase flag of each transaction, with its input script's length and hex for coinbases."""
    return flatten.with_coinbase_fields(inputs.transactions(spark, folder)).select(
        "path", "block_hash", "txid", "is_coinbase", "script_length", "script"
    )


def tx_lock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's lock time as height or UTC date text, and whether it is time-locked."""
    return flatten.with_lock_times(inputs.transactions(spark, folder)).select(
        "path", "block_hash", "txid", "lock_time", "lock_time_text", "is_time_locked"
    )


def tx_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Input count, output count and satoshis out of each transaction occurrence."""
    return flatten.with_tx_totals(inputs.transactions(spark, folder)).select(
        "path", "block_hash", "txid", "n_inputs", "n_outputs", "total_out"
    )


def _outputs(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.explode_outputs(inputs.transactions(spark, folder))


def classify_output_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each output's script type: p2pkh, p2pk or other."""
    return flatten.classify_output_scripts(_outputs(spark, folder)).select(
        "path", "block_hash", "txid", "output_index", "script_type"
    )


def derive_p2pk_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Pay-to-key outputs with their key and its legacy address."""
    return (
        flatten.with_addresses(_outputs(spark, folder))
        .filter(F.col("script_type") == "p2pk")
        .select("path", "block_hash", "txid", "output_index", "public_key", "address")
    )


def derive_p2pkh_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Pay-to-key-hash outputs with the legacy address of the embedded hash."""
    return (
        flatten.with_addresses(_outputs(spark, folder))
        .filter(F.col("script_type") == "p2pkh")
        .select("path", "block_hash", "txid", "output_index", "address")
    )


def derive_input_signers(spark: SparkSession, folder: str) -> DataFrame:
    """Each input's signer key hash and address, inferred from its script alone."""
    return flatten.with_signers(flatten.explode_inputs(inputs.transactions(spark, folder))).select(
        "path", "block_hash", "txid", "input_index", "signed_by", "signed_by_address"
    )


def disassemble_output_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each output script as assembly text, with its length in bytes."""
    return flatten.with_assembly(_outputs(spark, folder)).select(
        "path", "block_hash", "txid", "output_index", "script_asm", "script_length"
    )


def block_tx_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and satoshis per distinct block found in the block files.

    Frames of cleanly framed files are decoded to block level (counts taken
    while decoding); a block met several times (copies, backups) counts
    once, through a partially aggregated group by hash.
    """
    good = decode.good_blocks(decode.summarize_frames(inputs.file_frames(spark, folder)))
    return good.groupBy("block_hash").agg(F.max("n_tx").alias("n_tx"), F.max("total_out").alias("total_out"))


def block_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per block file: outcome, frames, decodable, empty and bad payloads,
    and bytes left after the last frame."""
    return framing.block_file_report(tables.block_files(spark, folder))

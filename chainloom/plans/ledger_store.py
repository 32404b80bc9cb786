"""The decoded chain as stored tables, for analysis that need not decode it again.

A ledger is a folder with the tables ``blocks``, ``transactions``, ``inputs``
and ``outputs``, partitioned by the UTC month of block time, and ``rejected``,
the log of blocks whose transactions are not those their header commits to.
Every run writes tables of its own and then names them the current ones, so a
rerun replaces the ledger at once: readers see the old tables or the new ones,
and a run that fails changes nothing.  Replaced tables stay in ``runs`` until
their owner removes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import columns as C
from chainloom.operators import chain, decode, flatten
from chainloom.session import materialize, new_work_path
from chainloom.sources import shards, tables

#: Columns of each table; all have ``month`` besides.
TABLES = {
    "blocks": "block_hash string, version int, prev_hash string, merkle_root string, time timestamp, bits bigint, "
    "nonce bigint, height bigint, on_main boolean",
    "transactions": "block_hash string, tx_index int, txid string, version bigint, has_witness boolean, lock_time bigint, "
    "is_coinbase boolean",
    "inputs": "block_hash string, txid string, input_index int, prev_txid string, prev_index bigint, script binary, "
    "sequence bigint",
    "outputs": "block_hash string, txid string, output_index int, value bigint, script binary",
    "rejected": "path string, block_hash string",
}


def write_ledger(lines: DataFrame, root: str, prefix: str = shards.DEFAULT_PREFIX) -> None:
    """Decode the selected shard lines and make them the ledger in ``root``.

    Each block is stored once, however many lines hold it; blocks off the main
    chain are kept.  A copy whose transactions do not match its header is
    rejected, whatever its other copies hold.
    """
    spark = lines.sparkSession
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{root}/runs/{run}"
    decoded = materialize(decode.good_blocks(decode.decode_lines(shards.scan_hex_shards(lines, prefix))))
    sound = F.coalesce(F.col("computed_root") == F.col("merkle_root"), F.lit(False))
    decoded.filter(~sound).select("path", "block_hash").write.parquet(f"{folder}/rejected")

    # One line for each block, with its place in the chain; written out, so that Spark knows its size in the join.
    lines_used = decoded.filter(sound).groupBy("block_hash").agg(F.min("seq").alias("seq"))
    places = chain.main_chain(chain.distinct_blocks(decoded))
    lines_used.join(places, "block_hash").select("seq", "height", "on_main").write.parquet(f"{folder}/lines")
    blocks = decoded.join(spark.read.parquet(f"{folder}/lines"), "seq")
    txs = flatten.explode_transactions(blocks)
    rows = {
        "blocks": blocks, "transactions": txs, "inputs": flatten.explode_inputs(txs), "outputs": flatten.explode_outputs(txs)
    }
    month = F.trunc(C.utc_date(F.col("time_s")), "month").alias("month")
    for name, table in rows.items():
        columns = [column.split()[0] for column in TABLES[name].split(", ")]
        table.select(*columns, month).hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/{name}")
    current = spark.createDataFrame([(run, datetime.now(timezone.utc).timestamp())], "run string, since double")
    current.coalesce(1).write.mode("append").json(f"{root}/current")


def read_ledger(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the current ledger; filters on ``month`` choose the folders that are read."""
    runs = spark.read.schema("run string, since double").json(f"{root}/current")
    run = runs.agg(F.max_by("run", F.struct("since", "run"))).first()[0]
    month = "" if table == "rejected" else ", month date"
    return spark.read.schema(TABLES[table] + month).parquet(f"{root}/runs/{run}/{table}")


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table of the current ledger by month, and how many of them belong to main-chain blocks."""
    on_main = read_ledger(spark, root, "blocks").filter("on_main").select("month", "block_hash", F.lit(1).alias("main"))
    counts = []
    for name in ("blocks", "transactions", "inputs", "outputs"):
        per_block = read_ledger(spark, root, name).groupBy("month", "block_hash").agg(F.count("*").alias("n"))
        counts.append(
            per_block.join(on_main, ["month", "block_hash"], "left")
            .groupBy(F.lit(name).alias("table_name"), "month")
            .agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("main") == 1, F.col("n")).otherwise(0)).alias("n_main"))
        )
    return reduce(DataFrame.unionByName, counts)


def build_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store the chain's blocks, transactions, inputs and outputs as tables, and count what they hold."""
    root = new_work_path(spark, "ledger")
    write_ledger(tables.hex_shard_lines(spark, folder), root)
    return count_rows(spark, root)

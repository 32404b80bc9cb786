"""Streaming jobs over arriving shards.

Inputs are streaming DataFrames of shard lines (``path``, ``value``) in
which every micro-batch carries whole shards; a large shard may come in
several files of it.  :func:`read_shard_stream` makes one from a folder of
gzip text shards, a file each.

Exactly-once output comes from idempotent writes: each micro-batch writes
partitions that only it owns (its shards, or its batch id) with dynamic
partition overwrite, and Spark commits the batch's source offsets and state
only after the write.  A batch that is interrupted after writing and replayed
rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainloom.operators import decode, flatten, graph, ledger
from chainloom.plans.decoding import ingest_counts
from chainloom.plans.jobs import replace_shards
from chainloom.sources import shards, sinks


#: Wide enough for any sum of 64-bit values, so that partial sums never overflow.
TOTAL = "decimal(38,0)"


def read_shard_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Stream the lines of gzip text shards arriving under ``source``.

    ``path`` is the shard's name relative to ``source``.  Lines are split on
    ``\\n`` only, so a carriage return stays part of its line, as in the
    batch reader.  Only finished files should be placed in ``source``: a
    file is read once, when first seen.
    """
    root = re.sub(r"^[a-z]+:/+", "/", source.rstrip("/"))
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source)
    )
    name = F.regexp_extract(F.col("_metadata.file_path"), re.escape(root) + "/(.*)$", 1)
    return lines.select(name.alias("path"), "value")


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_graph(
    lines: DataFrame,
    output: str,
    bad_blocks: str,
    checkpoint: str,
    prefix: str = shards.DEFAULT_PREFIX,
    graph_name: str = graph.GRAPH_NAME,
    available_now: bool = True,
) -> StreamingQuery:
    """Convert arriving shards to JSON graph elements by label.

    Output folders are ``label=<label>/shard=<name>``; a shard processed
    again (a replayed batch, a re-sent file) replaces its own partitions.
    Bad lines go to the bad-block log, partitioned by shard the same way.
    """
    selected = shards.scan_hex_shards(lines, prefix)

    def convert(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_lines(batch).persist()
        try:
            bad = decoded.filter(F.col("error").isNotNull()).select(
                "path", F.col("bad_value").alias("value"), "error", F.col("path").alias("shard")
            )
            done = decoded.select(F.col("path").alias("shard")).distinct()
            sinks.replace_bad_blocks(bad, bad_blocks, done)
            replace_shards(decode.good_blocks(decoded), output, done, graph_name)
        finally:
            decoded.unpersist()

    writer = selected.writeStream.foreachBatch(convert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing it."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stream_ingest_report(
    lines: DataFrame, output: str, checkpoint: str, prefix: str = shards.DEFAULT_PREFIX,
    available_now: bool = True,
) -> StreamingQuery:
    """Running good and failed line counts per shard.

    A stateful streaming aggregation keeps the counts in the checkpointed
    state store; each micro-batch appends the rows it changed, tagged with
    its batch id.  :func:`read_ingest_report` takes the latest row per shard.
    """
    decoded = decode.summarize_lines(shards.scan_hex_shards(lines, prefix), occurrence_ids=False)
    counts = ingest_counts(decoded)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_batch(df, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_ingest_report(spark: SparkSession, output: str) -> DataFrame:
    """Current per-shard counts: the latest row of each shard."""
    rows = spark.read.parquet(output)
    latest = F.max_by(F.struct("n_ok", "n_failed"), F.col("batch_id"))
    return rows.groupBy("path").agg(latest.alias("r")).select("path", "r.n_ok", "r.n_failed")


def stream_block_summary(
    lines: DataFrame, output: str, checkpoint: str, prefix: str = shards.DEFAULT_PREFIX,
    available_now: bool = True,
) -> StreamingQuery:
    """Transactions and satoshis per distinct block over arriving shards.

    Streaming deduplication on the block hash keeps every hash seen in the
    state store, so a block arriving again, in the same or a later shard,
    adds nothing.
    """
    decoded = decode.summarize_lines(shards.scan_hex_shards(lines, prefix), occurrence_ids=False)
    blocks = decode.good_blocks(decoded).select("block_hash", "n_tx", "total_out")
    writer = (
        blocks.dropDuplicates(["block_hash"])
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: _write_batch(df, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_block_summary(spark: SparkSession, output: str) -> DataFrame:
    """Every block the stream has seen, once."""
    return spark.read.parquet(output).select("block_hash", "n_tx", "total_out")


def stream_address_balances(
    lines: DataFrame, state: str, checkpoint: str, prefix: str = shards.DEFAULT_PREFIX,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep address balances current while shards arrive in any order.

    The state store remembers, by outpoint, every output and every spend
    seen, so repeated blocks add nothing.  A spend is joined with its output
    whichever comes first.  Each batch adds its changes per address as one
    partition of ``state``; it looks up only the outpoints that it names and
    reads nothing that earlier batches wrote.  Current balances are the sum of
    the changes (:func:`read_address_balances`).
    """
    keys = ["txid", "output_index"]
    txs = flatten.explode_transactions(decode.good_blocks(decode.decode_lines(shards.scan_hex_shards(lines, prefix), occurrence_ids=False)))
    paid = (
        flatten.with_addresses(flatten.explode_outputs(txs))
        .filter(flatten.has_address())
        .select("txid", F.col("output_index").cast("long").alias("output_index"), "address", "value")
        .dropDuplicates(keys)
    )
    spent = (
        flatten.explode_inputs(txs)
        .select(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"))
        .dropDuplicates(keys)
    )
    changes = paid.select("address", "value", F.lit(False).alias("spends")).unionByName(
        paid.join(spent, keys).select("address", "value", F.lit(True).alias("spends"))
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        spends, value = F.col("spends"), F.col("value").cast(TOTAL)
        per_address = batch.groupBy("address").agg(
            F.count_if(~spends).alias("n_received"),
            F.sum(F.when(spends, 0).otherwise(value)).alias("received"),
            F.count_if(spends).alias("n_spent"),
            F.sum(F.when(spends, value).otherwise(0)).alias("spent"),
        )
        _write_batch(per_address, state, batch_id)

    writer = changes.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_address_balances(spark: SparkSession, state: str) -> DataFrame:
    """Current balances: the sum of all per-batch changes."""
    deltas = spark.read.parquet(state)
    return (
        deltas.groupBy("address")
        .agg(
            F.sum("n_received").alias("n_received"),
            ledger.satoshis("received").alias("received"),
            F.sum("n_spent").alias("n_spent"),
            ledger.satoshis("spent").alias("spent"),
        )
        .withColumn("balance", F.try_subtract(F.col("received"), F.col("spent")))
    )

"""Chain structure of decoded blocks: repeats, parents, heights, main chain.

Heights follow parent links, which is a graph walk; it runs as pointer
jumping (each round replaces a block's ancestor pointer by that ancestor's
pointer, doubling the distance covered), so a chain of height H needs about
log2(H) shuffle joins rather than H.  Each round is checkpointed to the
shared folder to keep the lineage short and the job restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from chainloom.functions import columns as C
from chainloom.operators import flatten
from chainloom.session import materialize


_STATS = ["path", "seq", "block_hash", "prev_hash", "time", "time_s", "n_tx", "n_outputs", "total_out", "n_witness"]


def block_stats(blocks: DataFrame) -> DataFrame:
    """Per block occurrence: header fields and folded transaction counts.

    Takes decoded blocks (nested transactions) or block summaries (counts
    already taken while decoding).  ``total_out`` folds with ``try_add`` so
    an absurd block total becomes null instead of failing the job under ANSI
    arithmetic.
    """
    if "txs" not in blocks.columns:
        return blocks.select(*_STATS)
    return blocks.select(
        "path",
        "seq",
        "block_hash",
        "prev_hash",
        "time",
        "time_s",
        F.size("txs").alias("n_tx"),
        F.aggregate("txs", F.lit(0), lambda acc, t: acc + F.size(t["outputs"])).cast("long").alias("n_outputs"),
        F.aggregate("txs", F.lit(0).cast("long"), lambda acc, t: F.try_add(acc, t["total_out"])).alias("total_out"),
        F.size(F.filter("txs", lambda t: t["has_witness"])).cast("long").alias("n_witness"),
    )


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash.

    The hash covers the header, so header fields agree between copies;
    counts are taken as the largest over copies.  Partial aggregation folds
    repeated copies before the shuffle, so a block repeated a million times
    costs one row per task.
    """
    return (
        block_stats(blocks)
        .groupBy("block_hash")
        .agg(
            F.first("prev_hash").alias("prev_hash"),
            F.min("time_s").alias("time_s"),
            F.max("n_tx").alias("n_tx"),
            F.max("n_outputs").alias("n_outputs"),
            F.max("total_out").alias("total_out"),
            F.max("n_witness").alias("n_witness"),
        )
        .withColumn("time", F.timestamp_seconds("time_s"))
    )


def repeated_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks on two or more good lines: line count and distinct shard count."""
    per_path = blocks.groupBy("block_hash", "path").agg(F.count("*").alias("n"))
    return (
        per_path.groupBy("block_hash")
        .agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_paths"))
        .filter(F.col("n_lines") >= 2)
    )


def orphan_blocks(distinct: DataFrame) -> DataFrame:
    """Blocks whose parent is not a decoded block (roots included)."""
    known = distinct.select(F.col("block_hash").alias("prev_hash"))
    return distinct.select("block_hash", "prev_hash").join(known, "prev_hash", "left_anti").select(
        "block_hash", "prev_hash"
    )


def block_intervals(distinct: DataFrame) -> DataFrame:
    """Seconds from each block's parent's time to its own, for decoded parents."""
    parent = distinct.select(F.col("block_hash").alias("prev_hash"), F.col("time_s").alias("parent_s"))
    return distinct.join(parent, "prev_hash").select(
        "block_hash", "prev_hash", (F.col("time_s") - F.col("parent_s")).alias("seconds")
    )


def daily_chain_stats(distinct: DataFrame) -> DataFrame:
    """Per UTC day of block time: blocks, transactions, outputs and satoshis out."""
    return (
        distinct.groupBy(C.utc_date(F.col("time_s")).alias("day"))
        .agg(
            F.count("*").alias("n_blocks"),
            F.sum("n_tx").cast("long").alias("n_tx"),
            F.sum("n_outputs").alias("n_outputs"),
            F.try_sum("total_out").alias("total_out"),
        )
    )


def segwit_adoption_monthly(distinct: DataFrame) -> DataFrame:
    """Per UTC month: transactions, those carrying witness data, and the share."""
    month = F.trunc(C.utc_date(F.col("time_s")), "month")
    return (
        distinct.filter(F.col("n_tx") > 0)
        .groupBy(month.alias("month"))
        .agg(F.sum("n_tx").cast("long").alias("n_tx"), F.sum("n_witness").alias("n_witness"))
        .withColumn("share", F.col("n_witness") / F.col("n_tx"))
    )


def coinbase_rewards(blocks: DataFrame) -> DataFrame:
    """Per distinct block: its leading coinbase transaction and what it pays.

    Takes decoded blocks or block summaries.
    """
    if "txs" not in blocks.columns:
        per_row = blocks.select(
            "block_hash",
            "coinbase_txid",
            F.col("coinbase_reward").alias("reward"),
            F.col("coinbase_n_outputs").alias("n_outputs"),
        )
    else:
        first = F.get(F.col("txs"), 0)
        is_cb = F.coalesce(C.is_coinbase(first["inputs"]), F.lit(False))
        per_row = blocks.select(
            "block_hash",
            F.when(is_cb, first["txid"]).alias("coinbase_txid"),
            F.when(is_cb, first["total_out"]).alias("reward"),
            F.when(is_cb, F.size(first["outputs"])).alias("n_outputs"),
        )
    return per_row.groupBy("block_hash").agg(
        F.max("coinbase_txid").alias("coinbase_txid"),
        F.max("reward").alias("reward"),
        F.max("n_outputs").alias("n_outputs"),
    )


def block_miners(blocks: DataFrame) -> DataFrame:
    """Per distinct block: parent, time, and the miner that its coinbase names.

    That is the first text of two or more printable characters between two
    slashes in the coinbase's input script, or else the address that the
    coinbase pays first, if any.
    """
    first = F.get("txs", 0)
    coinbase = F.when(C.is_coinbase(first["inputs"]), first)
    paid = F.filter(coinbase["outputs"], lambda o: C.script_type(o["script"]).isin("p2pk", "p2pkh"))
    per_block = blocks.groupBy("block_hash").agg(
        F.first("prev_hash").alias("prev_hash"),
        F.min("time_s").alias("time_s"),
        F.max_by(
            F.struct(F.get(coinbase["inputs"], 0)["script"].alias("mark"), F.get(paid, 0)["script"].alias("script")),
            coinbase["txid"],
        ).alias("c"),
    )
    # The script's bytes as characters of the same numbers.
    text = F.decode("c.mark", "ISO-8859-1")
    signed = F.nullif(F.regexp_extract(text, "/([ -.0-~]{2,})/", 1), F.lit(""))
    named = per_block.select("block_hash", "prev_hash", "time_s", signed.alias("signed"), "c.script")
    return flatten.with_addresses(named).select(
        "block_hash", "prev_hash", "time_s", F.coalesce("signed", "address").alias("miner")
    )


def miner_share_monthly(miners: DataFrame, main: DataFrame) -> DataFrame:
    """Per UTC month and miner, unknown ones together: main-chain blocks and their share of the month's."""
    month = F.trunc(C.utc_date(F.col("time_s")), "month").alias("month")
    counts = (
        miners.join(main.filter("on_main").select("block_hash"), "block_hash")
        .groupBy(month, "miner")
        .agg(F.count("*").alias("n_blocks"))
    )
    # One row per month and miner is left here, whatever the number of blocks.
    return counts.withColumn("share", F.col("n_blocks") / F.sum("n_blocks").over(Window.partitionBy("month")))


# --------------------------------------------------------------------------
# Heights and the main chain
# --------------------------------------------------------------------------


def _jump_state(distinct: DataFrame) -> DataFrame:
    """Initial pointers: a block points at its parent, a root at itself."""
    nodes = distinct.select("block_hash", "prev_hash")
    known = distinct.select(F.col("block_hash").alias("known"))
    root = F.col("known").isNull()
    return nodes.join(known, nodes["prev_hash"] == known["known"], "left").select(
        "block_hash",
        F.when(root, F.col("block_hash")).otherwise(F.col("prev_hash")).alias("anc"),
        F.when(root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        root.alias("done"),
    )


def _checkpoint_counting_active(state: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a round's state and count its unfinished blocks in the same job."""
    active = Observation()
    saved = materialize(state.observe(active, F.count_if(~F.col("done")).alias("n")))
    return saved, active.get["n"]


def heights_with_jumps(distinct: DataFrame, keep_jumps: bool = False) -> tuple[DataFrame, list[DataFrame]]:
    """Height and root of every distinct block, by pointer jumping.

    Returns ``(heights, jumps)``: heights has block_hash, height, root_hash;
    ``jumps[k]`` (when ``keep_jumps``) lists ``(block_hash, anc)`` pairs
    where anc is exactly 2^k blocks up, for every block at least that high.
    Only unfinished blocks take part in a round's join; those are exactly the
    blocks whose pointer spans 2^k, so the jump tables are the checkpointed
    round states themselves and cost nothing extra.
    """
    nodes = materialize(distinct.select("block_hash", "prev_hash"))
    state, n_active = _checkpoint_counting_active(_jump_state(nodes))
    jumps: list[DataFrame] = []
    while n_active:
        active = state.filter(~F.col("done"))
        if keep_jumps:
            jumps.append(active.select("block_hash", "anc"))
        look = state.select(
            F.col("block_hash").alias("anc"),
            F.col("anc").alias("next_anc"),
            F.col("dist").alias("next_dist"),
            F.col("done").alias("next_done"),
        )
        stepped = active.join(look, "anc").select(
            "block_hash",
            F.col("next_anc").alias("anc"),
            (F.col("dist") + F.col("next_dist")).alias("dist"),
            F.col("next_done").alias("done"),
        )
        state, n_active = _checkpoint_counting_active(state.filter(F.col("done")).unionByName(stepped))
    heights = state.select("block_hash", F.col("dist").alias("height"), F.col("anc").alias("root_hash"))
    return heights, jumps


def block_heights(distinct: DataFrame) -> DataFrame:
    """Height and root of every distinct block."""
    return heights_with_jumps(distinct)[0]


def main_chain(distinct: DataFrame) -> DataFrame:
    """Mark the blocks on the path from each root to its tip.

    The tip is the highest descendant of a root, ties to the smallest hash.
    The tip's ancestors are collected by doubling: a set covering distances
    below 2^k from the tip is extended through the 2^k jumps, so the whole
    path is found in log2(H) joins of at most H rows each.
    """
    heights, jumps = heights_with_jumps(distinct, keep_jumps=True)
    heights = materialize(heights)
    tips = heights.groupBy("root_hash").agg(
        F.min_by("block_hash", F.struct(-F.col("height"), F.col("block_hash"))).alias("block_hash")
    )
    path = materialize(tips.select("block_hash"))
    for jump in jumps:
        reached = path.join(jump, "block_hash").select(F.col("anc").alias("block_hash"))
        path = materialize(path.unionByName(reached).distinct())
    on_main = path.select("block_hash", F.lit(True).alias("on_main"))
    return heights.join(on_main, "block_hash", "left").select(
        "block_hash", "root_hash", "height", F.coalesce(F.col("on_main"), F.lit(False)).alias("on_main")
    )


def stale_blocks(chain: DataFrame) -> DataFrame:
    """Off-main blocks with the on-main block of the same root and height."""
    main = chain.filter(F.col("on_main")).select(
        "root_hash", "height", F.col("block_hash").alias("main_hash")
    )
    return (
        chain.filter(~F.col("on_main"))
        .join(main, ["root_hash", "height"], "left")
        .select("block_hash", "height", "main_hash")
    )


def block_confirmations(main: DataFrame) -> DataFrame:
    """Each block's depth below the tip of its root's main chain, and its confirmations.

    Blocks off the main chain have a depth but no confirmations.
    """
    # Written out first, so that Spark can split the join: nearly all blocks share one root.
    tips = materialize(main.filter("on_main").groupBy("root_hash").agg(F.max("height").alias("tip")))
    depth = F.col("tip") - F.col("height")
    return main.join(tips, "root_hash").select(
        "block_hash", "root_hash", "height", "on_main", depth.alias("depth"),
        F.when(F.col("on_main"), depth + 1).otherwise(0).alias("confirmations"),
    )

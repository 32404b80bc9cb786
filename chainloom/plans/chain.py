"""Queries on the chain structure of decoded shard lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import chain, flatten, validation
from chainloom.plans import inputs
from chainloom.session import materialize


def _distinct(spark: SparkSession, folder: str) -> DataFrame:
    return chain.distinct_blocks(inputs.block_summaries(spark, folder))


def repeated_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks found on two or more good lines, with line and shard counts."""
    return chain.repeated_blocks(inputs.block_summaries(spark, folder))


def orphan_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct blocks whose parent is not a decoded block."""
    # Both sides of the anti join read the distinct blocks: decode them once.
    return chain.orphan_blocks(materialize(_distinct(spark, folder)))


def block_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Height and root of every distinct block, following parent links."""
    return chain.block_heights(_distinct(spark, folder))


def main_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distinct block lies on its root's chain to the highest tip."""
    return chain.main_chain(_distinct(spark, folder))


def block_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of every distinct block below its root's tip, and its confirmations."""
    return chain.block_confirmations(materialize(chain.main_chain(_distinct(spark, folder))))


def stale_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks off the main chain, with the main-chain block at their height."""
    return chain.stale_blocks(chain.main_chain(_distinct(spark, folder)))


def block_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between each block's time and its decoded parent's."""
    # Child and parent sides read the distinct blocks: decode them once.
    return chain.block_intervals(materialize(_distinct(spark, folder)))


def daily_chain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: blocks, transactions, outputs and satoshis out."""
    return chain.daily_chain_stats(_distinct(spark, folder))


def coinbase_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct block: its leading coinbase transaction and what it pays."""
    return chain.coinbase_rewards(inputs.block_summaries(spark, folder))


def segwit_adoption_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: transactions, those with witness data, and their share."""
    return chain.segwit_adoption_monthly(_distinct(spark, folder))


def miner_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and miner: main-chain blocks, and their share of the month's."""
    blocks = materialize(chain.block_miners(inputs.blocks(spark, folder)))
    return chain.miner_share_monthly(blocks, chain.main_chain(blocks.select("block_hash", "prev_hash")))


def validate_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Main-chain blocks that break a rule together with earlier ones: the rule and the number of cases."""
    decoded = inputs.blocks(spark, folder, materialize=True)
    places = chain.main_chain(chain.distinct_blocks(decoded)).filter("on_main").drop("on_main")
    # One line for each block; a copy that was altered doesn't count.
    used = decoded.filter("computed_root = merkle_root").groupBy("block_hash").agg(F.min("seq").alias("seq"))
    placed = materialize(used.join(places, "block_hash").select("seq", "root_hash", "height"))
    blocks = decoded.select("seq", "block_hash", "time_s").join(placed, "seq")
    return validation.broken_rules(blocks, flatten.explode_transactions(decoded).join(placed, "seq"))

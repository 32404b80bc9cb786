"""Wallets, the groups of addresses that sign together, and the payments between them.

A wallet is named by its smallest address.  An address that was paid but never
signed is a wallet of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.ledger import satoshis


def members(clusters: DataFrame, balances: DataFrame) -> DataFrame:
    """Every address that signed or was paid, with its ``wallet`` and its ``balance`` (null if never paid)."""
    return balances.select("address", "balance").join(clusters.select("address", "cluster"), "address", "full").select(
        "address", F.coalesce("cluster", "address").alias("wallet"), "balance"
    )


def wallets(members_df: DataFrame) -> DataFrame:
    """One row per wallet: its name, how many addresses it has and what they hold together."""
    held = F.when(F.count("balance") > 0, satoshis("balance")).otherwise(0)
    return members_df.groupBy(F.col("wallet").alias("name")).agg(F.count("*").alias("n_addresses"), held.alias("balance"))


def payments(signed: DataFrame, paid: DataFrame, members_df: DataFrame) -> DataFrame:
    """Who pays whom: transactions, satoshis, first and last time per pair of wallets.

    ``signed`` has the known signers of each transaction, which all belong to
    one wallet, and ``paid`` the outpoints with an address.  What returns to
    the payer is left out.  A wallet paid by most transactions is folded per
    transaction first and then, partially in each task, per pair.
    """
    wallet_of = members_df.select("address", "wallet")
    payers = (
        signed.groupBy("txid")
        .agg(F.min("signed_by_address").alias("address"))
        .join(wallet_of, "address")
        .select("txid", F.col("wallet").alias("payer"))
    )
    per_tx = (
        paid.join(wallet_of, "address")
        .groupBy("txid", F.col("wallet").alias("payee"))
        .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"), F.min("time_s").alias("time_s"))
    )
    return (
        payers.join(per_tx, "txid")
        .filter(F.col("payer") != F.col("payee"))
        .groupBy("payer", "payee")
        .agg(
            F.count("*").alias("n_tx"),
            satoshis("value").alias("value"),
            F.timestamp_seconds(F.min("time_s")).alias("first_time"),
            F.timestamp_seconds(F.max("time_s")).alias("last_time"),
        )
    )

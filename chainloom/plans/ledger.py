"""Ledger queries: outpoints, spends, funding, fees, balances and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import flatten, history, ledger, tracing, wallets
from chainloom.plans import inputs
from chainloom.session import materialize, new_work_path


def _txs(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.transactions(spark, folder, materialize=True)


def _outpoints(txs: DataFrame, paid_only: bool = False) -> DataFrame:
    return ledger.outpoints(flatten.explode_outputs(txs), paid_only)


def _spends(txs: DataFrame) -> DataFrame:
    return ledger.spends(flatten.explode_inputs(txs))


def distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct paid address, a key when known, and its outpoint count."""
    return ledger.distinct_addresses(_outpoints(inputs.transactions(spark, folder), paid_only=True))


def input_funding(spark: SparkSession, folder: str) -> DataFrame:
    """For each input, the outpoint it spends and that outpoint's value and address."""
    txs = _txs(spark, folder)
    return ledger.input_funding(_spends(txs), _outpoints(txs))


def tx_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Fee of each transaction whose spent outputs are all known."""
    txs = _txs(spark, folder)
    return ledger.tx_fees(ledger.input_funding(_spends(txs), _outpoints(txs)), txs)


def unspent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Outpoints no decoded input spends."""
    txs = _txs(spark, folder)
    return ledger.unspent_outputs(_outpoints(txs), _spends(txs))


def address_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per address: received, spent and remaining satoshis."""
    txs = _txs(spark, folder)
    return ledger.address_balances(_outpoints(txs, paid_only=True), _spends(txs))


def top_addresses_by_received(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 addresses that received the most."""
    return ledger.top_addresses_by_received(address_balances(spark, folder))


def double_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Outpoints spent by two or more distinct transactions, with the spenders."""
    return ledger.double_spends(_spends(inputs.transactions(spark, folder)))


def dangling_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Spent outpoints missing from the decoded outputs, with their spender counts."""
    txs = _txs(spark, folder)
    return ledger.dangling_spends(_spends(txs), _outpoints(txs))


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Signer addresses grouped into clusters of co-signing addresses."""
    signed = flatten.with_signers(flatten.explode_inputs(inputs.transactions(spark, folder)))
    return ledger.address_clusters(signed)


def address_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last block time each address was paid, and in how many blocks."""
    outputs = flatten.with_addresses(flatten.explode_outputs(inputs.transactions(spark, folder)))
    return ledger.address_first_last_seen(outputs)


def script_type_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and script type: outputs created and satoshis they carry."""
    return ledger.script_type_monthly(_outpoints(inputs.transactions(spark, folder)))


def approx_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct paid addresses."""
    outputs = flatten.classify_output_scripts(flatten.explode_outputs(inputs.transactions(spark, folder)))
    return ledger.approx_distinct_addresses(flatten.with_addresses(outputs.filter(flatten.has_address())))


def approx_output_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of outpoint values."""
    return ledger.approx_output_value_quantiles(_outpoints(inputs.transactions(spark, folder)))


def heavy_hitter_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses paid by at least one percent of address-bearing outpoints."""
    return ledger.heavy_hitter_addresses(_outpoints(inputs.transactions(spark, folder), paid_only=True))


def address_payment_links(spark: SparkSession, folder: str) -> DataFrame:
    """Signer addresses paying output addresses: transactions and satoshis per pair."""
    txs = _txs(spark, folder)
    signed = flatten.with_signers(flatten.explode_inputs(txs))
    return ledger.address_payment_links(signed, _outpoints(txs, paid_only=True))


def unspent_age_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """At each month's end: unspent outputs and satoshis by whole years of age."""
    txs = _txs(spark, folder)
    lifetimes = history.output_lifetimes(flatten.explode_outputs(txs), flatten.explode_inputs(txs))
    return history.unspent_age_monthly(lifetimes, txs)


def fee_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: exact quantiles of the fee per byte of transactions whose inputs are all found."""
    txs = _txs(spark, folder)
    fees = ledger.tx_fees(ledger.input_funding(_spends(txs), _outpoints(txs)), txs)
    return history.fee_rate_daily(fees, txs)


def address_tx_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per address: the transactions that paid it or spent from it, with time and signed amount."""
    txs = _txs(spark, folder)
    return history.address_tx_history(_outpoints(txs), _spends(txs), txs)


def trace_funds(spark: SparkSession, folder: str, seeds: DataFrame | None = None) -> DataFrame:
    """Every transaction that coins from the seed transactions reach, in how few steps, and what lies unspent there.

    ``seeds`` has a column ``txid``; by default these are all transactions
    that spend an output which another one spends too.
    """
    txs = _txs(spark, folder)
    spends = _spends(txs)
    if seeds is None:
        seeds = ledger.double_spends(spends).select(F.explode("spenders").alias("txid"))
    return tracing.trace_funds(txs, spends, ledger.unspent_outputs(_outpoints(txs), spends), seeds)


def build_wallet_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of wallets (addresses that sign together) and one of payments between them; return the payments."""
    txs = _txs(spark, folder)
    signed = flatten.with_signers(flatten.explode_inputs(txs)).select("txid", "signed_by_address")
    signed = materialize(signed.filter(F.col("signed_by_address").isNotNull()))
    paid = materialize(_outpoints(txs, paid_only=True))
    members = materialize(wallets.members(ledger.address_clusters(signed), ledger.address_balances(paid, _spends(txs))))
    root = new_work_path(spark, "wallet_graph")
    wallets.wallets(members).write.parquet(f"{root}/wallets")
    wallets.payments(signed, paid, members).write.parquet(f"{root}/payments")
    return spark.read.parquet(f"{root}/payments")

"""Ledger views over decoded transactions: outpoints, spends, balances.

An *outpoint* is a distinct ``(txid, output_index)``; a *spend* a distinct
``(txid, input_index, prev_txid, prev_index)``.  Repeated blocks and
transactions are folded by these keys first (partial aggregation before the
shuffle), so every later join sees each output and each spend once.  Joins
between spends and outpoints are shuffle joins on the outpoint key, which is
close to unique; address-keyed aggregations are partially aggregated, so a
hot address costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions import columns as C
from chainloom.operators import flatten
from chainloom.operators.components import connected_components
from chainloom.session import materialize


def outpoints(outputs: DataFrame, paid_only: bool = False) -> DataFrame:
    """Distinct outpoints with value, script type, key, address and the time of
    the earliest block holding them.

    ``output_index`` is a long here, the type of a spend's ``prev_index``,
    and addresses are derived before the grouping (a Python step would drop
    the partitioning after it), so joins with spends reuse this table's
    shuffle instead of redoing it.  Copies of an output agree on every
    field, so any copy's value, type, key and address stand for all.  With
    ``paid_only``, outputs without an address are left out before the shuffle.
    """
    if paid_only:
        outputs = flatten.classify_output_scripts(outputs).filter(flatten.has_address())
    addressed = flatten.with_addresses(outputs)
    return addressed.groupBy("txid", F.col("output_index").cast("long").alias("output_index")).agg(
        F.first("value").alias("value"),
        F.first("script_type").alias("script_type"),
        F.first("public_key").alias("public_key"),
        F.first("address").alias("address"),
        F.min("time_s").alias("time_s"),
    )


def spends(inputs: DataFrame) -> DataFrame:
    """Distinct spends: which outpoint each input of each transaction spends.

    Partitioned by the spent outpoint, so the deduplication and every later
    join or grouping on the outpoint reuse one shuffle.
    """
    return inputs.select("txid", "input_index", "prev_txid", "prev_index").repartition(
        "prev_txid", "prev_index"
    ).distinct()


def _spent_keys(spends_df: DataFrame) -> DataFrame:
    return spends_df.select(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index")).distinct()


def input_funding(spends_df: DataFrame, outpoints_df: DataFrame) -> DataFrame:
    """Each spend with the outpoint it spends, when that outpoint is known."""
    funded = outpoints_df.select(
        F.col("txid").alias("prev_txid"),
        F.col("output_index").alias("prev_index"),
        "value",
        "address",
        F.lit(True).alias("found"),
    )
    return spends_df.join(funded, ["prev_txid", "prev_index"], "left").select(
        "txid",
        "input_index",
        "prev_txid",
        "prev_index",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "value",
        "address",
    )


def tx_fees(funding: DataFrame, txs: DataFrame) -> DataFrame:
    """Fee of each non-coinbase transaction whose every spent output is known."""
    per_tx = funding.groupBy("txid").agg(
        F.count_if(~F.col("found")).alias("missing"), F.try_sum("value").alias("input_value")
    )
    totals = txs.filter(~F.col("is_coinbase")).groupBy("txid").agg(F.first("total_out").alias("output_value"))
    return (
        per_tx.filter(F.col("missing") == 0)
        .join(totals, "txid")
        .select(
            "txid",
            "input_value",
            "output_value",
            F.try_subtract(F.col("input_value"), F.col("output_value")).alias("fee"),
        )
    )


def unspent_outputs(outpoints_df: DataFrame, spends_df: DataFrame) -> DataFrame:
    """Outpoints that no spend references."""
    return outpoints_df.join(_spent_keys(spends_df), ["txid", "output_index"], "left_anti").select(
        "txid", F.col("output_index").cast("int").alias("output_index"), "value", "address"
    )


def satoshis(value: Column | str) -> Column:
    """The sum of ``value``; null only if the total itself does not fit 64 bits."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast("decimal(38,0)")).try_cast("long")


def address_balances(outpoints_df: DataFrame, spends_df: DataFrame) -> DataFrame:
    """Per address: outpoints and satoshis received, the spent part, and the rest."""
    spent = _spent_keys(spends_df).withColumn("spent", F.lit(True))
    flagged = (
        outpoints_df.filter(flatten.has_address())
        .join(spent, ["txid", "output_index"], "left")
        .withColumn("spent", F.coalesce(F.col("spent"), F.lit(False)))
    )
    return flagged.groupBy("address").agg(
        F.count("*").alias("n_received"),
        satoshis("value").alias("received"),
        F.count_if("spent").alias("n_spent"),
        satoshis(F.when(F.col("spent"), F.col("value")).otherwise(0)).alias("spent"),
    ).withColumn("balance", F.try_subtract(F.col("received"), F.col("spent")))


def top_addresses_by_received(balances: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest receivers, ties by address; top-k per task, then merged."""
    top = balances.select("address", "received").orderBy(F.desc("received"), F.asc("address")).limit(k)
    w = Window.orderBy(F.desc("received"), F.asc("address"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "address", "received")


def double_spends(spends_df: DataFrame) -> DataFrame:
    """Outpoints spent by two or more distinct transactions, with the sorted spenders."""
    pairs = spends_df.select("prev_txid", "prev_index", "txid").distinct()
    return (
        pairs.groupBy("prev_txid", "prev_index")
        .agg(F.count("*").alias("n_spenders"), F.array_sort(F.collect_list("txid")).alias("spenders"))
        .filter(F.col("n_spenders") >= 2)
    )


def dangling_spends(spends_df: DataFrame, outpoints_df: DataFrame) -> DataFrame:
    """Spent outpoints missing from the outputs, with their distinct spenders."""
    known = outpoints_df.select(F.col("txid").alias("prev_txid"), F.col("output_index").alias("prev_index"))
    return (
        spends_df.join(known, ["prev_txid", "prev_index"], "left_anti")
        .select("prev_txid", "prev_index", "txid")
        .distinct()
        .groupBy("prev_txid", "prev_index")
        .agg(F.count("*").alias("n_spenders"))
    )


def distinct_addresses(outpoints_df: DataFrame) -> DataFrame:
    """Each distinct address, the smallest known key, and its outpoint count."""
    return (
        outpoints_df.filter(flatten.has_address())
        .groupBy("address")
        .agg(F.min("public_key").alias("public_key"), F.count("*").alias("n_outputs"))
    )


def address_first_last_seen(addressed_occurrences: DataFrame) -> DataFrame:
    """First and last payment time per address and the blocks paying it.

    Folded per (address, block) first, then per address: two partially
    aggregated shuffles and no row expansion for the distinct count; a hot
    address reaches the second shuffle as one row per task.
    """
    per_block = (
        addressed_occurrences.filter(flatten.has_address())
        .groupBy("address", "block_hash")
        .agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    )
    return per_block.groupBy("address").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("*").alias("n_blocks"),
    )


def script_type_monthly(outpoints_df: DataFrame) -> DataFrame:
    """Per UTC month of first appearance and script type: outputs and satoshis."""
    month = F.trunc(C.utc_date(F.col("time_s")), "month")
    return outpoints_df.groupBy(month.alias("month"), "script_type").agg(
        F.count("*").alias("n_outputs"), F.try_sum("value").alias("total_value")
    )


def approx_distinct_addresses(addressed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate over outputs, repeated or not; registers merge per
    task, so nothing grows with the data.  ``rsd`` 0.005 keeps three standard errors under 2%."""
    return addressed.filter(flatten.has_address()).agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("n_addresses")
    )


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_output_value_quantiles(outpoints_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketches merged across tasks; rank error 1/accuracy."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return outpoints_df.agg(
        F.percentile_approx("value", qs, accuracy).alias("values")
    ).select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("value")
    )


def heavy_hitter_addresses(outpoints_df: DataFrame, support: float = 0.01) -> DataFrame:
    """Addresses paid by at least ``support`` of all address-bearing outpoints.

    Counts per address are partially aggregated (a hot address is one row per
    task before the shuffle) and checkpointed, then compared with their sum,
    which Spark runs as a scalar subquery over the checkpoint, so the blocks
    are decoded once.  Shares are exact, and the cut sits at three
    quarters of ``support`` so both sides of the approximate band hold.
    """
    paid = outpoints_df.filter(flatten.has_address())
    counts = materialize(paid.groupBy("address").agg(F.count("*").alias("n")))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("address", (F.col("n") / total).alias("share")).filter(
        F.col("share") >= F.lit(support * 0.75)
    )


def address_payment_links(signed_inputs: DataFrame, outpoints_df: DataFrame) -> DataFrame:
    """Signer addresses paying output addresses, per distinct transaction.

    The pairs are what the question asks for; each transaction's payers and
    payees are folded to distinct rows first, both sides partitioned by txid
    once, so the folding and the pairing join share that shuffle.
    """
    payers = (
        signed_inputs.filter(F.col("signed_by_address").isNotNull())
        .select("txid", F.col("signed_by_address").alias("payer"))
        .repartition("txid")
        .distinct()
    )
    payees = (
        outpoints_df.filter(flatten.has_address())
        .select("txid", F.col("address").alias("payee"), "value")
        .repartition("txid")
        .groupBy("txid", "payee")
        .agg(F.try_sum("value").alias("value"))
    )
    return (
        payers.join(payees, "txid")
        .groupBy("payer", "payee")
        .agg(F.count("*").alias("n_tx"), F.try_sum("value").alias("value"))
    )


def address_clusters(signed_inputs: DataFrame) -> DataFrame:
    """Co-signing clusters of signer addresses.

    Signers are folded per transaction on one txid shuffle; each links to the
    smallest signer of its transaction (a window over that partitioning, no
    join and no pairs), and connected components join the transactions.
    """
    signers = materialize(
        signed_inputs.filter(F.col("signed_by_address").isNotNull())
        .select("txid", F.col("signed_by_address").alias("address"))
        .repartition("txid")
        .distinct()
    )
    per_tx = Window.partitionBy("txid")
    edges = signers.select(F.col("address").alias("u"), F.min("address").over(per_tx).alias("v"))
    nodes = signers.select(F.col("address").alias("node")).distinct()
    labelled = materialize(connected_components(nodes, edges))
    # Written out first, so that Spark can split the join of a very large cluster.
    sizes = materialize(labelled.groupBy("cluster").agg(F.count("*").alias("cluster_size")))
    return labelled.join(sizes, "cluster").select(F.col("node").alias("address"), "cluster", "cluster_size")

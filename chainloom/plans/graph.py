"""Queries over the property graph built from shard lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import flatten, graph
from chainloom.plans import inputs


def _outputs(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.explode_outputs(inputs.transactions(spark, folder))


def block_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One block vertex per decoded block occurrence, with its header properties."""
    return graph.block_vertices(inputs.blocks(spark, folder)).select(
        "id", "label", "prev_hash", "nonce", "difficulty", "version", "time", "merkle_root"
    )


def tx_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction vertex per occurrence, with counts, total, lock time text and coinbase script."""
    return graph.tx_vertices(inputs.transactions(spark, folder)).select(
        "id", "label", "version", "has_witness", "n_inputs", "n_outputs", "lock_time",
        "is_coinbase", "total_out", "script_length", "script",
    )


def txout_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One output vertex per output occurrence, its script as assembly text."""
    return graph.txout_vertices(graph.addressed_outputs(_outputs(spark, folder)))


def address_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One address vertex per pay-to-key or pay-to-key-hash output occurrence."""
    return graph.address_vertices(graph.addressed_outputs(_outputs(spark, folder)))


def previous_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Block to parent hash, one edge per block occurrence."""
    return graph.previous_edges(inputs.blocks(spark, folder))


def mined_in_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction to block, the id carrying the transaction's position."""
    return graph.mined_in_edges(inputs.transactions(spark, folder))


def spent_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Spent outpoint (composed, never looked up) to spending transaction, with the signer."""
    signed = flatten.with_signers(flatten.explode_inputs(inputs.transactions(spark, folder)))
    return graph.spent_edges(signed)


def produced_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction to each of its outputs."""
    return graph.produced_edges(_outputs(spark, folder))


def locked_at_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Address-bearing output to its address."""
    return graph.locked_at_edges(graph.addressed_outputs(_outputs(spark, folder)))


def assign_edge_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The edges without a natural key, with their 22-character base64 ids."""
    blocks = inputs.blocks(spark, folder, materialize=True)
    txs = flatten.explode_transactions(blocks)
    addressed = graph.addressed_outputs(flatten.explode_outputs(txs))
    cols = ["label", "src", "dst", "id"]
    return (
        graph.previous_edges(blocks).select(cols)
        .unionByName(graph.produced_edges(flatten.explode_outputs(txs)).select(cols))
        .unionByName(graph.locked_at_edges(addressed).select(cols))
    )


def elements(spark: SparkSession, folder: str) -> DataFrame:
    """All graph elements with JSON, from checkpointed decoded blocks."""
    return graph.graph_elements(inputs.blocks(spark, folder, materialize=True))


def graph_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex and edge of the decoded lines: label, id, src, dst."""
    blocks = inputs.blocks(spark, folder, materialize=True)
    return graph.graph_elements(blocks, with_json=False).select("label", "id", "src", "dst")


def elements_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every graph element with its JSON document."""
    return elements(spark, folder).select("label", "id", "json")


def group_elements_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Element count under each of the nine labels, zeros included."""
    return graph.element_counts(inputs.blocks(spark, folder))


def graph_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """The count laws of one conversion, checked in a single pass.

    MINED_IN equals tx, PRODUCED equals txout, LOCKED_AT equals address,
    PREVIOUS equals block, and SPENT equals the number of non-coinbase inputs.
    """
    blocks = inputs.blocks(spark, folder, materialize=True)
    counts = graph.count_by_label(graph.graph_elements(blocks, with_json=False).select("label"))
    n_inputs = flatten.explode_inputs(flatten.explode_transactions(blocks)).agg(
        F.count("*").alias("n")
    ).select(F.lit("inputs").alias("label"), "n")
    pivot = counts.unionByName(n_inputs).groupBy().pivot(
        "label", graph.LABELS + ["inputs"]
    ).agg(F.first("n"))
    laws = [
        ("mined_in_vs_tx", "MINED_IN", "tx"),
        ("produced_vs_txout", "PRODUCED", "txout"),
        ("locked_at_vs_address", "LOCKED_AT", "address"),
        ("previous_vs_block", "PREVIOUS", "block"),
        ("spent_vs_inputs", "SPENT", "inputs"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.col(f"`{a}`").alias("left"), F.col(f"`{b}`").alias("right"))
            for name, a, b in laws
        ]
    )
    return pivot.select(F.inline(rows)).withColumn("holds", F.col("left") == F.col("right"))

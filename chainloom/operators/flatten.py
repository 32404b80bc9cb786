"""Flatten decoded blocks into transactions, inputs and outputs, and derive
per-transaction and per-output columns.

Everything here is a narrow transformation (``posexplode``, ``select``): no
shuffle, whole-stage codegen end to end, except the address and signer
derivations that call an Arrow UDF on exactly the rows that need one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions import columns as C
from chainloom.functions import udfs


def explode_transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction per block occurrence, with its position.

    Keeps ``seq`` (the occurrence id), block time and the transaction's
    inputs and outputs for later steps.
    """
    return blocks.select(
        "path", "seq", "block_hash", "time", "time_s", F.posexplode("txs").alias("tx_index", "tx")
    ).select(
        "path",
        "seq",
        "block_hash",
        "time",
        "time_s",
        "tx_index",
        "tx.txid",
        "tx.version",
        "tx.has_witness",
        "tx.lock_time",
        C.is_coinbase(F.col("tx.inputs")).alias("is_coinbase"),
        "tx.total_out",
        "tx.size",
        "tx.inputs",
        "tx.outputs",
    )


def explode_inputs(txs: DataFrame) -> DataFrame:
    """One row per input of every non-coinbase transaction occurrence."""
    return (
        txs.filter(~F.col("is_coinbase"))
        .select(
            "path", "seq", "block_hash", "time_s", "tx_index", "txid",
            F.posexplode("inputs").alias("input_index", "inp"),
        )
        .select(
            "path", "seq", "block_hash", "time_s", "tx_index", "txid", "input_index",
            "inp.prev_txid", "inp.prev_index", "inp.script", "inp.sequence",
        )
    )


def explode_outputs(txs: DataFrame) -> DataFrame:
    """One row per output of every transaction occurrence, coinbase included."""
    return txs.select(
        "path", "seq", "block_hash", "time", "time_s", "tx_index", "txid",
        F.posexplode("outputs").alias("output_index", "out"),
    ).select(
        "path", "seq", "block_hash", "time", "time_s", "tx_index", "txid", "output_index",
        "out.value", "out.script",
    )


def with_tx_totals(txs: DataFrame) -> DataFrame:
    """Input count (a coinbase counts its one input), output count, satoshis out.

    The sum was taken exactly while decoding; blocks whose sums overflow were
    set aside there, so no shuffle or re-aggregation is needed here.
    """
    return txs.withColumn("n_inputs", F.size("inputs")).withColumn("n_outputs", F.size("outputs"))


def with_coinbase_fields(txs: DataFrame) -> DataFrame:
    """Length and hex of the single input script of coinbase transactions."""
    first_script = F.get(F.col("inputs"), 0)["script"]
    return txs.withColumn(
        "script_length", F.when(F.col("is_coinbase"), F.length(first_script))
    ).withColumn("script", F.when(F.col("is_coinbase"), C.script_hex(first_script)))


def with_lock_times(txs: DataFrame) -> DataFrame:
    """Add the lock time as text and the time-lock flag."""
    return txs.withColumn("lock_time_text", C.lock_time_text(F.col("lock_time"))).withColumn(
        "is_time_locked", C.is_time_locked(F.col("lock_time"), F.col("inputs"))
    )


def with_difficulty(blocks: DataFrame) -> DataFrame:
    """Add the difficulty encoded by the compact bits."""
    return blocks.withColumn("difficulty", C.difficulty(F.col("bits")))


# --------------------------------------------------------------------------
# Output scripts and addresses
# --------------------------------------------------------------------------


def classify_output_scripts(outputs: DataFrame) -> DataFrame:
    """Add ``script_type``: p2pkh, p2pk or other."""
    return outputs.withColumn("script_type", C.script_type(F.col("script")))


def has_address() -> F.Column:
    """Rows that carry an address: P2PK and P2PKH outputs.

    Filters use the script type rather than ``address IS NOT NULL`` so the
    optimizer does not evaluate the address UDF once for the filter and again
    for the projection.
    """
    return F.col("script_type").isin("p2pk", "p2pkh")


def with_addresses(outputs: DataFrame) -> DataFrame:
    """Add ``script_type``, ``public_key`` (P2PK) and ``address`` (P2PK, P2PKH).

    Classification is a regex on the script hex; one Arrow UDF turns the
    key (P2PK) or key hash (P2PKH) into the address, and other rows pass
    null.
    """
    typed = classify_output_scripts(outputs)
    kind = F.col("script_type")
    script = F.col("script")
    payload = F.when(kind == "p2pk", script.substr(F.lit(2), F.length(script) - 2)).when(
        kind == "p2pkh", C.p2pkh_hash(script)
    )
    return typed.withColumn("public_key", F.when(kind == "p2pk", C.p2pk_key_hex(script))).withColumn(
        "address", udfs.legacy_address(payload, kind == "p2pk")
    )


def with_assembly(outputs: DataFrame) -> DataFrame:
    """Script as assembly text and its byte length.

    The two address templates are spelled natively; the Python disassembler
    only sees the remaining scripts.
    """
    h = C.script_hex(F.col("script"))
    kind = C.script_type(F.col("script"))
    native = (
        F.when(
            kind == "p2pkh",
            F.concat(F.lit("OP_DUP OP_HASH160 "), F.substring(h, 7, 40), F.lit(" OP_EQUALVERIFY OP_CHECKSIG")),
        )
        .when(kind == "p2pk", F.concat(C.p2pk_key_hex(F.col("script")), F.lit(" OP_CHECKSIG")))
    )
    return (
        outputs.withColumn("_native", native)
        .withColumn(
            "script_asm",
            F.coalesce(
                F.col("_native"),
                udfs.script_assembly(F.when(F.col("_native").isNull(), F.col("script"))),
            ),
        )
        .withColumn("script_length", F.length("script"))
        .drop("_native")
    )


def with_signers(inputs: DataFrame) -> DataFrame:
    """Add ``signed_by`` and ``signed_by_address`` inferred from each input script.

    The UDF is marked nondeterministic only so that a later filter on the
    signer is not pushed below this projection, which would run the UDF
    twice (once for the filter, once for the columns).
    """
    signer = udfs.script_signer.asNondeterministic()
    return (
        inputs.withColumn("_signer", signer(F.col("script")))
        .withColumn("signed_by", F.col("_signer.signed_by"))
        .withColumn("signed_by_address", F.col("_signer.signed_by_address"))
        .drop("_signer")
    )

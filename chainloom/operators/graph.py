"""Property graph of the chain: vertices, edges and their JSON documents.

::

    block -PREVIOUS-> block        tx -MINED_IN-> block
    tx -PRODUCED-> txout -SPENT-> tx        txout -LOCKED_AT-> address

Every element comes from a narrow projection of decoded blocks: ids are
composed from hashes and positions, never looked up, so building the graph
needs no join and no shuffle.  Elements that come from the same row (a block
and its PREVIOUS edge; an output, its PRODUCED edge, its address and its
LOCKED_AT edge) are generated together by one ``explode`` so that script
classification and address derivation run once per output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions import columns as C
from chainloom.operators import flatten

# Name of the graph every element belongs to.  The default keeps the
# spelling that existing consumers of the JSON output match on.
GRAPH_NAME = "Bitcion"

VERTEX_LABELS = ["block", "tx", "txout", "address"]
EDGE_LABELS = ["PREVIOUS", "MINED_IN", "SPENT", "PRODUCED", "LOCKED_AT"]
LABELS = VERTEX_LABELS + EDGE_LABELS

JSON_OPTIONS = {"ignoreNullFields": "false"}

def _empty() -> Column:
    """An empty property bag; serializes as ``{}``."""
    return F.create_map().cast("map<string,string>")


def _meta(label: str, graph_name: str) -> Column:
    return F.struct(F.lit(label).alias("Label"), F.array(F.lit(graph_name)).alias("Graphs"))


def _vertex_json(label: str, graph_name: str | None, id_col: Column, data: Column) -> Column:
    if graph_name is None:
        return F.lit(None).cast("string")
    return F.to_json(
        F.struct(id_col.alias("Id"), _meta(label, graph_name).alias("Meta"), data.alias("Data")),
        JSON_OPTIONS,
    )


def _edge_json(label: str, graph_name: str | None, id_col: Column, src: Column, dst: Column, data: Column) -> Column:
    if graph_name is None:
        return F.lit(None).cast("string")
    return F.to_json(
        F.struct(
            id_col.alias("Id"),
            src.alias("Source"),
            dst.alias("Target"),
            _meta(label, graph_name).alias("Meta"),
            data.alias("Data"),
        ),
        JSON_OPTIONS,
    )


def _element(label: str, id_col: Column, src: Column | None, dst: Column | None, json: Column) -> Column:
    return F.struct(
        F.lit(label).alias("label"),
        id_col.alias("id"),
        (src if src is not None else F.lit(None).cast("string")).alias("src"),
        (dst if dst is not None else F.lit(None).cast("string")).alias("dst"),
        json.alias("json"),
    )


# --------------------------------------------------------------------------
# Typed vertex and edge tables
# --------------------------------------------------------------------------


def block_vertices(blocks: DataFrame) -> DataFrame:
    """One vertex per block occurrence, keyed by block hash."""
    return flatten.with_difficulty(blocks).select(
        F.col("block_hash").alias("id"),
        F.lit("block").alias("label"),
        "prev_hash",
        "nonce",
        "difficulty",
        "version",
        "time",
        "merkle_root",
        "time_s",
        "path",
        "seq",
    )


def tx_vertices(txs: DataFrame) -> DataFrame:
    """One vertex per transaction occurrence, with counts, totals, lock time
    text and, for coinbases, the input script."""
    df = flatten.with_coinbase_fields(flatten.with_tx_totals(txs))
    return df.select(
        F.col("txid").alias("id"),
        F.lit("tx").alias("label"),
        "version",
        "has_witness",
        "n_inputs",
        "n_outputs",
        C.lock_time_text(F.col("lock_time")).alias("lock_time"),
        "is_coinbase",
        "total_out",
        "script_length",
        "script",
        "block_hash",
        "tx_index",
        "txid",
        "path",
    )


def addressed_outputs(outputs: DataFrame) -> DataFrame:
    """Outputs with script type, assembly, key and address, derived once."""
    return flatten.with_assembly(flatten.with_addresses(outputs)).withColumn(
        "outpoint", C.outpoint_id(F.col("txid"), F.col("output_index"))
    )


def txout_vertices(addressed: DataFrame) -> DataFrame:
    """One output vertex per output occurrence, the script as assembly text."""
    return addressed.select(
        F.col("outpoint").alias("id"),
        F.lit("txout").alias("label"),
        "value",
        "script_length",
        F.col("script_asm").alias("script"),
    )


def address_vertices(addressed: DataFrame) -> DataFrame:
    """One vertex per P2PK or P2PKH output occurrence, so addresses repeat."""
    return addressed.filter(flatten.has_address()).select(
        F.col("address").alias("id"), F.lit("address").alias("label"), "public_key"
    )


def previous_edges(blocks: DataFrame) -> DataFrame:
    """Block to parent hash, whether or not the parent was decoded."""
    return blocks.select(
        C.edge_id(F.lit("PREVIOUS"), F.col("path"), F.col("seq"), F.col("block_hash"), F.col("prev_hash")).alias("id"),
        F.lit("PREVIOUS").alias("label"),
        F.col("block_hash").alias("src"),
        F.col("prev_hash").alias("dst"),
    )


def mined_in_edges(txs: DataFrame) -> DataFrame:
    """Transaction to block; the id is the block hash and the position."""
    return txs.select(
        C.outpoint_id(F.col("block_hash"), F.col("tx_index")).alias("id"),
        F.lit("MINED_IN").alias("label"),
        F.col("txid").alias("src"),
        F.col("block_hash").alias("dst"),
    )


def spent_edges(signed_inputs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Spent output (composed from the outpoint, never looked up) to spender."""
    src = C.outpoint_id(F.col("prev_txid"), F.col("prev_index"))
    return signed_inputs.select(
        *carry,
        F.concat(F.lit("SPENT : "), src).alias("id"),
        F.lit("SPENT").alias("label"),
        src.alias("src"),
        F.col("txid").alias("dst"),
        "signed_by",
        "signed_by_address",
        F.length("script").alias("script_length"),
        C.script_hex(F.col("script")).alias("script"),
    )


def _produced_id() -> Column:
    return C.edge_id(
        F.lit("PRODUCED"), F.col("path"), F.col("seq"), F.col("tx_index"), F.col("txid"), F.col("output_index")
    )


def _locked_at_id() -> Column:
    return C.edge_id(
        F.lit("LOCKED_AT"), F.col("path"), F.col("seq"), F.col("tx_index"), F.col("outpoint"), F.col("address")
    )


def produced_edges(outputs: DataFrame) -> DataFrame:
    """Transaction to each of its outputs."""
    return outputs.select(
        _produced_id().alias("id"),
        F.lit("PRODUCED").alias("label"),
        F.col("txid").alias("src"),
        C.outpoint_id(F.col("txid"), F.col("output_index")).alias("dst"),
    )


def locked_at_edges(addressed: DataFrame) -> DataFrame:
    """Address-bearing output to its address."""
    return addressed.filter(flatten.has_address()).select(
        _locked_at_id().alias("id"),
        F.lit("LOCKED_AT").alias("label"),
        F.col("outpoint").alias("src"),
        F.col("address").alias("dst"),
    )


# --------------------------------------------------------------------------
# Elements with JSON
# --------------------------------------------------------------------------


def _block_elements(blocks: DataFrame, graph_name: str | None, include_previous: bool, carry: tuple[str, ...]) -> DataFrame:
    v = block_vertices(blocks)
    data = F.struct(
        F.col("prev_hash").alias("PreviousBlockHash"),
        F.col("nonce").alias("Nonce"),
        F.struct(F.col("difficulty").alias("Difficulty")).alias("Difficulty"),
        F.col("version").alias("Version"),
        C.utc_text(F.col("time_s"), "iso").alias("Time"),
        F.col("merkle_root").alias("MerkleRoot"),
    )
    items = [_element("block", F.col("id"), None, None, _vertex_json("block", graph_name, F.col("id"), data))]
    if include_previous:
        pid = C.edge_id(F.lit("PREVIOUS"), F.col("path"), F.col("seq"), F.col("id"), F.col("prev_hash"))
        items.append(
            _element(
                "PREVIOUS",
                pid,
                F.col("id"),
                F.col("prev_hash"),
                _edge_json("PREVIOUS", graph_name, pid, F.col("id"), F.col("prev_hash"), _empty()),
            )
        )
    return v.select(F.explode(F.array(*items)).alias("e"), *carry).select("e.*", *carry)


def _tx_elements(txs: DataFrame, graph_name: str | None, carry: tuple[str, ...]) -> DataFrame:
    v = tx_vertices(txs)
    base = [
        F.col("version").alias("Version"),
        F.col("has_witness").alias("HasWitness"),
        F.col("n_inputs").alias("NoOfInputs"),
        F.col("n_outputs").alias("NoOfOutputs"),
        F.col("lock_time").alias("LockTime"),
        F.col("is_coinbase").alias("IsCoinBase"),
        F.col("total_out").alias("TotalOut"),
    ]
    coinbase = base + [F.col("script_length").alias("ScriptLength"), F.col("script").alias("Script")]
    json = F.when(
        F.col("is_coinbase"), _vertex_json("tx", graph_name, F.col("id"), F.struct(*coinbase))
    ).otherwise(_vertex_json("tx", graph_name, F.col("id"), F.struct(*base)))
    mid = C.outpoint_id(F.col("block_hash"), F.col("tx_index"))
    items = [
        _element("tx", F.col("id"), None, None, json),
        _element(
            "MINED_IN",
            mid,
            F.col("id"),
            F.col("block_hash"),
            _edge_json("MINED_IN", graph_name, mid, F.col("id"), F.col("block_hash"), _empty()),
        ),
    ]
    return v.select(F.explode(F.array(*items)).alias("e"), *carry).select("e.*", *carry)


def _spent_elements(inputs: DataFrame, graph_name: str | None, carry: tuple[str, ...]) -> DataFrame:
    if graph_name is None:
        src = C.outpoint_id(F.col("prev_txid"), F.col("prev_index"))
        return inputs.select(
            F.lit("SPENT").alias("label"),
            F.concat(F.lit("SPENT : "), src).alias("id"),
            src.alias("src"),
            F.col("txid").alias("dst"),
            F.lit(None).cast("string").alias("json"),
            *carry,
        )
    e = spent_edges(flatten.with_signers(inputs), carry)
    data = F.struct(
        F.col("signed_by").alias("SignedBy"),
        F.col("signed_by_address").alias("SignedBy_Address"),
        F.col("script_length").alias("ScriptLength"),
        F.col("script").alias("Script"),
    )
    return e.select(
        "label",
        "id",
        "src",
        "dst",
        _edge_json("SPENT", graph_name, F.col("id"), F.col("src"), F.col("dst"), data).alias("json"),
        *carry,
    )


def _output_elements(addressed: DataFrame, graph_name: str | None, carry: tuple[str, ...]) -> DataFrame:
    op = F.col("outpoint")
    txout_data = None
    if graph_name is not None:
        txout_data = F.struct(
            F.col("value").alias("Value"),
            F.col("script_length").alias("ScriptLength"),
            F.col("script_asm").alias("Script"),
        )
    pid = _produced_id()
    has_address = flatten.has_address()
    address_json = F.lit(None).cast("string") if graph_name is None else F.when(
        F.col("public_key").isNotNull(),
        _vertex_json("address", graph_name, F.col("address"), F.struct(F.col("public_key").alias("Public_Key"))),
    ).otherwise(_vertex_json("address", graph_name, F.col("address"), _empty()))
    lid = _locked_at_id()
    items = [
        _element("txout", op, None, None, _vertex_json("txout", graph_name, op, txout_data)),
        _element(
            "PRODUCED", pid, F.col("txid"), op, _edge_json("PRODUCED", graph_name, pid, F.col("txid"), op, _empty())
        ),
        F.when(has_address, _element("address", F.col("address"), None, None, address_json)),
        F.when(
            has_address,
            _element(
                "LOCKED_AT", lid, op, F.col("address"),
                _edge_json("LOCKED_AT", graph_name, lid, op, F.col("address"), _empty()),
            ),
        ),
    ]
    return addressed.select(
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("e"), *carry
    ).select("e.*", *carry)


def graph_elements(
    blocks: DataFrame,
    graph_name: str = GRAPH_NAME,
    include_previous: bool = True,
    carry: tuple[str, ...] = (),
    with_json: bool = True,
) -> DataFrame:
    """Bag union of every vertex and edge of the given good blocks.

    Columns: label, id, src, dst (null for vertices), json.  Nothing is
    removed or merged: a block met twice gives its elements twice.  Pass
    blocks that are materialized (checkpointed) when the result is consumed
    whole, since four branches read them.  ``carry`` names occurrence
    columns (such as ``path``) to keep on every element.  With
    ``with_json=False`` the documents (and the signer and assembly UDFs
    that only feed them) are skipped and ``json`` is null.
    """
    name = graph_name if with_json else None
    txs = flatten.explode_transactions(blocks)
    inputs = flatten.explode_inputs(txs)
    outputs = flatten.with_addresses(flatten.explode_outputs(txs))
    if with_json:
        outputs = flatten.with_assembly(outputs)
    addressed = outputs.withColumn("outpoint", C.outpoint_id(F.col("txid"), F.col("output_index")))
    return (
        _block_elements(blocks, name, include_previous, carry)
        .unionByName(_tx_elements(txs, name, carry))
        .unionByName(_spent_elements(inputs, name, carry))
        .unionByName(_output_elements(addressed, name, carry))
    )


def element_counts(blocks: DataFrame, *by: str) -> DataFrame:
    """Elements that :func:`graph_elements` gives for these blocks under each of the nine labels, without making them.

    Each block's numbers follow from the lengths of its lists, so blocks are
    read once and one row per task is shuffled.  ``by`` names columns to count
    apart, such as ``path``.
    """

    def total(size: Callable[[Column], Column]) -> Column:
        return F.sum(F.aggregate("txs", F.lit(0).cast("long"), lambda n, t: n + size(t)))

    def addressed(tx: Column) -> Column:
        return F.size(F.filter(tx["outputs"], lambda o: C.script_type(o["script"]).isin("p2pk", "p2pkh")))

    sums = blocks.groupBy(*by).agg(
        F.count("*").alias("block"),
        F.sum(F.size("txs")).alias("tx"),
        total(lambda t: F.when(C.is_coinbase(t["inputs"]), 0).otherwise(F.size(t["inputs"]))).alias("spent"),
        total(lambda t: F.size(t["outputs"])).alias("txout"),
        total(addressed).alias("address"),
    )
    source = {"PREVIOUS": "block", "MINED_IN": "tx", "SPENT": "spent", "PRODUCED": "txout", "LOCKED_AT": "address"}
    rows = (F.struct(F.lit(k).alias("label"), F.coalesce(source.get(k, k), F.lit(0)).alias("n")) for k in LABELS)
    return sums.select(*by, F.inline(F.array(*rows)))


def count_by_label(elements: DataFrame) -> DataFrame:
    """Element count under each of the nine labels, zeros included.

    The counts are partially aggregated per task, so the shuffle carries at
    most nine rows per task; the fixed label list is a nine-row literal.
    """
    spark = elements.sparkSession
    labels = spark.createDataFrame([(label, i) for i, label in enumerate(LABELS)], "label string, pos int")
    counts = elements.groupBy("label").agg(F.count("*").alias("n"))
    return (
        labels.join(F.broadcast(counts), "label", "left")
        .select("label", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "pos")
        .orderBy("pos")
        .drop("pos")
    )

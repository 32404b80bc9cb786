"""Rules of the chain that a block can only break together with earlier blocks.

Each root's main chain is replayed in order of height, transaction and input,
without a replay in one task: what comes first is a minimum over the output
concerned, and every input is compared with it in a join on that output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.session import materialize

#: Blocks that must follow a coinbase before its outputs may be spent.
MATURITY = 100
#: Blocks whose median time a block must exceed.
MEDIAN_BLOCKS = 11
#: Heights ranked in one task.
_HEIGHTS = 100_000

_OUTPUT = ["root_hash", "prev_txid", "prev_index"]


def _place(*more: str) -> Column:
    return F.struct("height", "tx_index", *more)


def early_blocks(blocks: DataFrame, heights: int = _HEIGHTS) -> DataFrame:
    """Blocks whose time is not later than the median of the blocks before them.

    Blocks are numbered within ranges of ``heights``, and the ranges by their
    sizes, so no task sorts a whole chain; then each block hands its time to
    those that follow it.
    """
    ranged = blocks.select("block_hash", "root_hash", "height", "time_s", F.floor(F.col("height") / heights).alias("range"))
    before = Window.partitionBy("root_hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("root_hash", "range").agg(F.count("*").alias("n"))
    starts = sizes.select("root_hash", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("root_hash", "range").orderBy("height")
    numbered = materialize(
        ranged.withColumn("k", F.row_number().over(within))
        .join(starts, ["root_hash", "range"])
        .select("block_hash", "root_hash", "height", "time_s", (F.col("start") + F.col("k")).alias("number"))
    )
    following = F.explode(F.sequence(F.col("number") + 1, F.col("number") + MEDIAN_BLOCKS)).alias("number")
    medians = (
        numbered.select("root_hash", "time_s", following)
        .groupBy("root_hash", "number")
        .agg(F.array_sort(F.collect_list("time_s")).alias("times"))
        .select("root_hash", "number", F.get("times", F.floor(F.size("times") / 2).cast("int")).alias("median"))
    )
    return numbered.join(medians, ["root_hash", "number"]).filter("time_s <= median").select("block_hash", "height")


def check_inputs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each input with the value it spends and which rules it breaks: ``missing``, ``spent``, ``immature``.

    A transaction that occurs again creates nothing new.
    """
    created = outputs.groupBy(
        "root_hash", F.col("txid").alias("prev_txid"), F.col("output_index").cast("long").alias("prev_index")
    ).agg(F.min(F.struct(_place().alias("place"), "is_coinbase", "value")).alias("made"))
    named = inputs.groupBy(*_OUTPUT).agg(F.min(_place("input_index")).alias("first_named"))
    found = F.coalesce(F.col("made.place") < _place(), F.lit(False))
    young = F.col("height") - F.col("made.place.height") < MATURITY
    return inputs.join(named, _OUTPUT).join(created, _OUTPUT, "left").select(
        "block_hash", "height", "tx_index", "prev_txid", "prev_index",
        F.when(found, F.col("made.value")).alias("value"),
        (~found).alias("missing"),
        (F.col("first_named") < _place("input_index")).alias("spent"),
        (found & F.col("made.is_coinbase") & young).alias("immature"),
    )


def overspending_txs(txs: DataFrame, checked: DataFrame) -> DataFrame:
    """Transactions that pay out more than the distinct outputs they spend, all of which are known."""
    tx = ["block_hash", "tx_index"]
    spent = (
        checked.groupBy(*tx, "prev_txid", "prev_index")
        .agg(F.max("value").alias("value"), F.max("missing").alias("missing"))
        .groupBy(*tx)
        .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"), F.max("missing").alias("missing"))
    )
    known = ~F.coalesce("missing", F.lit(False))
    return txs.filter(~F.col("is_coinbase")).join(spent, tx, "left").filter(
        known & (F.col("total_out") > F.coalesce("value", F.lit(0)))
    )


def broken_rules(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """One row per block and rule it breaks, with the number of cases.

    Both tables hold main-chain blocks only, each once, with ``root_hash`` and
    ``height``.  Coinbase transactions create outputs and spend none.
    """
    place = ["root_hash", "block_hash", "height", "tx_index"]
    inputs = txs.filter(~F.col("is_coinbase")).select(*place, F.posexplode("inputs").alias("input_index", "i"))
    inputs = inputs.select(*place, "input_index", "i.prev_txid", "i.prev_index")
    outputs = txs.select(*place, "txid", "is_coinbase", F.posexplode("outputs").alias("output_index", "o"))
    outputs = outputs.select(*place, "txid", "is_coinbase", "output_index", "o.value")
    checked = materialize(check_inputs(inputs, outputs))
    rules = F.filter(
        F.array(*(F.when(F.col(rule), F.lit(rule)) for rule in ("missing", "spent", "immature"))), lambda r: r.isNotNull()
    )
    cases = (
        checked.select("block_hash", "height", F.explode(rules).alias("rule"))
        .unionByName(overspending_txs(txs, checked).select("block_hash", "height", F.lit("overspent").alias("rule")))
        .unionByName(early_blocks(blocks).withColumn("rule", F.lit("time")))
    )
    return cases.groupBy("block_hash", "height", "rule").agg(F.count("*").alias("n"))

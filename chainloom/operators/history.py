"""How the ledger developed: transaction times, ages of unspent outputs, fee rates, address histories.

A transaction's time is that of the earliest decoded block that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions import columns as C
from chainloom.operators.ledger import satoshis
from chainloom.session import materialize

_DAY = 86_400
_YEAR_DAYS = 365


def tx_times(txs: DataFrame) -> DataFrame:
    """Each distinct transaction with its time in Unix seconds."""
    return txs.groupBy("txid").agg(F.min("time_s").alias("time_s"))


# ------------------------------------------------------------------ ages of unspent outputs


def _month_number(date: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def _month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def output_lifetimes(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Each distinct output's value, when it was created, and when it was first spent, if ever."""
    created = outputs.groupBy("txid", F.col("output_index").cast("long").alias("output_index")).agg(
        F.first("value").alias("value"), F.min("time_s").alias("created_s")
    )
    spent = inputs.groupBy(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index")).agg(
        F.min("time_s").alias("spent_s")
    )
    return created.join(spent, ["txid", "output_index"], "left")


def unspent_age_monthly(lifetimes: DataFrame, txs: DataFrame) -> DataFrame:
    """At each month's end: unspent outputs and their satoshis, by whole years of age.

    Outputs are first counted by the day they were created and the month they
    were spent in, which is all that matters; the number of such cohorts
    depends on the time covered, not on the number of outputs.  Each cohort
    enters every year of age once and leaves it once, and a running sum of
    these events gives the state at every month's end.
    """
    last = _month_number(C.utc_date(F.col("time_s")))
    last_month = tx_times(txs).agg(F.max(last)).scalar()
    created_day, spent_day = C.utc_date(F.col("created_s")), C.utc_date(F.col("spent_s"))
    # At midnight of day x, an output is a years old if the day after its creation is x - 365 a or earlier;
    # one created at midnight is so already on that day.
    full_day = F.date_add(created_day, F.when(F.col("created_s") % _DAY == 0, 0).otherwise(1))
    cohorts = materialize(
        lifetimes.groupBy(
            full_day.alias("full_day"), _month_number(created_day).alias("first"), _month_number(spent_day).alias("spent")
        ).agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    )
    lived = cohorts.withColumn("until", F.coalesce("spent", last_month + 1)).filter("first < until")

    def first_month_of_age(years: Column) -> Column:
        """The first month at whose end the cohort is so old."""
        return _month_number(F.date_add("full_day", years * _YEAR_DAYS - 1))

    years = F.sequence(F.lit(0), ((F.col("until") - F.col("first")) / 12 + 1).cast("int"))
    spans = lived.select("*", F.explode(years).alias("age_years")).select(
        "age_years", "n", "value",
        F.greatest("first", first_month_of_age(F.col("age_years"))).alias("enters"),
        F.least("until", first_month_of_age(F.col("age_years") + 1)).alias("leaves"),
    ).filter("enters < leaves")
    events = F.inline(
        F.array(
            F.struct(F.col("enters").alias("at"), F.col("n").alias("n"), F.col("value").alias("value")),
            F.struct(F.col("leaves").alias("at"), (-F.col("n")).alias("n"), (-F.col("value")).alias("value")),
        )
    )
    changes = spans.select("age_years", events).groupBy("age_years", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    by_age = Window.partitionBy("age_years").orderBy("at")
    held = changes.select(
        "age_years", "at",
        (F.coalesce(F.lead("at").over(by_age), F.col("at") + 1) - 1).alias("to"),
        F.sum("n").over(by_age).alias("n_outputs"), F.sum("value").over(by_age).alias("value"),
    )
    months = F.explode(F.sequence("at", "to")).alias("number")
    return held.filter("n_outputs > 0").select("age_years", "n_outputs", "value", months).select(
        _month_start(F.col("number")).alias("month"), "age_years", "n_outputs", F.col("value").try_cast("long").alias("value")
    )


# ------------------------------------------------------------------ fee rates


PERCENTS = (10, 25, 50, 75, 90)


def quantiles_by_rank(rows: DataFrame, group: str, value: str, tie: str, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``: for q percent of n rows, the one at place ceil(q n / 100).

    All rows are put in one order over all tasks, so a group that holds most
    of them is spread over most tasks.  Each task then knows how many rows of
    a group the tasks before it hold, and looks only at its own.  ``tie``
    tells equal values apart and must be unique in a group.
    """
    ordered = rows.select(group, value, tie).repartitionByRange(group, value, tie)
    placed = materialize(ordered.withColumn("task", F.spark_partition_id()))
    tasks = placed.groupBy(group, "task").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    offsets = materialize(tasks.select(group, "task", "n", earlier.alias("before"), F.sum("n").over(whole).alias("total")))
    wanted = offsets.select("*", F.inline(F.array(*[
        F.struct(F.lit(q).alias("q"), F.ceil(F.lit(q) * F.col("total") / 100).alias("place")) for q in percents
    ]))).select(group, "task", "total", "q", (F.col("place") - F.col("before")).alias("row"), "n").filter("row between 1 and n")
    inside = Window.partitionBy(group, "task").orderBy(value, tie)
    numbered = placed.withColumn("row", F.row_number().over(inside).cast("long"))
    picked = [F.max(F.when(F.col("q") == q, F.col(value))).alias(f"p{q}") for q in percents]
    return numbered.join(wanted, [group, "task", "row"]).groupBy(group).agg(F.first("total").alias("n"), *picked)


def fee_rate_daily(fees: DataFrame, txs: DataFrame) -> DataFrame:
    """Per UTC day: quantiles of the fee per stored byte of the transactions in ``fees``.

    Each transaction counts on the day of its time, with its smallest stored
    size.  A fee beyond 64 bits is not known, and its transaction left out.
    """
    sizes = txs.groupBy("txid").agg(F.min("size").alias("size"), F.min("time_s").alias("time_s"))
    rates = fees.filter("fee is not null").select("txid", "fee").join(sizes, "txid").select(
        "txid", C.utc_date(F.col("time_s")).alias("day"), (F.col("fee") / F.col("size")).alias("rate")
    )
    return quantiles_by_rank(rates, "day", "rate", "txid").withColumnRenamed("n", "n_tx")


# ------------------------------------------------------------------ histories of addresses


def address_tx_history(outpoints: DataFrame, spends: DataFrame, txs: DataFrame) -> DataFrame:
    """Per address and transaction: satoshis received and spent, and their difference.

    An output that two inputs of one transaction name is spent once there; one
    that several transactions spend counts in each.
    """
    owned = outpoints.filter(F.col("script_type").isin("p2pk", "p2pkh")).select("txid", "output_index", "address", "value")
    taken = spends.select("prev_txid", "prev_index", F.col("txid").alias("spender")).distinct()
    spent = taken.join(
        owned, (taken["prev_txid"] == owned["txid"]) & (taken["prev_index"] == owned["output_index"])
    ).select("address", F.col("spender").alias("txid"), F.lit(0).cast("long").alias("received"), F.col("value").alias("spent"))
    received = owned.select("address", "txid", F.col("value").alias("received"), F.lit(0).cast("long").alias("spent"))
    per_tx = received.unionByName(spent).groupBy("address", "txid").agg(
        satoshis("received").alias("received"), satoshis("spent").alias("spent")
    )
    return per_tx.join(tx_times(txs), "txid").select(
        "address", "txid", F.timestamp_seconds("time_s").alias("time"), "received", "spent",
        F.try_subtract("received", "spent").alias("amount"),
    )

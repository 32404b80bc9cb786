"""Breadth-first search over the flow of coins, from many transactions at once.

The graph and what was reached so far are stored in buckets of the node's
hash.  A round joins only the newest frontier with the graph, on bucket and
node; while the frontier is small enough to be sent to every task, only the
buckets it falls in are read.  So the work of a round follows its frontier,
not the size of the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chainloom.operators.ledger import satoshis
from chainloom.session import materialize, new_work_path


#: Frontiers up to this many nodes are sent to every task; larger ones are joined by a shuffle.
BROADCAST_NODES = 1_000_000
#: Edges in a bucket, about.  One task sorts a bucket, at some 200 bytes an edge.
BUCKET_EDGES = 1_000_000


def _bucket(node: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(buckets)).cast("int")


def _saved(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Write rows out and count them in the same job."""
    count = Observation()
    saved = materialize(nodes.observe(count, F.count("*").alias("n")))
    return saved, count.get["n"]


def _sent(nodes: DataFrame, n: int) -> DataFrame:
    """Nodes marked for broadcast if they are few."""
    return F.broadcast(nodes) if n <= BROADCAST_NODES else nodes


def fewest_steps(edges: DataFrame, seeds: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every node that paths from a seed reach, with the ``hops`` of the shortest.

    ``edges`` has columns ``src`` and ``dst``, ``seeds`` a column ``node``, all
    strings; seeds have 0 hops.  The number of ``buckets`` follows that of the
    edges by default.
    """
    spark = edges.sparkSession
    edges, n = _saved(edges.select("src", "dst").distinct())
    buckets = buckets or 1 + n // BUCKET_EDGES
    root = new_work_path(spark, "search")

    def bucketed(nodes: DataFrame, name: str) -> DataFrame:
        """Rows with their bucket, each bucket in one task."""
        return nodes.withColumn("bucket", _bucket(F.col(name), buckets)).repartition("bucket")

    bucketed(edges, "src").write.partitionBy("bucket").parquet(f"{root}/edges")
    flows = spark.read.schema("src string, dst string, bucket int").parquet(f"{root}/edges")
    frontier, n = _saved(bucketed(seeds.select("node").distinct(), "node"))
    hops = 0
    while n or not hops:
        frontier.withColumn("hops", F.lit(hops)).write.mode("append").partitionBy("bucket").parquet(f"{root}/reached")
        reached = spark.read.schema("node string, hops int, bucket int").parquet(f"{root}/reached")
        # The filters keep everything; with them Spark reads only the buckets that the broadcast side names.
        newest = _sent(frontier.filter("bucket >= 0").withColumnRenamed("node", "src"), n)
        spenders = flows.join(newest, ["bucket", "src"]).select(F.col("dst").alias("node"))
        following, n = _saved(bucketed(spenders, "node").distinct())
        if n:
            looked_up = _sent(following.filter("bucket >= 0"), n)
            known = reached.join(looked_up, ["bucket", "node"], "left_semi").select("bucket", "node")
            frontier, n = _saved(following.join(known, ["bucket", "node"], "left_anti"))
        hops += 1
    return reached.select("node", "hops")


def trace_funds(txs: DataFrame, spends: DataFrame, unspent: DataFrame, seeds: DataFrame) -> DataFrame:
    """Follow coins from seed transactions to every transaction they reach.

    A step leads from a transaction to one that spends an output of it.  Per
    transaction reached: ``hops``, the fewest steps from a seed, and
    ``unspent``, what its own outputs still hold.  Seeds that are not among
    ``txs`` give no row.
    """
    known = txs.groupBy("txid").agg(F.max(F.size("outputs")).alias("n_outputs"))
    steps = spends.join(known.withColumnRenamed("txid", "prev_txid"), "prev_txid").filter("prev_index < n_outputs")
    edges = steps.select(F.col("prev_txid").alias("src"), F.col("txid").alias("dst"))
    starts = seeds.join(known, "txid", "left_semi").select(F.col("txid").alias("node"))
    left = unspent.groupBy("txid").agg(satoshis("value").alias("unspent"), F.lit(True).alias("held"))
    reached = fewest_steps(edges, starts).withColumnRenamed("node", "txid")
    return reached.join(left, "txid", "left").select(
        "txid", "hops", F.when(F.col("held"), F.col("unspent")).otherwise(0).alias("unspent")
    )

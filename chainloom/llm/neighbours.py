"""Approximate nearest neighbours by inner product: a neighbour graph by NN-descent, and greedy search in it.

A neighbour of a neighbour is likely a neighbour.  Starting from the best
links in small random groups, each round joins every vector's links with
those of the vectors they lead to, compares all that meet at one vector, and
keeps each one's best.  Queries then walk the graph from a few entry points,
always on from the nearest vector not yet left.

Vectors are dealt into blocks of bounded size, and links stay within a
block.  A search task holds one block and some queries; every query visits
every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.session import materialize

#: Distinct vectors in a block, about.
BLOCK_ROWS = 16_384
#: Queries that one search task takes along, about.
QUERY_ROWS = 1_024
#: Links that a vector keeps, and links to it that it follows back.
LINKS = 24
ROUNDS = 5
#: Nearest vectors that a query keeps in view while it searches a block.
VIEW = 256
_GROUP_ROWS = 128
_NEW_LINKS = 4
_ENTRIES = 32


# ------------------------------------------------------------------ graph


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that meet in each row: the best new links of every one of them."""
    for batch in batches:
        u, v, scores = [], [], []
        for met in batch.column(0):
            ids, codes, scales, floors = met.values.flatten()
            ids, scales, floors = np.asarray(ids), np.asarray(scales), np.asarray(floors)
            codes = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(ids), -1)
            near = codes.astype(np.float32)
            near = (near @ near.T) * np.outer(scales, scales)
            near[(near <= floors[:, None]) | (ids[:, None] == ids)] = -np.inf
            best = np.argsort(-near, axis=1)[:, :_NEW_LINKS]
            found = np.take_along_axis(near, best, 1)
            row, column = np.nonzero(found > -np.inf)
            u.append(ids[row])
            v.append(ids[best[row, column]])
            scores.append(found[row, column])
        if u:
            columns = np.concatenate(u), np.concatenate(v), np.concatenate(scores)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["u", "v", "score"])


def neighbour_graph(vectors: DataFrame, links: int = LINKS, rounds: int = ROUNDS) -> DataFrame:
    """Columns ``u`` and ``near``, the (score, v) of its best links, best first.

    ``vectors`` has ``block``, ``id``, ``code``, a vector of signed bytes, and
    ``scale``, by which they are multiplied.
    Every round is one pass of joins over at most ``2 * links`` rows a vector.
    """
    met = F.collect_list(F.struct("id", "code", "scale", "floor")).alias("met")
    best = F.slice(F.sort_array(F.array_distinct(F.collect_list(F.struct("score", "v"))), False), 1, links)
    sizes = vectors.groupBy("block").agg(F.ceil(F.count("*") / _GROUP_ROWS).alias("groups"))
    # Several ways to deal the groups, else links would never lead out of them.
    ways = F.explode(F.sequence(F.lit(1), F.lit(math.ceil(links / _NEW_LINKS))))
    dealt = vectors.join(sizes, "block").withColumns({"floor": F.lit(-math.inf), "way": ways})
    group = F.pmod(F.xxhash64("id", "way"), F.col("groups")).alias("group")
    groups = dealt.groupBy("block", "way", group).agg(met)
    found = groups.select("met").mapInArrow(_meet, "u bigint, v bigint, score double")
    graph = materialize(found.groupBy("u").agg(best.alias("near")))
    for _ in range(rounds):
        forth = graph.select("u", F.inline("near"))
        back = forth.groupBy(F.col("v").alias("u")).agg(
            F.slice(F.sort_array(F.collect_list(F.struct("score", F.col("u").alias("v"))), False), 1, links).alias("near")
        )
        ends = forth.select("u", "v").unionByName(back.select("u", F.inline("near")).select("u", "v")).distinct()
        # A vector's worst link tells which new ones are worth reporting, once it has all its links.
        full = F.when(F.size("near") == links, F.element_at("near", -1)["score"]).otherwise(-math.inf)
        known = vectors.select("id", "code", "scale").join(graph.select(F.col("u").alias("id"), full.alias("floor")), "id")
        meetings = ends.join(known, ends["v"] == known["id"]).groupBy("u").agg(met)
        found = meetings.select("met").mapInArrow(_meet, "u bigint, v bigint, score double")
        graph = materialize(forth.unionByName(found).groupBy("u").agg(best.alias("near")))
    return graph


# ------------------------------------------------------------------ search


def greedy_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, view: int = VIEW
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the up to ``view`` nearest vectors that each query finds, in any order.

    ``links`` has the positions each vector leads to, padded by its own.
    Each step every query goes on from its nearest vector not yet left,
    until all that it has in view are.  Missing places have position -1.
    """
    n, rows = len(vectors), np.arange(len(queries))
    entries = np.unique(np.linspace(0, n - 1, _ENTRIES).astype(int))
    at = np.tile(entries, (len(queries), 1))
    scores = queries @ vectors[entries].T
    left = np.zeros(at.shape, bool)
    seen = np.zeros((len(queries), n), bool)
    seen[:, entries] = True
    while True:
        waiting = np.where(left, -np.inf, scores)
        best = waiting.argmax(axis=1)
        if np.isneginf(waiting[rows, best]).all():
            return np.where(np.isneginf(scores), -1, at), scores
        left[rows, best] = True
        on = links[at[rows, best]]
        new = ~seen[rows[:, None], on] & ~np.isneginf(waiting[rows, best])[:, None]
        seen[rows[:, None], on] |= new
        found = np.where(new, np.einsum("qkd,qd->qk", vectors[on], queries), -np.inf)
        # The same vector may stand twice in a row of links.
        at, scores, left = np.hstack([at, on]), np.hstack([scores, found]), np.hstack([left, ~new])
        if at.shape[1] > view:
            keep = np.argpartition(-scores, view - 1, axis=1)[:, :view]
            at, scores, left = (np.take_along_axis(x, keep, 1) for x in (at, scores, left))


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten()).astype(kind).reshape(len(column), -1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids with their vectors in double precision, without null, zero or non-finite ones."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    value = F.col(vector_col).cast("array<double>")
    return vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("vector")).filter(
        F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    links: int = LINKS,
    rounds: int = ROUNDS,
    view: int = VIEW,
) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed
    in double precision on the vectors as given; ties go to the smaller id.
    A query never finds the row with its own id.  Rows whose vector is null,
    zero, or holds a null or non-finite number neither ask nor are found.
    Ids are unique whole numbers and all vectors have one length.  Equal
    vectors share one place in the graph, so copies, however many, hide
    nothing.  Empty tables give an empty result.
    """
    usable = _usable(vectors, id_col, vector_col)
    copies = Window.partitionBy("vector").orderBy("id")
    first = usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    size = F.array_max(F.transform("vector", F.abs)).alias("size")
    distinct = materialize(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("*", size))
    asked = materialize(_usable(queries, id_col, vector_col))
    n, largest, n_asked = *distinct.agg(F.count("*"), F.max("size")).first(), asked.count()
    blocks, shares = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(n_asked / QUERY_ROWS))
    # Each vector has a scale of its own, lest a long one rounds the others to zero.
    coded = F.transform("vector", lambda x: F.round(x / F.col("size") * 127).cast("int"))
    placed = materialize(
        distinct.select(
            F.col("ids")[0].alias("id"), "ids", "vector",
            F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks)).alias("block"),
            (F.col("size") / (largest or 1.0)).alias("scale"),
            F.unhex(F.array_join(F.transform(coded, lambda x: F.right(F.concat(F.lit("0"), F.hex(x)), F.lit(2))), "")).alias("code"),
        )
    )
    graph = neighbour_graph(placed.select("block", "id", "code", "scale"), links, rounds)
    index = placed.join(graph, placed["id"] == graph["u"], "left").select(
        "block", "id", "ids", "vector", F.transform("near", lambda x: x["v"]).alias("near"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
    )
    asking = asked.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "id", "vector",
        F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"),
    )

    def search(key: tuple[pa.Scalar, ...], block: pa.Table, own: pa.Table) -> pa.Table:
        query, vec, score = [], [], []
        if len(block) and len(own):
            exact, asked_exact = _matrix(block.column("vector"), float), _matrix(own.column("vector"), float)
            ids, asked_ids = block.column("id").to_numpy(), own.column("id").to_numpy()
            members = block.column("ids").to_pylist()
            order = np.argsort(ids)
            leads = np.tile(np.arange(len(ids))[:, None], (1, links))
            for row, near in enumerate(block.column("near").to_pylist()):
                if near:
                    leads[row, : len(near)] = order[np.searchsorted(ids, near, sorter=order)]
            single = exact.astype(np.float32)
            for begin in range(0, len(own), 256):
                part = asked_exact[begin : begin + 256]
                places, rough = greedy_search(single, leads, part.astype(np.float32), view)
                for q, (at, near) in enumerate(zip(places, rough), begin):
                    # Single precision picks a few more than needed, double precision decides.
                    at = at[np.argsort(-near)][: 2 * k + 2]
                    at = np.unique(at[at >= 0])
                    for place, value in zip(at, exact[at] @ asked_exact[q]):
                        for member in members[place]:
                            if member != asked_ids[q]:
                                query.append(asked_ids[q])
                                vec.append(member)
                                score.append(value)
        return pa.table(
            {"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())}
        )

    found = (
        index.groupBy("block", "share")
        .cogroup(asking.groupBy("block", "share"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

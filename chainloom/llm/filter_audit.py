"""What each of several text filters removes, in whatever order they are applied.

Every document gets a mask of the filters it fails; Spark counts the
documents of each part and mask, at most 32 cells a part however large the
corpus.  From these cells all orders follow.  A walk through all subsets of
the filters in Gray-code order switches one filter at a time: each cell keeps
a counter of the active filters that it fails, and when a counter leaves or
reaches zero the cell leaves or joins the survivors.  The survivors of all 32
subsets are stored, and a step of any order is the difference of two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.session import materialize

#: Filters by letter, in the order of their bits in a mask.
FILTERS = "ABCDE"
_STATES = 1 << len(FILTERS)
_REPEATED = 1 << FILTERS.index("E")

_UPPER = bytes(range(65, 91))
_MARKS = b"#$%&*|"
_MASKS = "doc_id {kind}, part string, mask int, digest binary"


def failed_filters(text: str) -> int:
    """Mask of the filters A to D that a text fails.

    A: under 200 words.  B: fewer than half of the words are distinct.  C:
    over 2 % of the characters are A to Z.  D: a character of ``#$%&*|``.
    Words are runs of characters other than ASCII white space.
    """
    data = text.encode()
    words = data.split()  # of bytes: ASCII white space only
    n = len(words)
    return (
        (n < 200)
        | (100 * len(set(words)) < 50 * n) << 1
        | (100 * (len(data) - len(data.translate(None, _UPPER))) > 2 * len(text)) << 2
        | (len(data.translate(None, _MARKS)) < len(data)) << 3
    )


def _masks(docs: DataFrame) -> DataFrame:
    """Each document's part, mask of the filters A to D, and SHA-256 of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                masks.append(failed_filters(text))
                digests.append(hashlib.sha256(text.encode()).digest())
            found = [pa.array(masks, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *found], ["doc_id", "part", "mask", "digest"])

    return docs.mapInArrow(run, _MASKS.format(kind=docs.schema["doc_id"].dataType.simpleString()))


def count_cells(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """Documents, good ones and toxic ones of every part and mask: ``part``, ``mask``, ``n``, ``good``, ``toxic``.

    Filter E fails a document whose text equals that of one with a smaller id.
    """
    named = docs.select("doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), "text")
    masks = materialize(_masks(named))
    # Written out first, so that Spark can split the join of a text that very many documents hold.
    copied = materialize(
        masks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    judged = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    return (
        masks.join(copied, "digest", "left")
        .withColumn("mask", F.col("mask") + F.when(later, _REPEATED).otherwise(0))
        .join(judged, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


# ------------------------------------------------------------------ subsets and orders


def survivors(cells: np.ndarray) -> np.ndarray:
    """What remains under each subset of the filters.

    ``cells`` has the masks as its first axis, and so has the result, where
    the place is the set of active filters.
    """
    failures = np.zeros(_STATES, int)
    running = cells.sum(axis=0)
    state, states = 0, np.empty_like(cells)
    states[0] = running
    for step in range(1, _STATES):
        toggled = step & -step  # the one bit in which neighbours in Gray-code order differ
        state ^= toggled
        failing = np.flatnonzero(np.arange(_STATES) & toggled)
        if state & toggled:
            running = running - cells[failing[failures[failing] == 0]].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            running = running + cells[failing[failures[failing] == 0]].sum(axis=0)
        states[state] = running
    return states


def _order_steps() -> tuple[list[str], np.ndarray, np.ndarray]:
    """All orders of the filters, the filter of each step, and the filters active before it."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    bits = np.array([[1 << FILTERS.index(f) for f in order] for order in orders])
    return orders, bits, np.cumsum(bits, axis=1) - bits


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders, bits, before = _order_steps()
    place = np.log2(bits).astype(int)
    for batch in batches:
        for part, found in zip(batch.column("part"), batch.column("cells")):
            cells = np.zeros((_STATES, 3), np.int64)
            for cell in found.as_py():
                cells[cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
            states = survivors(cells)
            lost = states[before] - states[before | bits]
            failing = np.array([cells[np.arange(_STATES) & b > 0, 0].sum() for b in 1 << np.arange(len(FILTERS))])
            shares = np.zeros(len(FILTERS), np.int64)
            np.add.at(shares, place, lost[..., 0])
            columns = {
                "part": [part.as_py()] * bits.size,
                "filter_order": np.repeat(orders, bits.shape[1]),
                "step": np.tile(np.arange(1, bits.shape[1] + 1, dtype=np.int32), len(orders)),
                "kept": states[before | bits][..., 0].ravel(),
                "removed": lost[..., 0].ravel(),
                "redundant": (failing[place] - lost[..., 0]).ravel(),
                "unique_fails": cells[bits, 0].ravel(),
                "good_lost": lost[..., 1].ravel(),
                "toxic_lost": lost[..., 2].ravel(),
                "shapley": shares[place].ravel(),
            }
            yield pa.RecordBatch.from_pydict(columns)


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """What each filter removes at each step of every order, per part of the corpus.

    ``docs`` has ``doc_id``, ``text`` and ``part_col``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``.  One row per part, order
    (``filter_order``) and ``step`` with the documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing this filter alone), ``good_lost`` and
    ``toxic_lost`` (of those removed), and ``shapley``, what its filter
    removes summed over all orders.

    A null text counts as empty, a null part as the empty string.  Of copies
    with the same id none counts as a repeat of the other; a document with
    several labels is good, or toxic, if one of them says so, and one without
    labels is neither.  An empty table gives an empty result.  Other columns
    are not looked at.
    """
    cells = count_cells(docs, labels, part_col)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return parts.mapInArrow(_audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in counts))

"""Near duplicates by SimHash: exact search for fingerprints that differ in few bits.

Distinct fingerprints are dealt into tiles by the number of bits set in each
half.  Two fingerprints within the radius cannot differ by more than the
radius in those counts, so only tiles with near counts are compared; all
others are skipped.  A comparison is an exclusive-or and a bit count in numpy
over the whole tile pair, again block by block with finer bit counts.  Every
link within the radius is found.  What leaves a comparison is a spanning
forest of its links, never the pairs of a group, and connected components
join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.operators.components import component_labels
from chainloom.session import materialize, new_work_path

HASH_SEED = 42

#: Fingerprints in a tile, about; two tiles and a comparison's work space stay under 20 MB.
TILE_ROWS = 16_384
#: Fingerprint pairs held at once while comparing.
_CHUNK = 1 << 18
#: Fingerprint pairs, and pairs of tiles, that one task compares, about.
_TASK_COMPARISONS = 5e8
_TASK_TILE_PAIRS = 500


# ------------------------------------------------------------------ fingerprints


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Each shingle counts as often as it occurs; a text with fewer
    words is one shingle; one without words, or null, has fingerprint 0.  A
    bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[span - 1 :].tolist())]
    return majority_bits(np.array(hashes, "<u8"))


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of ``hashes``."""
    set_in = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id with its fingerprint as a (signed) long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, fingerprint bigint"
    )


# ------------------------------------------------------------------ comparison of tiles


def _half_counts(value: Column) -> tuple[Column, Column]:
    """Bits set in the upper and in the lower half of a 64-bit column."""
    return F.bit_count(F.shiftrightunsigned(value, 32)), F.bit_count(value.bitwiseAND(F.lit(0xFFFFFFFF)))


def _blocks(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of the values in blocks, with the fewest and most bits set in each 16-bit quarter."""
    counts = np.bitwise_count(values.view("<u2").reshape(-1, 4))
    key = counts[:, 1].astype(int) * 17 + counts[:, 3]
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.diff(key[order])) + 1
    out = []
    for block in np.split(order, cuts):
        low, high = counts[block].min(axis=0), counts[block].max(axis=0)
        out.append((low.astype(int), high.astype(int), block))
    return out


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``left`` and ``right`` of values that differ in ``radius`` bits or fewer."""
    if len(left) * len(right) <= _CHUNK:  # not worth dividing
        yield np.nonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
        return
    right_blocks = _blocks(right)
    for low, high, a in _blocks(left):
        for low_b, high_b, b in right_blocks:
            if np.maximum(0, np.maximum(low - high_b, low_b - high)).sum() > radius:
                continue
            values = right[b]
            rows = max(1, _CHUNK // len(b))
            for k in range(0, len(a), rows):
                part = a[k : k + rows]
                i, j = np.nonzero(np.bitwise_count(left[part, None] ^ values) <= radius)
                if len(i):
                    yield part[i], b[j]


def _roots(parent: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Smallest connected position of every position, after adding links u-v to a forest."""
    while True:
        low = np.minimum(parent[u], parent[v])
        after = parent.copy()
        np.minimum.at(after, parent[u], low)
        np.minimum.at(after, parent[v], low)
        after = after[after]
        if (after == parent).all():
            return parent
        parent = after


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest that connects what the links between two tiles connect: at most one link for each value."""
    values = np.concatenate([left, right])
    parent = np.arange(len(values))
    for i, j in _links(left, right, radius):
        parent = _roots(parent, i, j + len(left))
    child = np.flatnonzero(parent != np.arange(len(values)))
    return values[child], values[parent[child]]


def _tile_number(upper: Column, lower: Column, slot: Column) -> Column:
    return (upper * 65 + lower) * F.lit(1 << 32) + slot


def _comparison_tasks(classes: DataFrame, radius: int, tile_rows: int) -> int:
    """Tasks for the comparisons, from the sizes of the at most 33 x 33 classes."""
    upper, lower, n = np.array(classes.collect(), np.int64).reshape(-1, 3).T
    near = np.abs(upper[:, None] - upper) + np.abs(lower[:, None] - lower) <= radius
    tiles = np.ceil(n / tile_rows)
    return int(n.astype(float) @ near @ n / _TASK_COMPARISONS + tiles @ near @ tiles / _TASK_TILE_PAIRS) + 1


def fingerprint_links(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` holds each fingerprint once.  Its counts by bits set in the
    two halves, a table of at most 33 x 33 rows, tell how many tiles each
    such class needs.
    """
    upper, lower = _half_counts(F.col("fingerprint"))
    classed = distinct.select("fingerprint", upper.alias("upper"), lower.alias("lower"))
    classes = materialize(classed.groupBy("upper", "lower").agg(F.count("*").alias("n")))
    tasks = _comparison_tasks(classes, radius, tile_rows)
    sizes = F.broadcast(classes.withColumn("tiles", F.ceil(F.col("n") / tile_rows)).drop("n"))
    tiles = (
        classed.join(sizes, ["upper", "lower"])
        .withColumn("slot", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .groupBy("upper", "lower", "slot")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    steps = range(-radius, radius + 1)
    near = F.array(*[F.struct(F.lit(a).alias("up"), F.lit(b).alias("down"))
                     for a in steps for b in steps if abs(a) + abs(b) <= radius])
    own = _tile_number(F.col("upper"), F.col("lower"), F.col("slot"))
    pairs = (
        tiles.select(own.alias("own"), "upper", "lower", "members", F.inline(near))
        .select("own", "members", (F.col("upper") + F.col("up")).alias("upper"), (F.col("lower") + F.col("down")).alias("lower"))
        .join(sizes, ["upper", "lower"])
        .withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select(F.least("own", own).alias("a"), F.greatest("own", own).alias("b"), "members")
        .repartition(tasks, "a", "b")
    )

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sides = [np.asarray(m.values, np.int64).view(np.uint64) for m in table.column("members")]
        u, v = spanning_links(sides[0], sides[-1], radius)
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    return pairs.groupBy("a", "b").applyInArrow(compare, "u bigint, v bigint")


# ------------------------------------------------------------------ groups


def _components(marked: DataFrame, radius: int) -> tuple[DataFrame, DataFrame]:
    """Each fingerprint's ``component``, and each component's smallest id as ``component_id``."""
    firsts = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    labels = component_labels(fingerprint_links(firsts.select("fingerprint"), radius))
    labelled = materialize(
        firsts.join(labels, firsts["fingerprint"] == labels["node"], "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    return labelled, materialize(labelled.groupBy("component").agg(F.min("first").alias("component_id")))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with its fingerprint and its near-duplicate group.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that links of at most ``radius`` differing bits reach.
    Equal texts share a fingerprint and so a group; texts without words, null
    ones included, have fingerprint zero and form a group like any other.  An
    empty table gives an empty result.  Other columns are not looked at.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    labelled, smallest = _components(marked, radius)
    groups = materialize(labelled.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without near duplicates: exactly one row of each group stays.

    It is the one with the smallest id; a row without an id stays only where
    its whole group has none.  Ids need not be unique: the rows are first
    written to a table of their own, in which each has a key.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "keyed-documents")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    keyed = spark.read.parquet(path)
    own = F.col("row")[id_col]
    ranked = F.struct(own.isNull().alias("unnamed"), own.alias("id"), "key")
    marked = fingerprints(keyed.select(ranked.alias("id"), F.col("row")[text_col].alias("text")), shingle_words, "id")
    _, smallest = _components(marked, radius)
    return keyed.join(smallest.select("component_id.key"), "key", "left_semi").select("row.*")

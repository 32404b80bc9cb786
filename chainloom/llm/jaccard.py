"""Documents whose sets of word shingles are nearly the same: an exact Jaccard join.

Sets of different sizes are joined in different ways.

* Small sets: two sets link exactly if they share a subset of as many shingles
  as their sizes demand.  Every such subset is enumerated, and equal subsets
  meet; nothing needs to be compared.
* Large sets: their subsets are too many.  Each set is instead entered in
  inverted lists, whose keys are blocks of shingles: the shingles are divided
  by hash into more blocks than two linked sets can differ in, so linked sets
  share a list.  The lists are scanned, counting what their members share.

The size up to which a set counts as small is where the work of both ways,
estimated from the sizes of all sets, is least.  Results do not depend on it.

Lists are scanned in tiles of bounded size, each with the first member of the
list, which joins most copies.  Where the members of a list are in several
groups after that, every two of its tiles are compared.  What leaves a
comparison is a spanning forest of its links, never the pairs of a list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.operators.components import component_labels
from chainloom.session import materialize, new_work_path

HASH_SEED = 42

#: Sizes whose subsets are never enumerated: there would be over 10,000 a set.
_ALWAYS_LARGE = 40
#: Sizes of one class of lists differ by up to this factor.
_CLASS_RATIO = 1.5
#: Shingles, and sets, in a tile of a list's members, about.
TILE_SHINGLES = 1 << 21
_SHINGLES_A_SET = 256
#: Sets that each task may look up in memory, at some 100 bytes each; a larger number is joined by a shuffle.
_BROADCAST_ROWS = 300_000

_KEYS = ["k1", "k2"]


# ------------------------------------------------------------------ sets


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """Hashes of a text's distinct word shingles, in ascending order.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words is one shingle; one without words, or
    null, has none.
    """
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, np.uint64)
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.unique(np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[span - 1 :].tolist())], np.uint64))


def _name(shingles: np.ndarray) -> int:
    """A number that stands for a set of shingles."""
    return xxhash.xxh3_64_intdigest(shingles) - (1 << 63)


# ------------------------------------------------------------------ how much linked sets share


class Rule:
    """Sets link when ``100 * shared >= percent * union``."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def needed(self, sizes: int) -> int:
        """Fewest shared shingles of two linked sets with so many in total."""
        return -(-self.percent * sizes // (100 + self.percent))

    def partners(self, size: int) -> range:
        """Sizes that a set of this size can link to."""
        return range(-(-self.percent * size // 100), 100 * size // self.percent + 1)

    def subset_sizes(self, size: int, boundary: int) -> set[int]:
        """Sizes of the subsets that small sets of this size may share with others up to the boundary."""
        return {self.needed(size + other) for other in self.partners(size) if other <= boundary}

    def links(self, shared: Column, size: Column, other: Column) -> Column:
        """Whether sets of these sizes link if they share so many."""
        return 100 * shared >= self.percent * (size + other - shared)


@cache
def _class_sizes(number: int) -> tuple[int, int]:
    """Smallest size of a class, and that of the next."""
    low = 1 if number == 0 else _class_sizes(number - 1)[1]
    return low, max(low + 1, int(low * _CLASS_RATIO))


def _class_of(size: int) -> int:
    number = 0
    while _class_sizes(number)[1] <= size:
        number += 1
    return number


@cache
def _class_blocks(number: int, percent: int) -> int:
    """Blocks for pairs whose smaller set is in a class: two more than the shingles in which linked ones may differ."""
    largest = _class_sizes(number)[1] - 1
    both = largest + Rule(percent).partners(largest)[-1]
    return 2 + (100 - percent) * both // (100 + percent)


# ------------------------------------------------------------------ small sets


def _choose_boundary(sizes: dict[int, int], rule: Rule) -> int:
    """The largest size for which enumerating subsets is cheaper than scanning lists, over all sets."""

    def cost(boundary: int) -> int:
        total = 0
        for size, n in sizes.items():
            if size <= boundary:
                total += n * sum(comb(size, k) for k in rule.subset_sizes(size, boundary))
            if rule.partners(size)[-1] > boundary:
                total += n * (size + _class_blocks(_class_of(size), rule.percent))
        return total

    return min(range(_ALWAYS_LARGE), key=cost)


def _subsets(shingles: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """128 bits for each subset of the given size: two sums over it."""
    both = np.stack([shingles, (shingles ^ shingles >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)], axis=1)
    total = both.sum(axis=0, dtype=np.uint64)
    missing = np.array(list(combinations(range(len(shingles)), len(shingles) - size)), int).reshape(comb(len(shingles), size), -1)
    yield from (total - both[missing].sum(axis=1, dtype=np.uint64)).view(np.int64).tolist()


def _small_links(sets: DataFrame, rule: Rule, boundary: int) -> DataFrame:
    """Links that connect all small sets which link: each set that holds a subset with the smallest that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles")):
                held = np.asarray(shingles.values).view(np.uint64)
                rows = [(node, len(held), k, *mark) for k in rule.subset_sizes(len(held), boundary) for mark in _subsets(held, k)]
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(["node", "size", "shared", *_KEYS], map(np.array, zip(*rows)))))

    subsets = (
        sets.filter(F.col("shingles").isNotNull() & (F.col("size") <= boundary))
        .select("node", "shingles")
        .mapInArrow(run, "node bigint, size bigint, shared bigint, k1 bigint, k2 bigint")
    )
    # Written out first, so that Spark can split the join of a subset that very many sets hold.
    smallest = materialize(
        subsets.groupBy("shared", *_KEYS)
        .agg(F.min(F.struct("size", "node")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return (
        subsets.join(smallest, ["shared", *_KEYS])
        .filter(rule.links(F.col("shared"), F.col("size"), F.col("first.size")))
        .select(F.col("node").alias("u"), F.col("first.node").alias("v"))
        .filter("u != v")
        .distinct()
    )


# ------------------------------------------------------------------ large sets


def _list_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the lists that a set is entered in, as rows of two numbers: block contents, and class and block.

    Linked sets agree in two blocks at least.  An empty block says little, so
    it is left out if it is the only one.
    """
    smallest = Rule(percent).partners(len(shingles))[0]
    keys = []
    for number in range(_class_of(smallest), _class_of(len(shingles)) + 1):
        n = _class_blocks(number, percent)
        block = (shingles % np.uint64(n)).astype(int)
        contents = np.zeros(n, np.uint64)
        np.add.at(contents, block, shingles)
        held = np.bincount(block, minlength=n) > 0
        chosen = np.flatnonzero(held) if held.sum() >= n - 1 else np.arange(n)
        keys.append(np.stack([contents[chosen].view(np.int64), chosen + (number << 32)], axis=1))
    return np.concatenate(keys)


def _write_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """A table of every document's shingle set: its size, its name and what later steps need of it.

    That is the shingles of sets that may count as small, and the list keys of
    all others.  Of equal sets, only the first that a task meets has them.
    """
    spark = docs.sparkSession
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), shingle_words)
                n, name = len(shingles), _name(shingles)
                new = n > 0 and name not in met
                met.add(name)
                small = shingles.view(np.int64) if new and n < _ALWAYS_LARGE else None
                k1, k2 = _list_keys(shingles, percent).T if new and n >= _ALWAYS_LARGE else (None, None)
                rows.append((n, name, small, k1, k2))
            lists = [pa.array(column, pa.list_(pa.int64())) for column in list(zip(*rows))[2:]]
            sizes, names = (pa.array(column, pa.int64()) for column in list(zip(*rows))[:2])
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, names, *lists], ["id", "size", "node", "shingles", *_KEYS])

    path = new_work_path(spark, "shingle-sets")
    schema = f"id {kind}, size bigint, node bigint, shingles array<bigint>, k1 array<bigint>, k2 array<bigint>"
    docs.mapInArrow(run, schema).write.parquet(path)
    return spark.read.parquet(path)


def _list_entries(sets: DataFrame, rule: Rule, boundary: int) -> DataFrame:
    """Entries in lists of all sets that may link with a large one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_list_keys(np.asarray(s.values).view(np.uint64), rule.percent) for s in batch.column("shingles")]
            if keys:
                k1, k2 = np.concatenate(keys).T
                owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                kept = [batch.column(name).take(pa.array(owner)) for name in ("node", "size")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(k1), pa.array(k2)], ["node", "size", *_KEYS])

    near = sets.filter(F.col("shingles").isNotNull() & (F.floor(100 * F.col("size") / rule.percent) > boundary))
    small = near.select("node", "size", "shingles").mapInArrow(run, "node bigint, size bigint, k1 bigint, k2 bigint")
    large = sets.filter(F.col("k1").isNotNull()).select("node", "size", F.inline(F.arrays_zip(*_KEYS)))
    return large.unionByName(small)


def linked_positions(sets: list[np.ndarray], groups: np.ndarray, percent: int, n_left: int) -> tuple[list[int], list[int]]:
    """A forest that connects what links between sets of different groups connect.

    If ``n_left`` is the number of sets, all pairs are compared; else the first
    ``n_left`` sets are one tile, and only pairs across the two tiles are.  Each set of the smaller groups is looked up in
    inverted lists of single shingles; the sets that it links to join its
    group.  Nothing is looked up for the largest group, whose links with
    others are found from their side.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    groups = np.unique(groups, return_inverse=True)[1]
    side = np.arange(len(sets)) < n_left
    u, v = [], []
    waiting = np.ones(len(sets), bool)
    while True:
        open_groups = np.bincount(groups[waiting], minlength=groups.max() + 1)
        members = np.bincount(groups)
        # Whatever waits in the largest group was compared with all others once these are done.
        open_groups[members.argmax()] = 0
        if not open_groups.any():
            return u, v
        k = int(np.flatnonzero(waiting & (groups == open_groups.argmax()))[0])
        waiting[k] = False
        low, high = np.searchsorted(flat, sets[k], "left"), np.searchsorted(flat, sets[k], "right")
        places = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        shared = np.bincount(owner[places], minlength=len(sets))
        linked = (100 * shared >= percent * (sizes + sizes[k] - shared)) & (groups != groups[k])
        if n_left < len(sets):
            linked &= side != side[k]
        for j in np.flatnonzero(linked).tolist():
            if groups[j] != groups[k]:
                u.append(k)
                v.append(j)
                groups[groups == groups[j]] = groups[k]


def _delivered(docs: DataFrame, firsts: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """The rows of ``wanted``, each with the shingles of its ``node``.

    They are taken from the texts again, as a table of all shingles would be
    larger than the texts.  Up to ``_BROADCAST_ROWS`` sets are looked up in
    each task; more are joined by a shuffle.
    """
    places = F.collect_list(F.struct(*[c for c in wanted.columns if c != "node"])).alias("places")
    orders = materialize(firsts.join(wanted.groupBy("node").agg(places), "node").select("least", "node", "places"))
    orders = F.broadcast(orders) if orders.count() <= _BROADCAST_ROWS else orders
    rows = docs.join(orders, F.col("id").eqNullSafe(F.col("least"))).select("node", "places", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                sets = [shingle_hashes(t.as_py(), shingle_words) for t in part.column("text")]
                # Where an id is repeated, some of its texts may be others.
                own = pa.array([_name(s) == node for s, node in zip(sets, part.column("node").to_pylist())])
                shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                columns = [part.column("node"), part.column("places"), shingles]
                yield pa.RecordBatch.from_arrays(columns, ["node", "places", "shingles"]).filter(own)

    kind = orders.schema["places"].dataType.simpleString()
    filled = rows.mapInArrow(run, f"node bigint, places {kind}, shingles array<bigint>")
    return filled.select("node", "shingles", F.inline("places"))


def _tiles(size: Column, tile_shingles: int) -> Column:
    """Tiles for sets of these sizes together."""
    return F.ceil(F.sum(F.greatest(size, F.lit(_SHINGLES_A_SET))) / tile_shingles)


def _every(tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))


def _scan(percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that compares the sets of a table, or those of its two slots with each other."""

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by([("slot", "ascending"), ("node", "ascending")])
        held = [np.asarray(s.values).view(np.uint64) for s in table.column("shingles")]
        slots, nodes = np.asarray(table.column("slot")), np.asarray(table.column("node"))
        u, v = linked_positions(held, np.asarray(table.column("group")), percent, int((slots == slots[0]).sum()))
        return pa.table({"u": nodes[np.array(u, int)], "v": nodes[np.array(v, int)]})

    return scan


def _large_links(
    sets: DataFrame, rule: Rule, boundary: int, tile_shingles: int, deliver: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Links that connect all sets which link, where one of them at least is large.

    Each list has a first member.  All lists with the same first are scanned
    as one, so a set is read once for each of its firsts, not for each list.
    """
    entries = _list_entries(sets, rule, boundary)
    shared = materialize(
        entries.groupBy(*_KEYS).agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first != last").drop("last")
    )
    members = materialize(entries.join(shared, _KEYS).filter("node != first").select("first", "node", "size").distinct())
    # Written out first, so that Spark can split the join of a set that is the first of very many.
    tiles = materialize(members.groupBy("first").agg(_tiles(F.col("size"), tile_shingles).alias("tiles")))
    dealt = members.join(tiles, "first").withColumn("slot", F.pmod(F.xxhash64("node"), F.col("tiles")))
    firsts = tiles.select(F.col("first").alias("node"), "first", _every(F.col("tiles")).alias("slot"))
    within = dealt.select("node", "first", "slot").unionByName(firsts).withColumn("group", F.col("node"))
    links = materialize(deliver(within).groupBy("first", "slot").applyInArrow(_scan(rule.percent), "u bigint, v bigint"))

    # Lists of several tiles whose members are not in one group yet: every two tiles.
    group = F.coalesce("component", "node")
    grouped = dealt.filter("tiles > 1").join(component_labels(links), "node", "left").withColumn("group", group)
    divided = materialize(
        grouped.groupBy("first").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high").select("first")
    )
    across = (
        grouped.join(divided, "first")
        .select("node", "first", "group", "slot", _every(F.col("tiles")).alias("other"))
        .filter("slot != other")
        .select("node", "first", "group", "slot", F.least("slot", "other").alias("a"), F.greatest("slot", "other").alias("b"))
    )
    return links.unionByName(deliver(across).groupBy("first", "a", "b").applyInArrow(_scan(rule.percent), "u bigint, v bigint"))


# ------------------------------------------------------------------ groups


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    boundary: int | None = None, tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Every document with the group of documents that links connect it to.

    Two documents link when the word shingles they share are at least
    ``percent`` of those that either has.  Returns ``id_col``, ``n_shingles``
    (distinct ones) and ``component_id``, the smallest id that links reach,
    the document's own included.  ``boundary`` sets the size up to which sets
    count as small; by default the cheapest is chosen.

    Texts without words, null ones included, have no shingles and link with
    nothing.  Repeated rows give a row each and share a group.  An empty table
    gives an empty result.  Other columns are not looked at.  Shingles and sets
    are told apart by 64-bit hashes.
    """
    rule = Rule(percent)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = _write_sets(named, shingle_words, percent)
    firsts = materialize(
        sets.filter("size > 0").groupBy("node").agg(F.min("id").alias("least"), F.max("size").alias("size"))
    )
    if boundary is None:
        sizes = firsts.filter(F.col("size") < 2 * _ALWAYS_LARGE).groupBy("size").count()
        boundary = _choose_boundary(dict(sizes.collect()), rule)  # fewer rows than sizes

    def deliver(wanted: DataFrame) -> DataFrame:
        return _delivered(named, firsts, wanted, shingle_words)

    links = _small_links(sets, rule, boundary).unionByName(_large_links(sets, rule, boundary, tile_shingles, deliver))
    labelled = materialize(
        firsts.join(component_labels(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    smallest = materialize(labelled.groupBy("component").agg(F.min("least").alias("component_id")))
    groups = materialize(labelled.join(smallest, "component").select("node", "component_id"))
    return sets.select("id", "size", "node").join(groups, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )

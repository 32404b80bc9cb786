"""Token ids on disk, compressed by grammars that still allow random access.

Documents are written in ascending id order as Parquet files.  A row holds a
*shard*: whole documents of about ``SHARD_TOKENS`` ids together, compressed by
Re-Pair.  Pairs of neighbouring ids that occur often become one new symbol,
again and again, until no pair is frequent.

======== =========================================================
part     number of the range of document ids, ascending
shard    number of the shard in its part, ascending
doc_ids  ids of its documents
lengths  token ids of each document
n_plain  symbols below this are token ids; the others number the rules
rules    two symbols a rule, each older than the rule
spans    how many token ids each rule stands for
width    bytes a symbol in ``symbols``
symbols  the compressed ids, little-endian
======== =========================================================

``spans`` tells where in ``symbols`` a document begins, so one document is
read without expanding those before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.llm.subwords import encoder

#: Ids in a shard; its last document may go beyond.
SHARD_TOKENS = 1 << 18
#: A pair is frequent if it occurs at least so often in its shard: its rule takes the room of about three symbols.
FREQUENT = 4
#: Pairs are counted exactly once a rough round takes away no more than this share of the symbols.
ROUGH_SAVING = 0.001

_FIELDS = [
    ("part", "int", pa.int32()),
    ("shard", "int", pa.int32()),
    ("doc_ids", "array<bigint>", pa.list_(pa.int64())),
    ("lengths", "array<bigint>", pa.list_(pa.int64())),
    ("n_plain", "int", pa.int32()),
    ("rules", "binary", pa.binary()),
    ("spans", "binary", pa.binary()),
    ("width", "int", pa.int32()),
    ("symbols", "binary", pa.binary()),
]


# ------------------------------------------------------------------ grammar


def _roughly_frequent(symbols: np.ndarray, frequent: int) -> np.ndarray:
    """Places of pairs to replace, none next to another, by counts of hashed pairs."""
    slot = ((symbols[:-1] * np.uint32(2654435761) + symbols[1:] * np.uint32(40503)) >> np.uint32(16)).astype(np.uint16)
    often = np.bincount(slot, minlength=1 << 16)
    # Slots by how often they occur; the place decides only between neighbours of one slot.
    order = np.minimum(often, (1 << 15) - 1).astype(np.uint32) << 17 | np.arange(0, 1 << 17, 2, dtype=np.uint32)
    weight = order[slot]
    weight[1::2] += np.uint32(1)
    first = (often >= frequent)[slot]
    first[1:] &= weight[1:] > weight[:-1]
    first[:-1] &= weight[:-1] > weight[1:]
    return np.flatnonzero(first)


def _frequent(symbols: np.ndarray, frequent: int) -> np.ndarray:
    """As before, by exact counts: whatever else is left out, the most frequent pair is replaced wherever it occurs."""
    slot = (symbols[:-1] * np.uint32(2654435761) + symbols[1:] * np.uint32(40503)) >> np.uint32(14)
    usable = (np.bincount(slot, minlength=1 << 18) >= frequent)[slot]  # pairs in other slots cannot be frequent
    alike = np.flatnonzero(symbols[:-1] == symbols[1:])
    run_start = np.maximum.accumulate(np.where(np.diff(alike, prepend=-2) > 1, alike, 0))
    usable[alike[(alike - run_start) % 2 == 1]] = False  # every second place of a run of one symbol
    pairs = (symbols[:-1][usable].astype(np.uint64) << np.uint64(32)) | symbols[1:][usable]
    _, pair, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int32)
    rank[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    weight = np.zeros(len(symbols) + 1, np.int32)
    weight[1:-1][usable] = np.where(counts >= frequent, rank, 0)[pair]
    own = weight[1:-1]
    return np.flatnonzero((own > weight[:-2]) & (own > weight[2:]))


def compress(ids: np.ndarray, n_plain: int, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Rules (two symbols a row) and the compressed symbols of ``ids``, which lie below ``n_plain``.

    A round replaces many pairs at once.  Where frequent pairs overlap, the
    more frequent one goes first; a run of one symbol is paired off from
    every second place.  Rounds count roughly while that takes many symbols
    away, then exactly, until no pair is frequent.
    """
    symbols, rules, n_rules, exact = ids.astype(np.uint32), [], 0, False
    while len(symbols) > 1:
        at = (_frequent if exact else _roughly_frequent)(symbols, frequent)
        pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        found, rule, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        kept = counts >= frequent
        if exact and not kept.any():
            break
        exact = exact or counts[kept].sum() <= ROUGH_SAVING * len(symbols)
        number = np.cumsum(kept) - 1 + n_plain + n_rules
        use = kept[rule]
        at = at[use]
        symbols[at] = number[rule[use]]
        symbols = np.delete(symbols, at + 1)
        found = found[kept]
        rules.append(np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype("<u4"))
        n_rules += len(found)
    return np.concatenate(rules) if rules else np.empty((0, 2), "<u4"), symbols


def rule_spans(rules: np.ndarray, n_plain: int) -> np.ndarray:
    """How many ids each rule stands for."""
    spans: list[int] = []
    for a, b in rules.tolist():
        spans.append((spans[a - n_plain] if a >= n_plain else 1) + (spans[b - n_plain] if b >= n_plain else 1))
    return np.array(spans, "<u4")


@cache
def _plain_table(n_plain: int) -> list[bytes]:
    return np.arange(n_plain, dtype="<u4").view("V4").tolist()


def expand(rules: np.ndarray, symbols: np.ndarray, n_plain: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    table = list(_plain_table(n_plain))
    for a, b in rules.tolist():
        table.append(table[a] + table[b])
    return np.frombuffer(b"".join(map(table.__getitem__, symbols.tolist())), "<u4")


def pack_symbols(symbols: np.ndarray) -> tuple[int, bytes]:
    """The symbols in as many bytes each as the largest needs, and that width."""
    width = max(1, (int(symbols.max(initial=0)).bit_length() + 7) // 8)
    return width, symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


def unpack_symbols(width: int, data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // width, 4), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return full.view("<u4").ravel()


def read_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one shard row, expanding only the symbols that hold them."""
    rules, n_plain = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["n_plain"]
    symbols = unpack_symbols(shard["width"], shard["symbols"])
    if (start, stop) == (0, sum(shard["lengths"])):
        return expand(rules, symbols, n_plain)
    spans = np.concatenate([[1], np.frombuffer(shard["spans"], "<u4")])[np.maximum(symbols.astype(int) - n_plain + 1, 0)]
    ends = np.cumsum(spans)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    begin = int(ends[first] - spans[first]) if first < len(ends) else start
    return expand(rules, symbols[first : last + 1], n_plain)[start - begin : stop - begin]


# ------------------------------------------------------------------ files


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize whole texts and write them under ``path``, a new folder, in ascending id order.

    Every document ends with ``end_id``; null and empty texts are that id
    alone.  Ids are whole numbers; documents of equal id stand side by side
    in any order.  Other columns are ignored, and an empty table writes files
    without rows.  A task holds one shard at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        encode, end = encoder(tokenizer_path), np.array([end_id], "<u4")
        n_plain = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
        part, n_shards = TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def row() -> pa.RecordBatch:
            rules, symbols = compress(np.concatenate(ids), n_plain)
            width, data = pack_symbols(symbols)
            spans = rule_spans(rules, n_plain).tobytes()
            values = part, n_shards, doc_ids, [len(x) for x in ids], n_plain, rules.tobytes(), spans, width, data
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, (_, _, t) in zip(values, _FIELDS)], [n for n, _, _ in _FIELDS]
            )

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc)
                ids.append(np.concatenate([encode(text.as_py()), end]))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield row()
                    doc_ids, ids, held, n_shards = [], [], 0, n_shards + 1
        if ids:
            yield row()

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(run, ", ".join(f"{n} {t}" for n, t, _ in _FIELDS))
        .write.parquet(path)
    )


def read_token_files(
    spark: SparkSession, path: str, id_col: str = "doc_id", value: Column | str = "ids"
) -> DataFrame:
    """Every document of the files: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``value``.

    ``value`` is the token ids ``ids`` (unsigned 32-bit little-endian
    integers, as binary) or an expression of them.  It is worked out before
    the documents are shuffled to find their starts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                lengths = np.array(shard["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = read_range(shard, 0, int(ends[-1])).tobytes()
                ids = [data[4 * a : 4 * b] for a, b in zip(ends - lengths, ends)]
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard["part"]] * n, pa.int32()),
                        pa.array([shard["shard"]] * n, pa.int32()),
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.array(ids, pa.binary()),
                    ],
                    ["part", "shard", id_col, "inner", "n_tokens", "ids"],
                )

    files = spark.read.parquet(path)
    sizes = files.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range of ids, so this window stays small at any scale.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start")
    )
    in_part = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("shard")), F.lit(0))
    starts = sizes.select("part", "shard", in_part.alias("shard_start")).join(parts, "part")
    docs = files.mapInArrow(run, f"part int, shard int, {id_col} bigint, inner bigint, n_tokens bigint, ids binary")
    docs = docs.select("part", "shard", id_col, "inner", "n_tokens", value)
    start = F.col("part_start") + F.col("shard_start") + F.col("inner")
    return docs.join(starts, ["part", "shard"]).select(id_col, start.alias("start"), "n_tokens", docs.columns[-1])
